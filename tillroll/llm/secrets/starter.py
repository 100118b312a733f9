"""Synthetic labelled findings for bootstrapping a scanner before any reviewed findings are available.

Values are random strings formatted as credentials or non-secret look-alikes, surrounded by words from the
corpus. Reviewed findings have the same columns and can supplement or replace the synthetic ones.
"""

from collections.abc import Sequence
from itertools import count
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    initcap,
    inline,
    lit,
    pmod,
    printf,
    regexp_replace,
    repeat,
    replace,
    right,
    sequence,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from tillroll.llm.secrets.candidates import CONTEXT_CHARACTERS
from tillroll.llm.secrets.features import CODE_WORDS

HEX = digits + "abcdef"
BASE32 = ascii_uppercase + "234567"
BASE62 = ascii_letters + digits

# Context that immediately precedes a finding.
NEUTRAL_CONTEXTS = ("", '"', "(")
PASSWORD_CONTEXTS = (
    "password=",
    'password = "',
    "passwd: ",
    "DB_PASSWORD=",
    "pwd=",
    "postgres://admin:",
)
KEY_CONTEXTS = (
    'token = "',
    "TOKEN=",
    "api_key: ",
    '"secret": "',
    "secret_access_key=",
    "Authorization: Bearer ",
    "key is ",
)
PUBLIC_CONTEXTS = (
    "commit ",
    "sha256: ",
    'checksum = "',
    "md5 ",
    "request_id=",
    '"etag": "',
    "id: ",
    "public_key_id=",
)
ISSUER_PREFIXES = (
    "ghp_",
    "gho_",
    "AIza",
    "glpat-",
    "xoxb-",
    "sk_live_",
    "sk-",
    "hf_",
    "npm_",
    "SG.",
    "eyJ",
)
GENERAL_PATHS = (
    "",
    "web",
    "forum",
    "src/app.py",
    ".env",
    "config/settings.yaml",
    "docs/setup.md",
    "tests/test_login.py",
)
CHECKSUM_PATHS = ("yarn.lock", "go.sum", "dist/checksums.txt")


def generate_synthetic_findings(
    spark: SparkSession, words: Sequence[str], num_rows: int = 8_000
) -> DataFrame:
    """Generate deterministic findings with columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    seeds = count()

    def random_int(bound: int, *salts: Column) -> Column:
        return pmod(xxhash64("id", lit(next(seeds)), *salts), lit(bound)).cast("int")

    def choice(choices: Sequence[str]) -> Column:
        return split(lit("\n".join(choices)), "\n")[random_int(len(choices))]

    def random_str(alphabet: str, min_length: int, max_length: int) -> Column:
        positions = sequence(
            lit(1), min_length + random_int(max_length - min_length + 1)
        )
        characters = transform(
            positions,
            lambda pos: substring(lit(alphabet), random_int(len(alphabet), pos) + 1, 1),
        )
        return array_join(characters, "")

    def maybe_upper(value: Column) -> Column:
        return when(random_int(5) == 0, upper(value)).otherwise(value)

    def random_phrase(
        num_words: int,
        separator: Column,
        vocabulary: Sequence[str] = (*words, *CODE_WORDS),
    ) -> Column:
        return replace(
            concat_ws(" ", *(choice(vocabulary) for _ in range(num_words))),
            lit(" "),
            separator,
        )

    space = lit(" ")
    digest = maybe_upper(random_str(HEX, 16, 64))
    base64_value = random_str(BASE62 + "+/", 16, 64)
    uuid = concat_ws("-", *(random_str(HEX, size, size) for size in (8, 4, 4, 4, 12)))
    private_key = format_string(
        "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----",
        random_str(BASE62, 40, 900),
    )
    weak_password = concat(choice(words or CODE_WORDS), random_str(digits + "!#", 2, 5))
    identifier = concat(
        regexp_replace(
            initcap(random_phrase(3, space)), " ", choice(("", "_", "-", "/"))
        ),
        random_int(100),
    )
    placeholder = maybe_upper(random_phrase(2, choice(("_", "-", "", ".")), CODE_WORDS))
    variable = printf(
        choice(("${%s}", "<%s>", "{{%s}}", "%s()", "os.environ[")), placeholder
    )
    mask = repeat(choice(("xxxx", "XXXX", "0000", "****", "1234")), 2 + random_int(9))
    masked_key = concat(choice(("", "", "AKIA", *ISSUER_PREFIXES)), mask)
    placeholder_contexts = (*NEUTRAL_CONTEXTS, *KEY_CONTEXTS, *PASSWORD_CONTEXTS)
    templates = [
        (
            True,
            concat(choice(("AKIA", "ASIA")), random_str(BASE32, 16, 16)),
            (*NEUTRAL_CONTEXTS, "", "key_id = "),
            GENERAL_PATHS,
        ),
        (
            True,
            concat(choice(ISSUER_PREFIXES), random_str(BASE62, 20, 90)),
            (*NEUTRAL_CONTEXTS * 2, *KEY_CONTEXTS),
            GENERAL_PATHS,
        ),
        (True, private_key, NEUTRAL_CONTEXTS, GENERAL_PATHS),
        (True, digest, (*KEY_CONTEXTS, *PASSWORD_CONTEXTS), GENERAL_PATHS),
        (True, base64_value, KEY_CONTEXTS, GENERAL_PATHS),
        (True, uuid, KEY_CONTEXTS, GENERAL_PATHS),
        (True, random_str(BASE62 + "!#$%*", 6, 24), PASSWORD_CONTEXTS, GENERAL_PATHS),
        (
            True,
            maybe_upper(random_str(ascii_lowercase + digits * 2, 8, 24)),
            (*KEY_CONTEXTS, *PASSWORD_CONTEXTS),
            GENERAL_PATHS,
        ),
        (True, weak_password, PASSWORD_CONTEXTS, GENERAL_PATHS),
        (False, digest, (*NEUTRAL_CONTEXTS, *PUBLIC_CONTEXTS), GENERAL_PATHS),
        (False, base64_value, (*NEUTRAL_CONTEXTS, *PUBLIC_CONTEXTS), GENERAL_PATHS),
        (False, digest, (*NEUTRAL_CONTEXTS, '"key": "', "cache_key="), CHECKSUM_PATHS),
        (False, uuid, (*NEUTRAL_CONTEXTS, *PUBLIC_CONTEXTS), GENERAL_PATHS),
        (
            False,
            random_str(digits * 2 + "-", 16, 24),
            (*NEUTRAL_CONTEXTS, *PUBLIC_CONTEXTS),
            GENERAL_PATHS,
        ),
        (False, maybe_upper(identifier), NEUTRAL_CONTEXTS, GENERAL_PATHS),
        (False, placeholder, placeholder_contexts, GENERAL_PATHS),
        (False, variable, (*KEY_CONTEXTS, *PASSWORD_CONTEXTS), GENERAL_PATHS),
        (False, masked_key, placeholder_contexts, GENERAL_PATHS),
        (
            False,
            format_string("AKIA%sEXAMPLE", random_str(BASE32, 9, 9)),
            placeholder_contexts,
            GENERAL_PATHS,
        ),
    ]

    def build_finding(
        is_secret: bool, value: Column, contexts: Sequence[str], paths: Sequence[str]
    ) -> Column:
        fields = {
            "value": value,
            "lead": choice(contexts),
            "path": choice(paths),
            "is_secret": lit(is_secret),
        }
        return struct(*(column.alias(name) for name, column in fields.items()))

    branches = (
        when(col("id") % len(templates) == i, build_finding(*template))
        for i, template in enumerate(templates)
    )
    before = right(
        concat_ws(" ", random_phrase(6, space), "lead"), lit(CONTEXT_CHARACTERS)
    )
    return (
        spark.range(0, num_rows, numPartitions=4)
        .select("id", inline(array(coalesce(*branches))))
        .select(
            "value",
            before.alias("before"),
            concat(space, random_phrase(6, space)).alias("after"),
            "path",
            "is_secret",
        )
    )
