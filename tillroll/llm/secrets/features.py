"""Feature extraction for secret candidates: length, character statistics, dictionary coverage, path and context."""

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat_ws,
    desc,
    element_at,
    explode,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    size,
    split,
    transform,
    when,
    zip_with,
)

from tillroll.llm.secrets.candidates import (
    ASSIGNMENT,
    CREDENTIAL_NAME,
    ISSUER_PREFIX,
    URL_USER,
)

DICTIONARY_SIZE = 2_000

# Words common in identifiers and placeholders. Always included in the dictionary, regardless of corpus language.
CODE_WORDS = (
    *(
        "access",
        "account",
        "admin",
        "change",
        "client",
        "config",
        "default",
        "dummy",
        "environ",
        "example",
    ),
    *(
        "factory",
        "fake",
        "handler",
        "here",
        "insert",
        "manager",
        "name",
        "none",
        "null",
        "password",
    ),
    *(
        "placeholder",
        "private",
        "public",
        "redacted",
        "replace",
        "request",
        "required",
        "sample",
        "secret",
    ),
    *(
        "server",
        "service",
        "settings",
        "string",
        "test",
        "todo",
        "token",
        "user",
        "value",
        "your",
    ),
)
# Keywords for values that look random but are not secret.
_PUBLIC_NAME = r"(?i:commit|revision|sha\d*|md5|hash|checksum|digest|integrity|etag|uuid|guid|\bid|_id|version|public)"
_SAMPLE_WORD = r"(?i:example|sample|placeholder|dummy|fake)"
_SAMPLE_PATH = (
    r"(?i)(?<![a-z])(?:tests?|examples?|samples?|fixtures?|docs?|readme)(?![a-z])"
)
_CHECKSUM_PATH = r"(?i)lock(?![a-z])|\.sum$|checksums?|manifest"
_SETTINGS_PATH = r"(?i)\.env|config|settings|credentials|secrets?"
_FAR = 9


def find_common_words(documents: DataFrame, count: int = DICTIONARY_SIZE) -> list[str]:
    """Return the ``count`` most frequent words of 4 to 12 ASCII letters, lowercased, breaking ties alphabetically."""
    words = documents.select(explode(split("text", "[^A-Za-z]+")).alias("word"))
    word_counts = (
        words.filter(octet_length("word").between(4, 12))
        .groupBy(lower("word").alias("word"))
        .count()
    )
    return [
        row.word
        for row in word_counts.orderBy(desc("count"), "word").limit(count).collect()
    ]


def build_trie_pattern(words: Iterable[str]) -> str:
    """Build a longest-match regex for the alphabetic ``words``, structured as a trie so that mismatches fail fast."""
    words = sorted(set(words))
    branches = [
        prefix + build_trie_pattern(word[1:] for word in group)
        for prefix, group in groupby(filter(None, words), lambda w: w[0])
    ]
    return f"(?:{'|'.join(branches)}){'?' if '' in words else ''}" if branches else ""


def features(candidate: Column, dictionary: Iterable[str]) -> Column:
    """Build the feature array for a struct of ``value``, ``before``, ``after`` and ``path``. Null fields count as empty."""
    value, before, after, path = (
        coalesce(candidate[n], lit("")) for n in ("value", "before", "after", "path")
    )
    length = greatest(F.length(value), lit(1))
    char_codes = transform(split(value, ""), lambda character: F.ascii(character))
    code_deltas = zip_with(
        char_codes,
        F.slice(char_codes, 2, length),
        lambda left, right: F.abs(right - left),
    )

    def match_ratio(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    def count_words_since(pattern: str) -> Column:
        word_count = regexp_count(
            element_at(split(before, pattern), -1), lit(r"[\p{L}\p{N}]+")
        )
        return when(before.rlike(pattern), word_count).otherwise(_FAR)

    feature_columns = {
        "length": length,
        "class changes": regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"))
        / length,
        "repeats and runs": size(F.filter(code_deltas, lambda delta: delta <= 1))
        / length,
        "distinct characters": size(array_distinct(char_codes)),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "separators": match_ratio("[-_/.]"),
        "brackets": value.rlike(r"[<>{}()\[\]]"),
        "issuer prefix": value.rlike(f"^(?:{ISSUER_PREFIX}|-----BEGIN)"),
        "dictionary coverage": match_ratio(
            build_trie_pattern([*CODE_WORDS, *dictionary]), lower(value)
        ),
        "says it is a sample": value.rlike(_SAMPLE_WORD),
        "sample path": path.rlike(_SAMPLE_PATH),
        "checksum path": path.rlike(_CHECKSUM_PATH),
        "settings path": path.rlike(_SETTINGS_PATH),
        "assigned to a credential": before.rlike(
            rf"(?:{CREDENTIAL_NAME}{ASSIGNMENT}|{URL_USER})\z"
        ),
        "words since a credential name": count_words_since(CREDENTIAL_NAME),
        "words since a public name": count_words_since(_PUBLIC_NAME),
        "sample word nearby": concat_ws(" ", before, after).rlike(_SAMPLE_WORD),
    }
    return array(*(feature.cast("double") for feature in feature_columns.values()))
