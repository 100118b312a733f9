"""Extract candidate credentials from text, with their offsets and surrounding context."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    get,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

CONTEXT_CHARACTERS = 48

# Key prefixes used by well-known services.
ISSUER_PREFIX = r"(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|hf_|npm_|SG\.|eyJ)"
CREDENTIAL_NAME = r"(?i:password|passwd|passphrase|pwd|secret|token|key|credentials?|auth|authorization|bearer)"
ASSIGNMENT = r"""["']? {0,2}[=:] {0,2}["']?"""
URL_USER = r"://[^\s:/@]{1,32}:"

_KEY_CHARACTER = r"[A-Za-z0-9+/_-]"
_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----[^-]*+(?:-[^-]++){0,8}-----END [A-Z ]{0,24}PRIVATE KEY-----"
_URL_PASSWORD = rf"(?<=:)(?<={URL_USER})[^\s/@]++(?=@)"
_ASSIGNED_VALUE = (
    rf"""(?<=[=:] {{0,2}}["']?)(?<={CREDENTIAL_NAME}{ASSIGNMENT})"""
    r"""(?!(?i:Bearer|Digest|Negotiate) )[^\s"',;&]{5,}[^\s"',;&.]"""
)
_KEY_LIKE_RUN = (
    rf"(?={_KEY_CHARACTER}{{16}}|SG\.)(?={ISSUER_PREFIX}|{_KEY_CHARACTER}*?(?:[0-9]|[a-z][A-Z]))"
    rf"{_KEY_CHARACTER}++(?:\.{_KEY_CHARACTER}{{16,}}+){{0,2}}={{0,2}}"
)
CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9])(?<![+/_-])(?:{_PRIVATE_KEY}|{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_KEY_LIKE_RUN})"


def with_candidates(df: DataFrame) -> DataFrame:
    """Add the arrays ``candidates`` and ``gaps`` (the text around them) to a DataFrame with ``text`` and ``path``.

    Each candidate has its ``value``, its 0-based ``start`` offset in code points, the context ``before`` and
    ``after`` it, and the ``path``. Both arrays are null when ``text`` is null.
    """
    values = regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)
    gaps = when(size("values") > 0, split("text", CANDIDATE_PATTERN)).when(
        col("text").isNotNull(), array("text")
    )
    count = array_size("values")
    gaps_before = F.slice("gaps", 1, count)
    gaps_after = F.slice("gaps", 2, count)
    end_offsets = _prefix_sums(
        zip_with(gaps_before, "values", lambda gap, value: length(gap) + length(value)),
        count,
    )

    def build_candidate(match: Column) -> Column:
        return struct(
            match["value"].alias("value"),
            (match["end"] - length(match["value"])).alias("start"),
            right(match["before"], lit(CONTEXT_CHARACTERS)).alias("before"),
            left(match["after"], lit(CONTEXT_CHARACTERS)).alias("after"),
            "path",
        )

    fields = (
        col("values").alias("value"),
        end_offsets.alias("end"),
        gaps_before.alias("before"),
        gaps_after.alias("after"),
    )
    with_matches = df.withColumn("values", values).withColumn("gaps", gaps)
    return with_matches.withColumn(
        "candidates", transform(arrays_zip(*fields), build_candidate)
    ).drop("values")


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums by stride doubling, since appending to an array would take quadratic time on a key dump."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return aggregate(sequence(lit(0), log2(count + 1).cast("int")), values, add_shifted)
