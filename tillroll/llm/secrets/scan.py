"""Detect and redact credentials in a corpus."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    expr,
    inline_outer,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from tillroll.llm.secrets.candidates import with_candidates
from tillroll.llm.secrets.features import find_common_words, features
from tillroll.llm.secrets.forest import Forest, fit_forest
from tillroll.llm.secrets.starter import generate_synthetic_findings
from tillroll.llm.tables import pack_rows, unpack_rows

MASK = "<SECRET>"
MAX_FINDINGS = 100_000


@dataclass(frozen=True)
class SecretScanner:
    """Classifies a candidate as a secret if the fraction of positive tree votes is at least ``threshold``.

    :meth:`findings` and :meth:`redact` scan full texts in one pass without a shuffle and process each row
    independently. ``path_col`` names the nullable column that holds each text's source path.
    """

    dictionary: Sequence[str]
    forest: Forest
    threshold: float = 0.5

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        max_findings: int = MAX_FINDINGS,
    ) -> "SecretScanner":
        """Train on up to ``max_findings`` rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

        Findings with a null label are skipped. ``dictionary`` holds common words in lowercase.
        """
        feature_array = features(struct("value", "before", "after", "path"), dictionary)
        examples = findings.select(
            feature_array.alias("features"),
            col("is_secret").cast("boolean").alias("label"),
        )
        return cls(
            tuple(dictionary),
            fit_forest(examples.filter(col("label").isNotNull()), max_findings),
        )

    @classmethod
    def for_corpus(cls, documents: DataFrame) -> "SecretScanner":
        """Train a scanner on synthetic findings, using the corpus's most common words as the dictionary."""
        words = find_common_words(documents)
        return cls.train(
            generate_synthetic_findings(documents.sparkSession, words), words
        )

    def findings(self, documents: DataFrame, path_col: str = "source") -> DataFrame:
        """Return one row per candidate: ``doc_id``, ``value``, ``start``, ``before``, ``after``, ``path``, ``score``
        and ``is_secret``. Null and empty texts produce no rows. Reviewed findings can be passed to :meth:`train`.
        """
        # A non-outer explode would make Spark check for an empty array first, scanning each text twice.
        exploded_df = self._judged(documents, path_col).select(
            "row.doc_id",
            inline_outer(arrays_zip("candidates", col("scores").alias("score"))),
        )
        is_secret = (col("score") >= self.threshold).alias("is_secret")
        return exploded_df.filter(col("score").isNotNull()).select(
            "doc_id", "candidates.*", "score", is_secret
        )

    def redact(
        self, documents: DataFrame, path_col: str = "source", mask: str = MASK
    ) -> DataFrame:
        """Replace each secret with ``mask`` and add the per-row count as ``n_secrets``. Null texts remain null."""
        masked_values = zip_with(
            "candidates",
            "scores",
            lambda candidate, score: when(score >= self.threshold, mask).otherwise(
                candidate["value"]
            ),
        )
        text = array_join(
            zip_with(
                "gaps", masked_values, lambda gap, value: concat_ws("", gap, value)
            ),
            "",
        )
        secret_count = array_size(
            F.filter("scores", lambda score: score >= self.threshold)
        )
        results = {"text": text, "n_secrets": coalesce(secret_count, lit(0))}
        return unpack_rows(
            self._judged(documents, path_col).withColumns(results), list(results)
        )

    def _judged(self, documents: DataFrame, path_col: str) -> DataFrame:
        candidates_df = with_candidates(
            pack_rows(documents, text=col("text"), path=col(path_col).cast("string"))
        )
        features_df = candidates_df.withColumn(
            "described", transform("candidates", lambda c: features(c, self.dictionary))
        )
        return features_df.withColumn(
            "scores", expr(f"transform(described, x -> {self.forest.vote_share('x')})")
        )
