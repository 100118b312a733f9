"""Train the toxicity classifier on labelled documents and score a corpus with it.

Abusive text often names its target group, so a naive classifier associates identity terms with toxicity and
flags harmless mentions. To reduce this bias, each labelled text that mentions a group is paired with
counterfactual copies that mention another, and training penalizes differences between their scores.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    make_valid_utf8,
    xxhash64,
)

from tillroll.llm.batches import arrow_batch_udf, limit_arrow_batch_size
from tillroll.llm.tables import sample_labels
from tillroll.llm.toxicity.features import extract_features, extract_feature_indices
from tillroll.llm.toxicity.identities import IDENTITY_TERMS, IdentitySwapper
from tillroll.llm.toxicity.regression import Example, fit_weights, sigmoid
from tillroll.scratch import materialize

THRESHOLD = 0.3
_TEXTS_PER_COUNT = 500


@dataclass(frozen=True)
class Training:
    """Training configuration. Memory use is bounded by fitting on up to ``max_examples`` labelled documents and
    their ``max_features`` most informative features. Each text with an identity term gets ``variants``
    counterfactual copies. ``pairing`` is the weight of the counterfactual penalty; 0 disables it.
    """

    max_examples: int = 30_000
    max_features: int = 4_000
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    variants: int = 3
    pairing: float = 1.0
    sparsity: float = 0.5
    ridge: float = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model: sorted hashes of the selected features, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null text is scored as an empty string."""

        @arrow_batch_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            logits = [
                self.weights[indices].sum()
                for indices in extract_feature_indices(texts, self.features)
            ]
            return pa.array(sigmoid(self.bias + np.array(logits)))

        return toxicity(text)


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0), using only the ``text`` column."""
    scored_df = documents.withColumn("score", model.score(col("text")))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: Training = Training()
) -> ToxicityModel:
    """Train on the documents that have a ``toxic`` label of 0 or 1 in ``labels``, joined on ``doc_id``.

    Texts are deduplicated and labelled toxic if any duplicate is. With no training examples, every text scores 0.1.
    """
    limit_arrow_batch_size(documents.sparkSession)
    sampled_labels = sample_labels(labels, "toxic", config.max_examples)
    examples = materialize(
        documents.select(
            "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
        )
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    ranked_features = _select_top_features(examples, config.max_features)
    features = np.sort(ranked_features)
    weights, bias = fit_weights(
        _collect_examples(examples, features, config),
        np.searchsorted(features, ranked_features),
        pairing=config.pairing,
        sparsity=config.sparsity,
        ridge=config.ridge,
    )
    return ToxicityModel(features[weights != 0], weights[weights != 0], bias)


def _select_top_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Return the features most strongly associated with toxic texts, in descending order of likelihood ratio."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                feature_arrays = extract_features(
                    batch["text"].filter(batch["label"].to_numpy() == label)
                )
                while chunk := list(islice(feature_arrays, _TEXTS_PER_COUNT)):
                    features, counts = np.unique(
                        np.concatenate(chunk), return_counts=True
                    )
                    yield pa.record_batch(
                        {"feature": features, "texts": counts, "toxic": counts * label}
                    )

    base_rate = examples.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64)
    text_count = col("texts")
    toxic_count = col("toxic")

    def llr_term(observed: Column, rate: float) -> Column:
        return coalesce(observed * log(observed / (text_count * rate)), lit(0.0))

    top_features = (
        examples.mapInArrow(
            count_features, "feature bigint, texts bigint, toxic bigint"
        )
        .groupBy("feature")
        .agg(F.sum(text_count).alias("texts"), F.sum(toxic_count).alias("toxic"))
        .filter((toxic_count > 1) & (toxic_count > text_count * base_rate))
        .orderBy(
            desc(
                llr_term(toxic_count, base_rate)
                + llr_term(text_count - toxic_count, 1 - base_rate)
            ),
            "feature",
        )
        .limit(max_features)
    )
    return np.array([row.feature for row in top_features.collect()], np.int64)


def _collect_examples(
    examples: DataFrame, features: np.ndarray, config: Training
) -> list[Example]:
    """Collect the examples and their counterfactual variants as indices into ``features``, in deterministic order."""
    swapper = IdentitySwapper(config.identity_terms)
    indices_type = pa.list_(pa.int32())

    def encode_variants(
        text: pa.StringScalar, seed: pa.Int64Scalar
    ) -> list[np.ndarray]:
        variants = list(
            swapper.variants(text.as_py().lower(), config.variants, seed.as_py())
        )
        return (
            list(extract_feature_indices(pa.array(variants), features))
            if variants
            else []
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = pa.array(
                list(extract_feature_indices(batch["text"], features)), indices_type
            )
            variant_indices = pa.array(
                list(map(encode_variants, batch["text"], batch["draw"])),
                pa.list_(indices_type),
            )
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "label": batch["label"],
                    "own": indices,
                    "others": variant_indices,
                }
            )

    schema = "draw bigint, label int, own array<int>, others array<array<int>>"
    table = (
        examples.withColumn("draw", xxhash64("text"))
        .mapInArrow(encode_batches, schema)
        .toArrow()
        .sort_by("draw")
    )
    return list(
        map(Example, *(table[name].to_numpy() for name in ("label", "own", "others")))
    )
