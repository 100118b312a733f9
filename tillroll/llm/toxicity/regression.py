"""Sparse logistic regression with counterfactual logit pairing (Garg et al., 2019)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 60
TOLERANCE = 1e-3
MAX_STEP_SIZE = 2.0


@dataclass(frozen=True)
class Example:
    """A training example: a text's label, its features, and the features of each counterfactual variant."""

    label: int
    features: np.ndarray
    variants: Sequence[np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _build_inverted_index(
    rows: Sequence[np.ndarray], feature_count: int
) -> list[np.ndarray]:
    """Return, for each feature, the indices of the ``rows`` that contain it."""
    features = np.concatenate([np.zeros(0, np.int32), *rows])
    row_indices = np.repeat(
        np.arange(len(rows), dtype=np.int32), [len(row) for row in rows]
    )
    end_offsets = np.cumsum(np.bincount(features, minlength=feature_count))
    return np.split(row_indices[np.argsort(features, kind="stable")], end_offsets[:-1])


def fit_weights(
    examples: Sequence[Example],
    feature_order: Sequence[int],
    *,
    pairing: float,
    sparsity: float,
    ridge: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by coordinate descent, updating features in ``feature_order``.

    The objective is the log loss, plus ``pairing`` times half the squared logit difference between each
    text and each of its variants, plus an elastic net penalty weighted by ``sparsity`` (L1) and ``ridge`` (L2).
    """
    pairs = [
        (example.features, variant)
        for example in examples
        for variant in example.variants
    ]
    rows_by_feature = _build_inverted_index(
        [example.features for example in examples], len(feature_order)
    )
    pairs_by_removed_feature = _build_inverted_index(
        [
            np.setdiff1d(original, variant, assume_unique=True)
            for original, variant in pairs
        ],
        len(feature_order),
    )
    pairs_by_added_feature = _build_inverted_index(
        [
            np.setdiff1d(variant, original, assume_unique=True)
            for original, variant in pairs
        ],
        len(feature_order),
    )

    labels = np.array([example.label for example in examples], float)
    bias = float(np.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9)))
    weights = np.zeros(len(feature_order))
    logits = np.full(len(labels), bias)
    logit_diffs = np.zeros(len(pairs))
    for _ in range(MAX_ITERATIONS):
        previous_weights = weights.copy()
        for feature in feature_order:
            rows = rows_by_feature[feature]
            removed_in = pairs_by_removed_feature[feature]
            added_in = pairs_by_added_feature[feature]
            weight = weights[feature]
            probs = sigmoid(logits[rows])
            gradient = (
                (probs - labels[rows]).sum()
                + pairing
                * (logit_diffs[removed_in].sum() - logit_diffs[added_in].sum())
                + ridge * weight
            )
            if weight == 0 and abs(gradient) <= sparsity:
                continue
            curvature = (
                probs @ (1 - probs)
                + pairing * (len(removed_in) + len(added_in))
                + ridge
            )
            unpenalized = weight - gradient / curvature
            soft_thresholded = np.sign(unpenalized) * max(
                0.0, abs(unpenalized) - sparsity / curvature
            )
            step = np.clip(soft_thresholded - weight, -MAX_STEP_SIZE, MAX_STEP_SIZE)
            weights[feature] += step
            logits[rows] += step
            logit_diffs[removed_in] += step
            logit_diffs[added_in] -= step
        probs = sigmoid(logits)
        step = np.clip(
            (labels - probs).sum() / (probs @ (1 - probs) + 1),
            -MAX_STEP_SIZE,
            MAX_STEP_SIZE,
        )
        bias, logits = bias + float(step), logits + step
        if np.abs(weights - previous_weights).max(initial=abs(step)) < TOLERANCE:
            break
    return weights, bias
