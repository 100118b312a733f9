"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from collections.abc import Sequence

import numpy as np
import pandas as pd


def exact_page_rank(
    edges: Sequence[tuple[int, int, int]], damping: float = 0.85
) -> dict[int, float]:
    """Solve the PageRank linear system for (source, target, weight) edges."""
    node_index = {
        node: index
        for index, node in enumerate(
            {endpoint for edge in edges for endpoint in edge[:2]}
        )
    }
    n = len(node_index)
    weights = np.zeros((n, n))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(n) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(coefficients, np.full(n, 1 - damping) / max(n, 1)),
            strict=True,
        )
    )


def area_under_roc(scores: Sequence[float], labels: Sequence[bool]) -> float:
    """Compute ROC AUC: the probability that a positive example outscores a negative one. Ties count as half."""
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(labels)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()
