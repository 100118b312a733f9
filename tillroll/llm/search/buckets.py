"""Search one slab (partition of item vectors) for one block of queries, visiting buckets in descending norm order.

An inner product is ``|q| * |p| * cos``, so a query's score threshold and a bucket's maximum norm determine
the minimum cosine a vector in that bucket needs. If it exceeds 1, the bucket is skipped. Otherwise the query
prunes by *norm*, which leaves a prefix of the bucket, or by *coordinate*: a high cosine restricts each
coordinate of a unit vector to a narrow range. Each query uses the cheaper strategy. Bounds are rounded
outwards, and all remaining candidates are scored in exact integer arithmetic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BUCKET_ROWS = 512
FOCUS_COORDINATES = 4
PAIR_COST = 8  # Approximate cost of scoring an individual pair, relative to one entry of a dense matrix product.
SLACK = 1e-9
LOWEST, HIGHEST = -(2**63), 2**63 - 1

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vectors:
    """Integer vectors stored as matrix rows, with their ids and Euclidean norms (``lengths``)."""

    ids: np.ndarray
    matrix: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> "Vectors":
        """Build from the ``id``, ``vector`` and ``length`` columns, zero-padding vectors shorter than ``dim``."""
        vectors = table["vector"].combine_chunks()
        matrix = np.zeros((len(table), dim), np.int64)
        matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return cls(table["id"].to_numpy(), matrix, table["length"].to_numpy())

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice | np.ndarray) -> "Vectors":
        return Vectors(self.ids[rows], self.matrix[rows], self.lengths[rows])

    def directions(self) -> np.ndarray:
        return self.matrix / np.maximum(self.lengths, 1)[:, None]


class TopKHits:
    """Tracks each query's running top ``k`` hits and the threshold (score and id) a new hit must match or beat."""

    def __init__(self, queries: Vectors, k: int):
        self.queries, self.k = queries, k
        self.bar_scores = np.full(len(queries), LOWEST)
        self.bar_ids = np.full(len(queries), HIGHEST)
        self.hits = np.zeros((3, 0), np.int64)

    def search(self, items: Vectors) -> None:
        items = items[np.lexsort((items.ids, -items.lengths))]
        for start in range(0, len(items), BUCKET_ROWS):
            for hits in _search_bucket(
                self.queries, self.bar_scores, items[start : start + BUCKET_ROWS]
            ):
                self._admit(*hits)

    def _admit(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        eligible = (ids != self.queries.ids[query_idx]) & (
            (scores > self.bar_scores[query_idx]) | (ids <= self.bar_ids[query_idx])
        )
        query_idx, ids, scores = hits = np.concatenate(
            [self.hits, [query_idx[eligible], ids[eligible], scores[eligible]]], axis=1
        )
        hits = hits[:, np.lexsort((ids, ~scores, query_idx))]
        ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
        self.hits = hits[:, ranks < self.k]
        query_idx, ids, scores = hits[:, ranks == self.k - 1]
        self.bar_ids[query_idx], self.bar_scores[query_idx] = ids, scores


def _search_bucket(
    queries: Vectors, thresholds: np.ndarray, bucket: Vectors
) -> Iterator[Hits]:
    """Yield the query indices, item ids and scores of all pairs that meet their query's score threshold."""
    min_norms = (
        np.maximum(thresholds, 0) / np.maximum(queries.lengths, SLACK) * (1 - SLACK)
    )
    prefix_sizes = np.searchsorted(-bucket.lengths, -min_norms, side="right")
    query_idx = np.flatnonzero(prefix_sizes)
    if not len(query_idx):
        return
    min_cosines = min_norms[query_idx] / max(bucket.lengths[0], SLACK)
    ranges = CoordinateRanges(queries[query_idx], min_cosines, bucket)
    prune_by_coordinate = PAIR_COST * ranges.counts < prefix_sizes[query_idx]

    if prune_by_coordinate.any():
        rows, columns = ranges.candidates(np.flatnonzero(prune_by_coordinate))
        rows = query_idx[rows]
        scores = _products("ij,ij->i", queries[rows], bucket[columns])
        meets_threshold = scores >= thresholds[rows]
        yield rows[meets_threshold], bucket.ids[columns[meets_threshold]], scores[
            meets_threshold
        ]
    if len(norm_query_idx := query_idx[~prune_by_coordinate]):
        scores = _products(
            "ik,jk->ij",
            queries[norm_query_idx],
            bucket[: prefix_sizes[norm_query_idx].max()],
        )
        rows, columns = np.nonzero(scores >= thresholds[norm_query_idx, None])
        yield norm_query_idx[rows], bucket.ids[columns], scores[rows, columns]


class CoordinateRanges:
    """Bounds that a bucket's unit vectors must satisfy in each query's largest coordinates to reach its minimum cosine."""

    def __init__(self, queries: Vectors, min_cosines: np.ndarray, bucket: Vectors):
        query_directions = queries.directions()
        self._focus = np.argsort(-np.abs(query_directions), axis=1)[
            :, :FOCUS_COORDINATES
        ]
        axis_angles = np.arccos(
            np.take_along_axis(query_directions, self._focus, axis=1).clip(-1, 1)
        )
        max_angles = np.arccos(min_cosines.clip(-1, 1))[:, None] + SLACK**0.5
        max_angles[min_cosines <= 0] = np.pi
        self._low = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - SLACK
        self._high = np.cos(np.maximum(axis_angles - max_angles, 0)) + SLACK

        # Offset each coordinate into a disjoint range so that one sorted array indexes all coordinates.
        self._directions = bucket.directions()
        shifted = (
            self._directions + 4 * np.arange(query_directions.shape[1])
        ).T.ravel()
        order = np.argsort(shifted)
        self._members = order % len(bucket)
        shifted = shifted[order]
        self._firsts = np.searchsorted(shifted, self._low[:, 0] + 4 * self._focus[:, 0])
        self.counts = (
            np.searchsorted(
                shifted, self._high[:, 0] + 4 * self._focus[:, 0], side="right"
            )
            - self._firsts
        )

    def candidates(self, query_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, bucket member) index pairs that satisfy all bounds for the queries in ``query_idx``."""
        counts = self.counts[query_idx]
        rows = np.repeat(query_idx, counts)
        members = self._members[
            self._firsts[rows]
            + np.arange(len(rows))
            - np.repeat(counts.cumsum() - counts, counts)
        ]
        values = self._directions[members[:, None], self._focus[rows]]
        in_range = ((self._low[rows] <= values) & (values <= self._high[rows])).all(
            axis=1
        )
        return rows[in_range], members[in_range]


def _products(subscripts: str, left: Vectors, right: Vectors) -> np.ndarray:
    """Compute inner products in the fastest dtype that represents them exactly, clamping to the int64 range."""
    upper_bound = left.lengths.max(initial=0) * right.lengths.max(initial=0)
    dtype = (
        np.float64
        if upper_bound < 2**52
        else np.int64 if upper_bound < 2**62 else object
    )
    products = np.einsum(
        subscripts,
        left.matrix.astype(dtype),
        right.matrix.astype(dtype),
        optimize=dtype is np.float64,
    )
    return (products.clip(LOWEST, HIGHEST) if dtype is object else products).astype(
        np.int64
    )
