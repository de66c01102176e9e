"""Executor-side exact maximum inner product search over vectors bucketed by norm (Teflioudi et al. 2015)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Bounds are computed in doubles and relaxed by this tolerance so that rounding never prunes a true result or tie.
TOLERANCE = 1e-6

# A bucket ends where the norm drops below this fraction of its largest norm, subject to these size limits.
_LENGTH_RATIO = 0.9
_MIN_BUCKET = 32
_MAX_BUCKET = 1024
# Number of largest-magnitude query components used for coordinate pruning.
_FOCUS_COORDINATES = 3
# Below this candidate density, pairs are scored individually instead of by matrix multiplication.
_SPARSE_THRESHOLD = 1 / 32
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class Vectors:
    """Integer vectors stored as matrix rows, with their IDs and norms (`lengths`)."""

    ids: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray

    def __getitem__(self, part: np.ndarray | slice) -> "Vectors":
        return Vectors(self.ids[part], self.rows[part], self.lengths[part])

    def __len__(self) -> int:
        return len(self.ids)

    def directions(self) -> np.ndarray:
        return self.rows / np.maximum(self.lengths, 1)[:, None]


def bucket_by_norm(items: Vectors) -> Iterator[Vectors]:
    """Yield buckets of vectors with similar norms, in descending norm order."""
    sorted_items = items[np.argsort(-items.lengths, kind="stable")]
    start = 0
    while start < len(sorted_items):
        norms = sorted_items.lengths[start : start + _MAX_BUCKET]
        stop = start + max(
            np.count_nonzero(norms >= _LENGTH_RATIO * norms[0]), _MIN_BUCKET
        )
        yield sorted_items[start:stop]
        start = stop


def candidate_mask(
    queries: Vectors, thresholds: np.ndarray, bucket: Vectors
) -> np.ndarray:
    """Return a mask of the query-item pairs that could reach the query's score threshold.

    A query's local threshold is the cosine similarity that the bucket's largest-norm vector would need. It bounds
    each coordinate of a matching unit vector. Coordinate pruning is used where those bounds are expected to exclude
    more of the bucket than the norms do; otherwise pairs are pruned by norm.
    """
    upper_bounds = queries.lengths[:, None] * bucket.lengths * (1 + TOLERANCE)
    mask = upper_bounds >= thresholds[:, None]
    min_cosines = np.where(
        thresholds > 0, thresholds / np.maximum(upper_bounds[:, 0], 1), -1
    ).clip(-1, 1)

    unit_queries = queries.directions()
    unit_items = bucket.directions().T
    focus_coords = np.argsort(-np.abs(unit_queries), axis=1)[:, :_FOCUS_COORDINATES]
    angles = np.arccos(np.take_along_axis(unit_queries, focus_coords, 1).clip(-1, 1))
    max_angles = np.arccos(min_cosines)[:, None]
    low = np.cos(np.minimum(angles + max_angles, np.pi)) - TOLERANCE
    high = np.cos(np.maximum(angles - max_angles, 0)) + TOLERANCE
    item_min = unit_items.min(axis=1)[focus_coords] - TOLERANCE
    item_max = unit_items.max(axis=1)[focus_coords] + TOLERANCE
    selectivity = (
        (np.minimum(high, item_max) - np.maximum(low, item_min)).clip(0)
        / (item_max - item_min)
    ).prod(axis=1)

    use_coords = selectivity < mask.mean(axis=1)
    values = unit_items[focus_coords[use_coords]]
    mask[use_coords] = (
        (values >= low[use_coords, :, None]) & (values <= high[use_coords, :, None])
    ).all(axis=1)
    return mask


def inner_products(queries: Vectors, bucket: Vectors, mask: np.ndarray) -> np.ndarray:
    """Return a matrix of exact inner products, clipped to int64, where `mask` is true and the int64 minimum elsewhere."""
    upper_bound = queries.lengths.max() * bucket.lengths[0] * (1 + TOLERANCE)
    dtype = (
        np.float64
        if upper_bound < 2**53
        else np.int64 if upper_bound < 2**63 else object
    )
    left = queries.rows.astype(dtype)
    right = bucket.rows.astype(dtype)
    if mask.mean() < _SPARSE_THRESHOLD:
        rows, columns = np.nonzero(mask)
        products = (left[rows] * right[columns]).sum(axis=1)
    else:
        products = (left @ right.T)[mask]
    scores = np.full(mask.shape, _INT64_INFO.min)
    scores[mask] = products.clip(_INT64_INFO.min, _INT64_INFO.max)
    return scores


def search(
    queries: Vectors, thresholds: np.ndarray, items: Vectors, k: int, exclude_self: bool
) -> np.ndarray:
    """Return (query index, item ID, score) rows for each query's top k items that reach its score threshold."""
    top_k = np.empty((0, 3), np.int64)
    thresholds = thresholds.copy()
    for bucket in bucket_by_norm(items):
        active = np.flatnonzero(
            queries.lengths * bucket.lengths[0] * (1 + TOLERANCE) >= thresholds
        )
        if not len(active):
            break
        active_queries = queries[active]
        mask = candidate_mask(active_queries, thresholds[active], bucket)
        if exclude_self:
            mask &= active_queries.ids[:, None] != bucket.ids
        scores = inner_products(active_queries, bucket, mask)
        if len(bucket) >= k:
            thresholds[active] = np.maximum(
                thresholds[active], np.partition(scores, -k, axis=1)[:, -k]
            )
        rows, columns = np.nonzero(mask & (scores >= thresholds[active, None]))

        top_k = np.concatenate(
            [
                top_k,
                np.column_stack(
                    [active[rows], bucket.ids[columns], scores[rows, columns]]
                ),
            ]
        )
        top_k = top_k[np.lexsort((top_k[:, 1], ~top_k[:, 2], top_k[:, 0]))]
        ranks = np.arange(len(top_k)) - np.searchsorted(top_k[:, 0], top_k[:, 0]) + 1
        thresholds[top_k[ranks == k, 0]] = top_k[ranks == k, 2]
        top_k = top_k[ranks <= k]
    return top_k
