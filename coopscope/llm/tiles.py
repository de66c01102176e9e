"""Compare shingle sets within a tile: one or two blocks of bounded size, processed in a single task.

Candidate pairs are never materialized as rows. A task skips pairs that are already connected and emits a spanning
forest, so a large cluster of duplicates takes time linear in its size.
"""

from collections.abc import Callable
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from coopscope.llm.minhash import MinHash
from coopscope.llm.words import lengths_to_offsets, concat_ranges

# Key columns that identify one text of a document.
SET_KEY = ["doc_id", "text_hash"]

SetReader = Callable[[pa.Array], list[np.ndarray]]


def compare_tiles(
    tiles: DataFrame, minhash: MinHash, read_sets: SetReader
) -> DataFrame:
    """Return (node, root) edges that merge the components connected by similar pairs in each (pivot, tile).

    Each input row has its current `root`, a `side` (-1 or 1 in a two-block tile, 0 in a single-block tile), its
    MinHash sketch, and a `content` column from which `read_sets` reads its full shingle set.
    """
    projected = tiles.select(
        "pivot", "tile", "doc_id", "root", "side", "signature", "bands", "content"
    )
    by_tile = projected.groupBy("pivot", "tile")
    return by_tile.applyInArrow(
        lambda tile: _compare_tile(minhash, read_sets, tile), "node long, root long"
    )


class DeltaEncodedSets:
    """A tile's shingle sets, each stored as deltas from the majority set (the shingles that most sets contain).

    The symmetric difference of two sets equals that of their deltas. Near-duplicates have few deltas, so the cost
    of a comparison scales with the number of edits rather than the text length.
    """

    def __init__(self, minhash: MinHash, sets: list[np.ndarray]) -> None:
        self._method = minhash
        self._sizes = np.array(list(map(len, sets)))
        rows, codes = _delta_encode(sets)
        code_counts = np.bincount(codes)
        self._distances = np.bincount(rows, minlength=len(sets))
        # A delta unique to one text can never be shared, so it is counted but not stored.
        is_shared = code_counts[codes] > 1
        self._codes = codes[is_shared]
        self._listed = np.bincount(rows[is_shared], minlength=len(sets))
        self._starts = lengths_to_offsets(self._listed)[:-1]
        self._marked = np.zeros(len(code_counts), bool)

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose similarity to `row` meets the threshold."""
        candidates = self._reaching(
            row, candidates, np.minimum(self._listed[candidates], self._listed[row])
        )
        row_codes = self._codes[self._starts[row] :][: self._listed[row]]
        counts = self._listed[candidates]
        self._marked[row_codes] = True
        hits = np.flatnonzero(
            self._marked[self._codes[concat_ranges(self._starts[candidates], counts)]]
        )
        self._marked[row_codes] = False
        return self._reaching(
            row, candidates, np.diff(np.searchsorted(hits, lengths_to_offsets(counts)))
        )

    def _reaching(
        self, row: int, candidates: np.ndarray, n_shared_deltas: np.ndarray
    ) -> np.ndarray:
        sym_diff_size = (
            self._distances[row] + self._distances[candidates] - 2 * n_shared_deltas
        )
        union_size = (self._sizes[row] + self._sizes[candidates] + sym_diff_size) // 2
        return candidates[
            self._method.is_similar(union_size - sym_diff_size, union_size)
        ]


def _delta_encode(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return (sorted set indices, shingle codes) for each set's symmetric difference with the majority set."""
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    codes, _ = pd.factorize(np.concatenate(sets))
    is_majority_code = 2 * np.bincount(codes) > len(sets)
    majority_codes = np.flatnonzero(is_majority_code)
    in_majority = is_majority_code[codes]
    # Each majority shingle is in over half the sets, so this matrix has fewer than two cells per input shingle.
    is_missing = np.ones((len(sets), len(majority_codes)), bool)
    is_missing[
        rows[in_majority], (np.cumsum(is_majority_code) - 1)[codes[in_majority]]
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    rows = np.append(rows[~in_majority], missing_rows)
    codes = np.append(codes[~in_majority], majority_codes[missing_cols])
    order = np.argsort(rows, kind="stable")
    return rows[order], codes[order]


def _compare_tile(minhash: MinHash, read_sets: SetReader, tile: pa.Table) -> pa.Table:
    bands, signatures = (
        tile[name]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(tile), -1)
        for name in ("bands", "signature")
    )
    initial_roots = tile["root"].to_numpy()
    sides = tile["side"].to_numpy()
    min_estimate = minhash.least_estimate
    roots = initial_roots.copy()
    load_sets = cache(
        lambda: DeltaEncodedSets(minhash, read_sets(tile["content"].combine_chunks()))
    )
    for row in range(1, len(tile)):
        candidates = np.flatnonzero(
            (roots[:row] != roots[row]) & (sides[:row] == -sides[row])
        )
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        estimates = minhash.estimate(signatures[row], signatures[candidates])
        candidates = candidates[
            np.argsort(-estimates)[: np.count_nonzero(estimates >= min_estimate)]
        ]
        # The best candidate usually merges the row into a component, whose other members can then be skipped.
        for batch in (candidates[:1], candidates[1:]):
            if len(batch := batch[roots[batch] != roots[row]]):
                merged_roots = np.append(
                    roots[load_sets().similar(row, batch)], roots[row]
                )
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return pa.table(
        {
            "node": initial_roots[roots != initial_roots],
            "root": roots[roots != initial_roots],
        }
    )
