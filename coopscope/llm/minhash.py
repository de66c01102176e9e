"""Compute shingle sets, b-bit MinHash signatures (Li and König 2010) and LSH band keys. Runs on executors."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coopscope.llm.words import (
    GOLDEN_GAMMA,
    HashedWords,
    lengths_to_offsets,
    ngram_hashes,
    mix64,
    concat_ranges,
)

# A candidate pair is verified on its full sets unless its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection."""

    # Minimum Jaccard similarity of word shingle sets for two texts to be near duplicates.
    threshold: float = 0.8
    shingle_words: int = 5
    # A signature stores the lowest `bits` bits of each of the `permutations` MinHash values.
    permutations: int = 256
    bits: int = 2
    # Maximum probability that a pair exactly at the threshold shares no band. Bands are as long as this allows.
    miss_chance: float = 1e-6
    seed: int = 42

    def __post_init__(self) -> None:
        sizes_valid = (
            self.shingle_words > 0
            and 0 < self.bits <= 32
            and self.permutations > 0 == self.permutations % 64
        )
        if not (0 < self.threshold <= 1 and sizes_valid and self.band_rows):
            raise ValueError(
                f"parameters out of range, or too few permutations for the threshold: {self}"
            )

    @property
    def band_rows(self) -> int:
        band_sizes = range(1, self.permutations + 1)
        false_negative_rates = {
            rows: (1 - self.threshold**rows) ** (self.permutations // rows)
            for rows in band_sizes
        }
        return max(
            (
                rows
                for rows in band_sizes
                if false_negative_rates[rows] <= self.miss_chance
            ),
            default=0,
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing.

        A text shorter than the shingle size yields a single shingle of all its words. A text with no words yields none.
        """
        words = HashedWords.of(pc.ascii_lower(texts))
        pad_width = self.shingle_words - 1
        padded = np.insert(
            words.hashes, np.repeat(words.firsts + words.counts, pad_width), 0
        )
        counts = np.maximum(words.counts - pad_width, words.counts > 0)
        shingles = ngram_hashes(padded, self.shingle_words)[
            concat_ranges(words.firsts + pad_width * np.arange(len(texts)), counts)
        ]
        return [
            _sorted_unique(shingles[start:stop])
            for start, stop in pairwise(lengths_to_offsets(counts).tolist())
        ]

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return MinHash values with one row per set and one column per permutation. Empty sets get zeros."""
        sizes = np.array(list(map(len, shingle_sets)))
        min_hashes = np.zeros((self.permutations, len(shingle_sets)), np.uint64)
        elements = np.concatenate(shingle_sets).astype(np.uint32) | 1
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.permutations, dtype=np.uint32
            )
            | 1
        )
        permuted = np.empty_like(elements)
        min_hashes[:, sizes > 0] = [
            np.minimum.reduceat(np.multiply(elements, m, out=permuted), starts)
            for m in multipliers
        ]
        # A product's low bits depend only on the element's low bits, so mix the bits before truncating.
        return mix64(min_hashes.T)

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per row and band. Keys match when all MinHash values in the band match."""
        rows_per_band = self.band_rows
        n_bands = self.permutations // rows_per_band
        keys = np.arange(n_bands, dtype=np.uint64)
        for row in range(rows_per_band):
            keys = mix64(
                keys * GOLDEN_GAMMA + min_hashes[:, row * n_bands : (row + 1) * n_bands]
            )
        return keys

    def pack(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack MinHash values into b-bit signatures, storing each bit plane in consecutive 64-bit words."""
        bit_planes = (
            min_hashes[:, None, :] >> np.arange(self.bits, dtype=np.uint64)[:, None]
        ) & np.uint64(1)
        return (
            np.packbits(bit_planes.astype(bool).ravel())
            .view(np.uint64)
            .reshape(len(min_hashes), -1)
        )

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from the fraction of matching values, corrected for random collisions."""
        differences = (others ^ signature).reshape(
            len(others), self.bits, self.permutations // 64
        )
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(differences, axis=1)).sum(
            axis=1
        )
        return 1 - n_mismatches / self.permutations / (1 - 2.0**-self.bits)

    @property
    def least_estimate(self) -> float:
        """The estimated similarity below which a pair can safely be rejected."""
        no_collision_prob = 1 - 2.0**-self.bits
        mismatch_prob = (1 - self.threshold) * no_collision_prob
        return (
            self.threshold
            - _STANDARD_ERRORS
            * math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.permutations)
            / no_collision_prob
        )

    def is_similar(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold with integer arithmetic, so that boundary cases such as 17/20 meet 0.85."""
        threshold = Fraction(self.threshold).limit_denominator()
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
