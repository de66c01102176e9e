"""Interpolated Kneser-Ney character models in sorted hash arrays. These run inside tasks."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

from coopscope.llm.words import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges

_SPACE = ord(" ")
# What a model has not seen shares its leftover probability evenly among so many characters.
ALPHABET_SIZE = 1 << 16


@dataclass(frozen=True)
class CharNgrams:
    """The character n-grams of several texts: the distinct ones as matrix rows, and which stands at each place."""

    distinct: np.ndarray
    places: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], order: int) -> Self:
        """Letters and combining marks count in lower case, and whatever follows a word as one space."""
        joined = "".join(f"{' ' * (order - 1)}{text} " for text in texts)
        symbols = _normalize_code_points(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        )
        starts = lengths_to_offsets(np.array([len(text) + order for text in texts]))

        is_letter = symbols != _SPACE
        predicted = is_letter | np.roll(is_letter, 1)
        kept = predicted.copy()
        kept[concat_ranges(starts[:-1], np.full(len(texts), order - 1))] = True
        symbols = symbols[kept]
        ends = np.flatnonzero(predicted[kept])

        hashes = symbols
        for _ in range(order - 1):
            hashes = np.roll(hashes, 1) * GOLDEN_GAMMA + symbols
        places, keys = pd.factorize(hashes[ends])
        examples = np.empty(len(keys), np.int64)
        examples[places] = ends
        distinct = symbols[examples[:, None] + np.arange(1 - order, 1)]
        return cls(
            distinct, places, np.add.reduceat(predicted, starts[:-1], dtype=np.int64)
        )

    def means(self, values: np.ndarray) -> np.ndarray:
        """Per text, the mean of a value given per distinct n-gram; 0 for a text without any."""
        filled = self.lengths > 0
        sums = np.zeros(len(self.lengths))
        sums[filled] = np.add.reduceat(
            values[self.places], lengths_to_offsets(self.lengths)[:-1][filled]
        )
        return sums / np.maximum(self.lengths, 1)


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    present = np.flatnonzero(np.bincount(code_points))
    table = np.full(present[-1] + 1, _SPACE, np.uint64)
    for code in present.tolist():
        if unicodedata.category(chr(code))[0] in "LM":
            table[code] = ord(chr(code).lower()[0])
    return table[code_points]


def _ngram_keys(grams: np.ndarray) -> np.ndarray:
    keys = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        keys = keys * GOLDEN_GAMMA + column
    return keys


class NgramLevel(NamedTuple):
    """One order of a model: probability = the n-gram's share + its context's rest * the lower order's."""

    gram_keys: np.ndarray
    shares: np.ndarray
    context_keys: np.ndarray
    rests: np.ndarray


def fit_levels(texts: Sequence[str], order: int) -> list[NgramLevel]:
    """The levels of a model, lowest first. Below the top, an n-gram counts the characters that it follows."""
    sample = CharNgrams.of(texts, order)
    grams = sample.distinct
    weights = np.bincount(sample.places)
    levels = []
    for _ in range(order):
        gram_keys, firsts, same = np.unique(
            _ngram_keys(grams), return_index=True, return_inverse=True
        )
        grams = grams[firsts]
        counts = np.bincount(same, weights)
        context_keys, context = np.unique(
            _ngram_keys(grams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context, counts)
        once = np.sum(counts == 1)
        twice = np.sum(counts == 2)
        discount = once / (once + 2 * twice) if once and twice else 0.5
        rests = discount * np.bincount(context) / totals
        levels.append(
            NgramLevel(
                gram_keys, (counts - discount) / totals[context], context_keys, rests
            )
        )
        grams, weights = grams[:, 1:], np.ones(len(grams))
    return levels[::-1]


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float
) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def probabilities(levels: Sequence[NgramLevel], grams: np.ndarray) -> np.ndarray:
    """The probability of each n-gram's last character after its earlier ones."""
    result = np.full(len(grams), 1 / ALPHABET_SIZE)
    for length, (gram_keys, shares, context_keys, rests) in enumerate(levels, start=1):
        suffix = grams[:, -length:]
        rest = _lookup_sorted(context_keys, rests, _ngram_keys(suffix[:, :-1]), 1.0)
        result = (
            _lookup_sorted(gram_keys, shares, _ngram_keys(suffix), 0.0) + rest * result
        )
    return result


def cross_entropies(
    models: Sequence[Sequence[NgramLevel]], texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Bits per character of each text (rows) under each model (columns), and the characters counted."""
    grams = CharNgrams.of(texts, len(models[0]))
    bits = [
        grams.means(-np.log2(probabilities(levels, grams.distinct)))
        for levels in models
    ]
    return np.column_stack(bits), grams.lengths
