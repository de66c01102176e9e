"""Vectorized 64-bit hashing of words and word n-grams for batches of texts. These helpers run on the executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd number nearest to 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# Sized so that the arrays derived from one chunk of text fit in a CPU core's cache.
CHUNK_BYTES = 1 << 20

_ROW_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of about `size` bytes each, without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // size, prepend=-1, append=-1))
    return [slice(start, stop) for start, stop in pairwise(boundaries.tolist())]


def text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose `text` column holds about `size` bytes."""
    return (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"], size)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class HashedWords:
    """A flat array of word hashes for a batch of texts, with the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace and hash each word. A null text has no words."""
        # Eight spaces of padding terminate each text's last word and keep 8-byte reads in bounds.
        padding = [pa.scalar(value, pa.large_binary()) for value in (b"", b" " * 8)]
        padded = pc.binary_join_element_wise(
            texts.fill_null("").cast(pa.large_binary()), *padding
        )
        offsets = np.frombuffer(padded.buffers()[1], np.int64, len(texts) + 1)
        data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        lengths = boundaries[1::2] - boundaries[::2]
        return cls(
            _hash_spans(data, starts, lengths),
            np.diff(np.searchsorted(starts, offsets)),
        )

    @property
    def firsts(self) -> np.ndarray:
        """The index of each text's first word."""
        return lengths_to_offsets(self.counts)[:-1]


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    u64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = (
        mix64(u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    if len(long_spans := np.flatnonzero(lengths > 8)):
        tail_block_counts = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, tail_block_counts)
        offsets = 8 * concat_ranges(1, tail_block_counts)
        blocks = (
            u64_view[starts[span_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
        )
        block_hashes = mix64(mix64(blocks) + offsets.astype(np.uint64) * GOLDEN_GAMMA)
        hashes[long_spans] += np.add.reduceat(
            block_hashes, lengths_to_offsets(tail_block_counts)[:-1]
        )
    return mix64(hashes)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from size 1 to `width`, at most doubling it each time."""
    current_width = 1
    while current_width < width:
        yield (step := min(current_width, width - current_width))
        current_width += step


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values."""
    for step in _doubling_steps(width):
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
    return hashes


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values
