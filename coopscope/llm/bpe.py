"""Byte-level BPE using dynamic programming over prefixes, producing the same ids as the `tokenizers` library.

A token sequence is the encoding of its bytes if and only if the same holds for every adjacent pair of tokens.
Each prefix of a text therefore has exactly one possible last token. An Aho-Corasick automaton lists the tokens
that end at that position, and only one is compatible with the last token of the prefix before it. Backtracking
from the end yields the ids in time linear in the text length.
"""

import json
import math
import re
import struct
import sys
from collections.abc import Callable, Hashable, Iterator
from functools import cache
from pathlib import Path
from typing import Any, NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopscope.llm.columns import sanitize_utf8, with_struct_fields
from coopscope.llm.words import to_list_array, lengths_to_offsets, chunk_slices

# Byte-level pre-tokenization splits text into pieces. Tokens never cross a piece boundary.
_PRETOKENIZER_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
_CHARACTER_CLASSES = {"letter": r"\p{L}", "number": r"\p{N}", "space": r"\s"}
_BASIC_PLANE_END = 0xFFFF
# Bytes that map to themselves in a vocabulary file. The rest map to consecutive code points from U+0100.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Capacity of each per-task cache (pieces or pairs). An entry costs 16, plus its length if the value is bytes.
_CACHE_CAPACITY = 8 << 20
_DECODE_BATCH_ROWS = 256


class Vocabulary(NamedTuple):
    """The definition of a byte-level BPE tokenizer."""

    # Token bytes, indexed by id.
    tokens: list[bytes]
    # (left, right, merged) ids, in rank order.
    merges: list[tuple[int, int, int]]
    # Special tokens, which always encode to a single id.
    specials: dict[str, int]
    # Inclusive code point ranges for letters, numbers and whitespace.
    classes: dict[str, list[tuple[int, int]]]


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a `tokenizers` JSON file. The file is only needed on the machine that submits the job."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        config["normalizer"],
        pretokenizer.get("add_prefix_space"),
        *map(model.get, options),
    ]
    unsupported += [
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (model["type"], pretokenizer.get("type"), pretokenizer.get("use_regex")) != (
        "BPE",
        "ByteLevel",
        True,
    ) or any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE)
    byte_decoder = dict(enumerate(non_printable, start=0x100))
    ids = model["vocab"]
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    bytes_by_id = {token_id: text.encode() for text, token_id in special_tokens.items()}
    bytes_by_id |= {
        ids[text]: text.translate(byte_decoder).encode("latin-1")
        for text in ids.keys() - special_tokens
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    classes = {
        name: _code_point_ranges(pattern)
        for name, pattern in _CHARACTER_CLASSES.items()
    }
    return Vocabulary(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        merges,
        special_tokens,
        classes,
    )


@cache
def _code_point_ranges(character_class: str) -> list[tuple[int, int]]:
    """Return a character class's code point ranges according to `tokenizers`. Python's Unicode version may differ."""
    all_chars = (
        "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    )
    matching_chars = tokenizers.normalizers.Replace(
        tokenizers.Regex(f"[^{character_class}]+"), ""
    ).normalize_str(all_chars)
    code_points = np.frombuffer(matching_chars.encode("utf-32-le"), np.uint32)
    return [
        (int(run[0]), int(run[-1]))
        for run in np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    ]


def _compile_pretokenizer(vocabulary: Vocabulary, max_code_point: int) -> re.Pattern:
    """Compile the pre-tokenizer regex for text with no code point above `max_code_point`."""
    classes = {
        name: "".join(
            rf"\U{first:08x}-\U{last:08x}"
            for first, last in ranges
            if first <= max_code_point
        )
        for name, ranges in vocabulary.classes.items()
    }
    return re.compile(_PRETOKENIZER_PATTERN.format(**classes))


class _BoundedCache(dict):
    """A memoization cache that evicts all entries once it exceeds its capacity."""

    def __init__(self, function: Callable[[Any], bytes | bool]) -> None:
        self._function, self._size = function, 0

    def __missing__(self, key: Hashable) -> bytes | bool:
        if self._size > _CACHE_CAPACITY:
            self.clear()
            self._size = 0
        self[key] = value = self._function(key)
        self._size += 16 if isinstance(value, bool) else 16 + len(value)
        return value


def _make_pair_checker(vocabulary: Vocabulary) -> Callable[..., bool]:
    """Build a predicate that checks whether a token pair is unchanged by the merges below a given rank."""
    merges = vocabulary.merges
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    rank_by_token = [-1] * len(vocabulary.tokens)

    def is_compatible(pair: tuple[int, int], rank_limit: float = math.inf) -> bool:
        # Undo both tokens' merges in reverse order, checking that no merge across their boundary would apply first.
        left, right = pair
        while ranks.get((left, right), math.inf) >= rank_limit:
            if rank_by_token[left] > rank_by_token[right]:
                rank_limit = rank_by_token[left]
                left = merges[rank_limit][1]
            elif rank_by_token[right] >= 0:
                rank_limit = rank_by_token[right] + 1
                right = merges[rank_limit - 1][0]
            else:
                return True
        return False

    for rank, (left, right, merged) in enumerate(merges):
        parts_exist = all(
            rank_by_token[part] >= 0 or len(vocabulary.tokens[part]) == 1
            for part in (left, right)
        )
        if not (parts_exist and is_compatible((left, right), rank)):
            raise ValueError(
                f"merge {rank} can never apply, so this vocabulary was not made by BPE"
            )
        rank_by_token[merged] = rank
    return is_compatible


def _make_piece_encoder(vocabulary: Vocabulary) -> Callable[[str], bytes]:
    is_compatible = _BoundedCache(_make_pair_checker(vocabulary))
    token_lengths = list(map(len, vocabulary.tokens))
    single_byte_tokens = (
        token for token, length in enumerate(token_lengths) if length == 1
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for token in (*single_byte_tokens, *(merged for _, _, merged in vocabulary.merges)):
        automaton.add_word(vocabulary.tokens[token].decode("latin-1"), token)
    automaton.make_automaton()

    def encode_piece(piece: str) -> bytes:
        content = piece.encode().decode("latin-1")
        last_token = [-1] * len(content)
        for end, token in automaton.iter(content):
            if last_token[end] < 0 and (
                (previous_end := end - token_lengths[token]) < 0
                or is_compatible[last_token[previous_end], token]
            ):
                last_token[end] = token
        ids, end = [], len(content) - 1
        while end >= 0:
            ids.append(last_token[end])
            end -= token_lengths[last_token[end]]
        return struct.pack(f"<{len(ids)}I", *reversed(ids))

    return encode_piece


class _Encoder:
    """Encodes text as token ids packed into little-endian 32-bit integers. Each task creates its own instance."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._pieces = _BoundedCache(_make_piece_encoder(vocabulary))
        self._specials = {
            text: struct.pack("<I", token_id)
            for text, token_id in vocabulary.specials.items()
        }
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = (
            re.compile(f"({'|'.join(map(re.escape, longest_first))})")
            if longest_first
            else None
        )
        # Ranges outside the Basic Multilingual Plane slow the regex down, so most texts use a pattern without them.
        self._basic, self._full = (
            _compile_pretokenizer(vocabulary, max_code_point)
            for max_code_point in (_BASIC_PLANE_END, sys.maxunicode)
        )
        self._beyond_basic = re.compile(f"[^\0-{chr(_BASIC_PLANE_END)}]")

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._encode, texts.to_pylist()), pa.binary())

    def _encode(self, text: str) -> bytes:
        parts = self._special.split(text) if self._special else [text]
        return b"".join(
            self._specials[part] if index % 2 else self._ordinary(part)
            for index, part in enumerate(parts)
        )

    def _ordinary(self, text: str) -> bytes:
        pretokenizer = (
            self._basic
            if text.isascii() or not self._beyond_basic.search(text)
            else self._full
        )
        return b"".join(map(self._pieces.__getitem__, pretokenizer.findall(text)))


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    lengths = pc.binary_length(packed).to_numpy() // 4
    return to_list_array(
        np.frombuffer(b"".join(packed.to_pylist()), "<i4"), lengths_to_offsets(lengths)
    )


def _decode(tokens: pa.Array, ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))),
        flat_ids,
        None,
    )
    token_bytes = to_list_array(
        tokens.take(valid_ids).fill_null(b""),
        lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
    )
    contents = pc.binary_join(token_bytes, pa.scalar(b"")).to_pylist()
    return pa.array(
        [content.decode(errors="replace") for content in contents], pa.string()
    )


def _apply_tokenizer_udf(
    df: DataFrame,
    vocabulary: Vocabulary,
    process_batches: Callable,
    result_type: str,
    column: Column,
) -> Column:
    """Apply `process_batches(vocabulary, batches)` to a column, broadcasting the vocabulary (as large as its file)."""
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @F.arrow_udf(result_type)
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return process_batches(Vocabulary(*broadcast_vocabulary.value), batches)

    return tokenize(column)


def _encode_chunks(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    encoder = _Encoder(vocabulary)
    return (encoder(texts[chunk]) for texts in batches for chunk in chunk_slices(texts))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text` into `token_ids`, replacing any existing column with that name.

    Null or empty text produces no ids, and there is no length limit. Special tokens in the text map to their ids,
    but none are added. All rows, including duplicates, keep their other columns. Empty input returns no rows.
    """

    def encode_batches(
        vocabulary: Vocabulary, batches: Iterator[pa.Array]
    ) -> Iterator[pa.Array]:
        return map(_unpack_ids, _encode_chunks(vocabulary, batches))

    return docs.withColumn(
        "token_ids",
        _apply_tokenizer_udf(
            docs, vocabulary, encode_batches, "array<int>", sanitize_utf8("text")
        ),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids`, including special tokens, into `decoded`, replacing any existing column with that name.

    A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD. All rows
    are preserved, and empty input returns no rows.
    """

    def decode_batches(
        vocabulary: Vocabulary, batches: Iterator[pa.Array]
    ) -> Iterator[pa.Array]:
        tokens = pa.array(vocabulary.tokens)
        chunks = (
            ids[start : start + _DECODE_BATCH_ROWS]
            for ids in batches
            for start in range(0, len(ids), _DECODE_BATCH_ROWS)
        )
        return (_decode(tokens, chunk) for chunk in chunks)

    return df.withColumn(
        "decoded",
        _apply_tokenizer_udf(
            df, vocabulary, decode_batches, "string", F.col("token_ids")
        ),
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, adding `packed_ids` (little-endian 32-bit integers) and `decoded`.

    Both are empty for null text and replace existing columns with the same names. Rows are preserved as in `encode`.
    """

    def round_trip_batches(
        vocabulary: Vocabulary, batches: Iterator[pa.Array]
    ) -> Iterator[pa.Array]:
        tokens = pa.array(vocabulary.tokens)
        for packed in _encode_chunks(vocabulary, batches):
            yield pa.StructArray.from_arrays(
                [packed, _decode(tokens, _unpack_ids(packed))],
                ["packed_ids", "decoded"],
            )

    return with_struct_fields(
        docs,
        _apply_tokenizer_udf(
            docs,
            vocabulary,
            round_trip_batches,
            "packed_ids binary, decoded string",
            sanitize_utf8("text"),
        ),
    )
