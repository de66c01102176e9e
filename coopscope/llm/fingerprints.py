"""Lempel-Ziv fingerprints for approximating compression-based text similarity.

A text is parsed into an LZ78 phrase dictionary, and its fingerprint is a bottom-k sketch of the phrase hashes
(Raff and Nicholas 2017).
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopscope.llm.columns import sanitize_utf8

SIGNATURE_SIZE = 128


def lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary, where each phrase is the shortest unseen prefix of the remaining text."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def _signature(text: str, size: int) -> str:
    hashes = np.sort(
        np.fromiter(
            map(xxhash.xxh32_intdigest, map(str.encode, lz78_phrases(text))), np.uint32
        )
    )
    return hashes[np.diff(hashes, prepend=-1) > 0][:size].astype(">u4").tobytes().hex()


def fingerprint(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the `size` smallest 32-bit phrase hashes of the full text, in ascending order, as a hex string.

    Identical texts have identical fingerprints. Short texts have fewer hashes, and null or empty texts have none.
    """

    @F.arrow_udf("string")
    def lempel_ziv_signature(texts: pa.Array) -> pa.Array:
        return pa.array([_signature(text.as_py(), size) for text in texts], pa.string())

    return lempel_ziv_signature(sanitize_utf8(text))


def likeness(
    first: Column | str, second: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from fingerprints of the given `size`.

    The estimate is the fraction of the union's smallest hashes present in both. Two empty or null fingerprints score 1.
    """
    left, right = (
        F.regexp_extract_all(F.coalesce(column, F.lit("")), F.lit(".{8}"), 0)
        for column in (first, second)
    )
    bottom_k = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    shared = F.array_intersect(bottom_k, F.array_intersect(left, right))
    return F.coalesce(F.try_divide(F.size(shared), F.size(bottom_k)), F.lit(1.0))


def compare_texts(
    df: DataFrame, *other_columns: str, size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Replace `text` with `fingerprint`, and each of `other_columns` with `<name>_fingerprint` and `near_<name>`.

    `near_<name>` is that column's similarity to `text` (see `likeness`). A text repeated in the next row, as happens
    after `with_next_text`, is parsed only once. Nulls are treated as empty, and texts are never truncated. All rows
    are preserved, and empty input produces no rows. Other columns pass through unless an output column has their name.
    """
    text_columns = ["text", *other_columns]
    fingerprint_columns = [
        "fingerprint",
        *(f"{name}_fingerprint" for name in other_columns),
    ]
    passthrough = df.drop(*text_columns, *fingerprint_columns)

    def fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_signature = lru_cache(2 * len(text_columns))(
            partial(_signature, size=size)
        )
        for batch in batches:
            rows = zip(*batch.select(text_columns).columns, strict=True)
            signatures = [
                [cached_signature(text.as_py()) for text in row] for row in rows
            ]
            columns = dict(
                zip(fingerprint_columns, zip(*signatures, strict=True), strict=True)
            )
            yield pa.record_batch(
                {name: batch[name] for name in batch.column_names[len(text_columns) :]}
                | columns
            )

    sanitized = df.select(
        *(sanitize_utf8(name).alias(name) for name in text_columns),
        *(f"`{name}`" for name in passthrough.columns),
    )
    schema = passthrough.withColumns(
        dict.fromkeys(fingerprint_columns, F.lit(None).cast("string"))
    ).schema
    similarities = {
        f"near_{name}": likeness("fingerprint", f"{name}_fingerprint", size)
        for name in other_columns
    }
    return sanitized.mapInArrow(fingerprint_rows, schema).withColumns(similarities)
