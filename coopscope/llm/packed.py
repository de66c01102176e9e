"""Executor-side helpers that pack compressed arrays into rows. One row per value would use several times the disk space."""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from coopscope.llm.words import to_list_array

ArrowRows = pa.Table | pa.RecordBatch

# Element types of the packed binary columns. Shuffle compression alone would leave them twice as large.
_PACKED_DTYPES = {
    **dict.fromkeys(("contexts", "words", "numbers", "uses"), np.dtype("<i8")),
    **dict.fromkeys(
        ("counts", "totals", "lower_counts", "lower_totals"), np.dtype("<i8")
    ),
    "backoff": np.dtype("<f8"),
    **dict.fromkeys(("tokens", "steps", "onward"), np.dtype("<i4")),
}


def unpack_column(rows: ArrowRows, name: str) -> np.ndarray:
    """Decode a column's arrays and concatenate them in row order."""
    if (dtype := _PACKED_DTYPES.get(name)) is None:
        return np.asarray(pc.list_flatten(rows[name]))
    buffers = map(zstandard.ZstdDecompressor().decompress, rows[name].to_pylist())
    if dtype.kind == "f":
        return np.frombuffer(b"".join(buffers), dtype)
    planes = np.hstack(
        [
            np.frombuffer(buffer, np.uint8).reshape(dtype.itemsize, -1)
            for buffer in buffers
        ]
    )
    return planes.T.ravel().view(dtype)


def pack_columns(
    arrays: Mapping[str, np.ndarray | pa.Array], offsets: np.ndarray | None = None
) -> dict[str, pa.Array]:
    """Pack each array into a single-row column, or split it into rows at `offsets` if given."""

    def pack_column(name: str, values: np.ndarray | pa.Array) -> pa.Array:
        row_offsets = np.array([0, len(values)]) if offsets is None else offsets
        if (dtype := _PACKED_DTYPES.get(name)) is None:
            return to_list_array(values, row_offsets)
        compress = zstandard.ZstdCompressor().compress
        data = np.ascontiguousarray(values, dtype)
        # Split integers into byte planes: the high bytes are mostly zero and compress best when contiguous.
        planes = (
            data[None]
            if dtype.kind == "f"
            else data.view(np.uint8).reshape(-1, dtype.itemsize).T.copy()
        )
        return pa.array(
            [
                compress(planes[:, start:stop].tobytes())
                for start, stop in pairwise(row_offsets.tolist())
            ],
            pa.binary(),
        )

    return {name: pack_column(name, values) for name, values in arrays.items()}


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def binary_schema(*names: str) -> str:
    """Return the DDL schema string for the given packed columns."""
    return ", ".join(f"{name} binary" for name in names)
