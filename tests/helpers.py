"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from coopscope.frames import create_local_df
from coopscope.schemas import TABLE_SCHEMAS
from coopscope.session import checkpoint_rows

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<k:int,inertia:double>>": pa.list_(
        pa.struct([("k", pa.int32()), ("inertia", pa.float64())])
    ),
}


def make_arrow_table(name: str, rows: Iterable[Sequence[Any]]) -> pa.Table:
    """Build an Arrow table from tuples, using the schema of the named table."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[sql_type])
            for column, sql_type in TABLE_SCHEMAS[name].items()
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence[Any]]]) -> str:
    """Write one Parquet file per table to `data_dir` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_stored_rows(data_dir: str | Path, name: str) -> list[tuple]:
    """Read the rows of a Parquet table without Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_SCHEMAS:
                connection.register(path.stem, pq.read_table(path))
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def make_distributed_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a checkpointed DataFrame, since inlining thousands of rows in the query plan slows down planning."""
    return checkpoint_rows(create_local_df(spark, rows, schema))


def evaluate_expression(
    spark: SparkSession,
    expression: str,
    values: Iterable[Any],
    sql_type: str = "string",
) -> list[Any]:
    """Evaluate an expression with each value as column `v`. The shuffle makes it run as generated code in a task."""
    df = create_local_df(
        spark, enumerate(values), f"place int, v {sql_type}"
    ).repartition(2)
    return [
        result for _, result in sorted(df.selectExpr("place", expression).collect())
    ]


def _sort_key(row: Sequence[Any]) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-11,
) -> None:
    """Assert that both inputs contain the same rows, ignoring order. Floats are compared within `tolerance`."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _is_close(*pair, tolerance) for pair in zip(left, right, strict=True)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)
