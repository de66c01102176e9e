"""DataFrame helpers shared by sources and operators."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coopscope.functions.numbers import finite_or_zero, parse_number
from coopscope.functions.sql import named_columns

# A key is hot if it appears in more than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and can scan it without a Python task."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def fill_invalid_with_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns, if present, to double, replacing null, unparseable and non-finite values with 0."""
    expressions = {name: f"`{name}`" for name in df.columns}
    for name, sql_type in df.dtypes:
        if name in columns:
            expressions[name] = finite_or_zero(
                parse_number(expressions[name])
                if sql_type == "string"
                else expressions[name]
            )
    return df.select(*named_columns(**expressions))


def with_scalar_subqueries(df: DataFrame, *single_row_dfs: DataFrame) -> DataFrame:
    """Add the columns of DataFrames with at most one row, such as totals. An empty DataFrame adds nulls.

    Each becomes a scalar subquery, so Spark evaluates it once, checks its row count and needs no join.
    """
    subqueries = {
        f"_single_{index}": single_row_df.selectExpr("struct(*)").scalar()
        for index, single_row_df in enumerate(single_row_dfs)
    }
    columns = [f"`{name}`" for name in df.columns]
    return df.withColumns(subqueries).selectExpr(
        *columns, *(f"{name}.*" for name in subqueries)
    )


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter rows without predicate pushdown, for conditions on columns that are expensive to compute.

    Pushdown inlines the expression behind every column the predicate references, which would parse the
    same text several more times. Exploding an array of zero or one elements avoids this.
    """
    return df.selectExpr(
        "*", f"explode(if({condition}, array(0), array())) AS _kept"
    ).drop("_kept")


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping keys to a potentially skewed DataFrame.

    Otherwise Spark runs the final aggregation in the join stage, and adaptive query execution can neither
    measure this side for a broadcast nor split the skewed partition.
    """
    return aggregated_df.hint("rebalance")


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    count_column: str,
    row_count: int,
) -> DataFrame:
    """Inner join to a materialized lookup table with one row per key and that key's frequency in `count_column`.

    Rows with hot keys are never shuffled. There are fewer than `MAX_HOT_KEYS` such keys, so they can be broadcast.
    """
    hot_keys_df = F.broadcast(
        lookup_df.where(F.col(count_column) > row_count / MAX_HOT_KEYS)
    )
    return df.join(hot_keys_df, keys).unionByName(
        df.join(hot_keys_df, keys, "left_anti").join(lookup_df, keys)
    )
