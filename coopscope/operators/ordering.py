"""Deduplicate, rank and number rows without shuffling an entire table or group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coopscope.functions.sql import named_columns
from coopscope.schemas import RUN_BITS
from coopscope.session import checkpoint_rows
from coopscope.sources.folder import Folder

SortOrder = Sequence[str | Column]

# Maximum rows per task in a top-k selection. Slices beyond this use a distributed sort.
MAX_TOP_ROWS = 10_000
_RUNS_PER_PARTITION = 1 << 15


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order`, which must be unique within each key.

    This is an aggregation, so a hot key is reduced to one row per task before the shuffle. All columns
    are shuffled, so select the needed ones first.
    """
    struct_fields = dict.fromkeys(
        name for name in (*order, *rows.columns) if name not in keys
    )
    latest = rows.groupBy(*keys).agg(
        *named_columns(_last=f"max(struct({', '.join(struct_fields)}))")
    )
    return latest.selectExpr(
        *(name if name in keys else f"_last.{name}" for name in rows.columns)
    )


def top_rows(
    rows: DataFrame, order: SortOrder, limit: int, output_col: str = "list_rank"
) -> DataFrame:
    """Return the first `limit` rows, ranked from 1. The ranking window is applied after the limit."""
    return (
        rows.orderBy(*order)
        .limit(limit)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order)))
    )


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `list_rank`.

    Spark applies a limit of up to 1,000 within each task before the shuffle, so a skewed group stays small.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("list_rank", rank).where(f"list_rank <= {limit:d}")


def sort_with_row_id(
    rows: DataFrame, order: SortOrder, output_col: str = "row_no"
) -> DataFrame:
    """Sort rows globally and add a monotonically increasing row id, which may have gaps.

    The sorted rows are checkpointed, so the ids stay stable when an executor is lost.
    """
    return checkpoint_rows(
        rows.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )


def with_consecutive_index(
    sorted_rows: DataFrame, output_col: str, row_id_col: str = "row_no"
) -> DataFrame:
    """Add a gapless 1-based index to the unfiltered output of `sort_with_row_id`. Collects one count per sort partition."""
    run_sql = f"int(shiftright({row_id_col}, {RUN_BITS}))"
    run_sizes = dict(sorted_rows.groupBy(F.expr(run_sql)).count().collect())
    start_indices = accumulate(
        (run_sizes.get(index, 0) for index in range(max(run_sizes, default=0))),
        initial=1,
    )
    index_in_run = f"{row_id_col} % shiftleft(1L, {RUN_BITS})"
    return sorted_rows.withColumn(
        output_col,
        F.expr(
            f"from_json('{list(start_indices)}', 'array<bigint>')[{run_sql}] + {index_in_run}"
        ),
    )


def with_prefix_sum(
    rows: DataFrame,
    output_col: str,
    value_col: str,
    *,
    part: str,
    order: SortOrder,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of `value_col` within each group, ordered by `part` and then `order`.

    Uses two windows: one over the rows of a single part, and one over the per-part totals. Rows that tie in
    `order` are still accumulated one at a time. The `group` and `part` columns must not be null.
    """
    part_offset = F.sum("_total").over(
        Window.partitionBy(*group).orderBy(part)
    ) - F.col("_total")
    totals = rows.groupBy(*group, part).agg(F.sum(value_col).alias("_total"))
    offsets = totals.select(*group, part, part_offset.alias("_offset"))
    running_window = (
        Window.partitionBy(*group, part)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_prefix_sum = F.sum(value_col).over(running_window) - F.col(value_col)
    return (
        rows.join(offsets, [*group, part])
        .withColumn(output_col, F.col("_offset") + local_prefix_sum)
        .drop("_offset")
    )


def renumber_rows(rows: DataFrame, output_col: str) -> DataFrame:
    """Add a gapless 1-based row number across any number of complete `row_no` runs, such as those of a raw CSV.

    Run sizes are computed eagerly, and only once. The offsets are written to a table before the join, because only
    then does Spark know their size and can avoid shuffling the rows.
    """
    with_run = rows.withColumn("run", F.expr(f"shiftright(row_no, {RUN_BITS})"))
    run_sizes = checkpoint_rows(
        with_run.groupBy("run")
        .count()
        .withColumn("runs", F.expr(f"run DIV {_RUNS_PER_PARTITION}"))
    )
    offsets = with_prefix_sum(
        run_sizes, "run_offset", "count", part="runs", order=["run"]
    ).select("run", "run_offset")
    stored_offsets = Folder.for_output(rows.sparkSession, None).write_table(
        "run_offsets", offsets
    )
    row_number = F.expr(f"run_offset + row_no % shiftleft(1L, {RUN_BITS}) + 1")
    return (
        with_run.join(stored_offsets, "run")
        .withColumn(output_col, row_number)
        .drop("run", "run_offset")
    )


def renumber_rows_by_group(rows: DataFrame, group: str, output_col: str) -> DataFrame:
    """Add a 1-based row number within each group. Groups must be contiguous in `row_no` order.

    Offsets are joined on group and run, so a skewed group is split over as many tasks as it has runs. The offsets
    are computed eagerly, so each use of the result scans the rows only once.
    """
    with_run = rows.withColumn("run", F.expr(f"shiftright(row_no, {RUN_BITS})"))
    preceding_count = (
        f"sum(run_size) OVER (PARTITION BY {group} ORDER BY run) - run_size"
    )
    offsets = checkpoint_rows(
        with_run.groupBy(group, "run")
        .agg(*named_columns(run_size="count(*)", run_start="min(row_no)"))
        .select(
            group,
            "run",
            *named_columns(run_offset=f"{preceding_count} - run_start + 1"),
        )
    )
    return with_run.join(offsets, [group, "run"]).select(
        *rows.columns, *named_columns(**{output_col: "row_no + run_offset"})
    )


def with_global_row_number(
    rows: DataFrame, order: SortOrder, output_col: str
) -> DataFrame:
    """Add each row's 1-based position in the sort order. This is a distributed `row_number` over the table."""
    return with_consecutive_index(
        sort_with_row_id(rows, order, output_col), output_col, output_col
    )


def slice_rows(
    rows: DataFrame, order: SortOrder, offset: int = 0, limit: int | None = None
) -> DataFrame:
    """Skip `offset` rows and return the next `limit`, each with its `list_position` in the global sort order."""
    if limit is not None and offset + limit <= MAX_TOP_ROWS:
        ranked = top_rows(rows, order, offset + limit, "list_position")
        numbered = ranked.withColumn("list_position", F.expr("bigint(list_position)"))
    else:
        numbered = with_global_row_number(rows, order, "list_position")
    after_offset = numbered.where(f"list_position > {offset:d}")
    return (
        after_offset
        if limit is None
        else after_offset.where(f"list_position <= {offset + limit:d}")
    )
