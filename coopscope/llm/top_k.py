"""Exact top-k inner product search over vectors bucketed by norm.

Items are range-partitioned into shards by norm. The shard with the largest norms gives each query a lower bound on
its k-th score. Each query block is then compared only with shards whose norms can reach that bound, and tasks prune
further by bucket. Pairs are never materialized as rows: a task emits at most k results per query.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopscope.frames import create_local_df
from coopscope.llm.norm_buckets import TOLERANCE, Vectors, search
from coopscope.llm.tables import ScratchTables, materialize
from coopscope.operators.ordering import top_per_group

# Number of queries a task scores per matrix multiplication.
_STRIP_ROWS = 1024
_NO_THRESHOLD = -(2**63)


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component x to floor(scale * x), clamped to int64. Non-finite components become null."""
    doubles = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    return F.transform(
        doubles, lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * scale))
    )


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    task_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top k inner products as a materialized (query_id, rank, vec_id, score) table.

    Both inputs need a `vec_id` and an integer `vector`. Ties are broken by the smaller id, and all items are
    returned if there are fewer than k. `skip_own` excludes self-matches, where the item has the query's id.

    Rows with a null id, vector or component are ignored. Shorter vectors are zero-padded, and scores are clamped
    to the int64 range. A duplicate item can be returned once per row, and queries with the same id share one result
    list with the best scores across all of them. Other columns are ignored regardless of name. If either input is
    empty, so is the result. `task_rows` is the approximate number of rows per task from each input.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def select_top_k(scores: DataFrame) -> DataFrame:
        return top_per_group(
            scores, ["query_id"], [F.desc("score"), "vec_id"], k
        ).withColumnRenamed("list_rank", "rank")

    def search_tiles(query_df: DataFrame, item_df: DataFrame) -> DataFrame:
        renamed = item_df.withColumnsRenamed(
            {"block": "for_block", "shard": "of_shard"}
        )
        tiles = query_df.groupBy("block", "shard").cogroup(
            renamed.groupBy("for_block", "of_shard")
        )
        schema = "query_id long, vec_id long, score long"
        return tiles.applyInArrow(
            lambda block, shard: _search_tile(k, skip_own, block, shard), schema
        )

    with ScratchTables(items.sparkSession) as scratch:
        shard_count, block_count = (
            df.count() // task_rows + 1 for df in (items, queries)
        )
        by_norm = _with_norm(items).repartitionByRange(
            shard_count, F.desc("length"), "vec_id"
        )
        shards = scratch.store(by_norm.withColumn("shard", F.spark_partition_id()))
        block = F.pmod(F.hash("vec_id"), F.lit(block_count))
        blocks = scratch.store(
            _with_norm(queries).distinct().withColumn("block", block)
        )

        unbounded = blocks.withColumns(
            {"shard": F.lit(0), "floor": F.lit(_NO_THRESHOLD)}
        )
        block_ids = F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
        initial_top_k = scratch.store(
            select_top_k(
                search_tiles(
                    unbounded, shards.where("shard = 0").withColumn("block", block_ids)
                )
            )
        )

        thresholds = initial_top_k.where(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        threshold = F.coalesce("floor", F.lit(_NO_THRESHOLD))
        bounded = scratch.store(
            blocks.join(thresholds, "vec_id", "left").withColumn("floor", threshold)
        )
        candidate_tiles = _candidate_tiles(bounded, shards)
        scores = search_tiles(
            bounded.join(candidate_tiles, "block"),
            shards.join(candidate_tiles, "shard"),
        )
        return materialize(
            select_top_k(scores.unionByName(initial_top_k.drop("rank"))).select(
                "query_id", "rank", "vec_id", "score"
            )
        )


def _with_norm(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return typed.withColumn("length", norm).where(
        "vec_id IS NOT NULL AND length IS NOT NULL"
    )


def _candidate_tiles(queries: DataFrame, shards: DataFrame) -> DataFrame:
    """Return the (block, shard) pairs, excluding shard 0, that could contain a top-k result for a query in the block.

    Collects one value per block and one per shard to the driver.
    """
    max_norms = np.array(
        sorted(shards.groupBy("shard").agg(F.max("length")).collect())
    ).reshape(-1, 2)
    required_norms = (
        queries.groupBy("block")
        .agg(F.min(F.col("floor") / F.greatest("length", F.lit(1.0))))
        .collect()
    )
    negated_bounds = -max_norms[:, 1] * (1 + TOLERANCE)
    shard_counts = (
        (block, np.searchsorted(negated_bounds, -norm, side="right"))
        for block, norm in required_norms
    )
    last_shards = [
        (block, int(max_norms[count - 1, 0])) for block, count in shard_counts if count
    ]
    pending_blocks = create_local_df(
        shards.sparkSession, last_shards, "block int, depth int"
    ).where("depth > 0")
    return pending_blocks.select(
        "block", F.explode(F.sequence(F.lit(1), "depth")).alias("shard")
    )


def _as_vectors(table: pa.Table, dim: int) -> Vectors:
    matrix = np.zeros((len(table), dim), np.int64)
    sizes = pc.list_value_length(table["vector"]).to_numpy()
    matrix[np.arange(dim) < sizes[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return Vectors(table["vec_id"].to_numpy(), matrix, table["length"].to_numpy())


def _search_tile(
    k: int, skip_own: bool, query_block: pa.Table, item_shard: pa.Table
) -> pa.Table:
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1
        for table in (query_block, item_shard)
    )
    queries = _as_vectors(query_block, dim)
    items = _as_vectors(item_shard, dim)
    thresholds = query_block["floor"].to_numpy()
    results = [np.empty((0, 3), np.int64)]
    for start in range(0, len(queries), _STRIP_ROWS):
        batch = slice(start, start + _STRIP_ROWS)
        results.append(
            search(queries[batch], thresholds[batch], items, k, skip_own)
            + [start, 0, 0]
        )
    query_idx, vec_ids, scores = np.concatenate(results).T
    return pa.table(
        {"query_id": queries.ids[query_idx], "vec_id": vec_ids, "score": scores}
    )
