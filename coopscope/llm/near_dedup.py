"""Group near-duplicate documents using b-bit MinHash.

Two texts form a candidate pair if they share an LSH band. Pairs whose packed signatures give a high enough similarity
estimate are verified on the full shingle sets. The groups are the connected components of the verified pairs.

LSH buckets with the same minimum document id (the pivot) form a neighbourhood. A neighbourhood that fits in one block
is compared as a single tile by `tiles`. Members of oversized neighbourhoods are handled by `crowds`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopscope.functions.sql import named_columns
from coopscope.llm.columns import ROW_KEY, unique_column_name, row_key, join_by_row_key
from coopscope.llm.components import connected_components
from coopscope.llm.crowds import link_dense_candidates
from coopscope.llm.minhash import MinHash
from coopscope.llm.tables import ScratchTables, broadcast_if_small, lookup, materialize
from coopscope.llm.tiles import SET_KEY, compare_tiles
from coopscope.llm.words import to_list_array, text_chunks

# Each text weighs at least 1 / _BLOCK_TEXTS of a block, which bounds the pairs per task as well as the shingles.
_BLOCK_TEXTS = 1024
_SKETCH = "doc_id long, text_hash long, n_shingles long, set_hash binary, signature array<long>, bands array<long>"


def group_near_duplicates(
    docs: DataFrame, method: MinHash = MinHash(), *, block_shingles: int = 1 << 19
) -> DataFrame:
    """Return a materialized table of (doc_id, n_shingles, component_id, kept, text_hash), one row per input row.

    `component_id` is the minimum id in the connected component, and the document with that id is marked `kept`.
    Null texts and texts with no words match nothing. Rows with a null id also match nothing, get a null component
    and are kept. Rows that share an id are treated as one document, with the matches of all its texts. Texts are
    never truncated. Columns other than `doc_id` and `text` are ignored, and empty input gives empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), row_key()[1], "text")
    with ScratchTables(docs.sparkSession) as scratch:
        sketches = scratch.store(
            texts.mapInArrow(partial(_compute_sketches, method), _SKETCH)
        )
        valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        first_sketch = F.min(
            F.struct("doc_id", "text_hash", "n_shingles", "signature", "bands")
        ).alias("first")
        grouped = valid_sketches.groupBy("set_hash").agg(
            first_sketch, F.count("*").alias("uses")
        )
        distinct_sketches = scratch.store(grouped.select("set_hash", "uses", "first.*"))
        representatives = distinct_sketches.where("uses > 1").select(
            "set_hash", "uses", F.col("doc_id").alias("root")
        )
        exact_edges = lookup(valid_sketches, representatives, "set_hash").select(
            F.col("doc_id").alias("node"), "root"
        )

        weight = F.least(
            F.greatest(F.col("n_shingles") / block_shingles, F.lit(1 / _BLOCK_TEXTS)),
            F.lit(1.0),
        )
        components = _link(
            distinct_sketches.drop("set_hash", "uses").withColumn("weight", weight),
            texts,
            exact_edges,
            method,
            scratch,
        )

        component_id = F.coalesce("root", "doc_id").alias("component_id")
        is_kept = F.col("root").isNull().alias("kept")
        labelled = sketches.join(
            broadcast_if_small(components), F.col("doc_id") == F.col("node"), "left"
        )
        return materialize(
            labelled.select("doc_id", "n_shingles", component_id, is_kept, "text_hash")
        )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by `group_near_duplicates` with all their columns, deduplicated by id and text."""
    id_hash = F.xxhash64(
        F.col("doc_id").cast(docs.select("doc_id").schema[0].dataType)
    ).alias("id_hash")
    key_counts = (
        group_near_duplicates(docs, method)
        .groupBy(id_hash, "text_hash", "kept")
        .count()
    )
    duplicate_keys = materialize(
        key_counts.where("NOT kept OR count > 1").select(*ROW_KEY, "kept")
    )
    joined, kept_col = join_by_row_key(docs, broadcast_if_small(duplicate_keys), "kept")
    unique_rows = joined.where(F.col(kept_col).isNull())
    if duplicate_keys.where("kept").isEmpty():
        return unique_rows.drop(kept_col)
    key_col = unique_column_name(joined, "key")
    deduplicated = (
        joined.where(F.col(kept_col))
        .withColumn(key_col, F.struct(*row_key()))
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return unique_rows.union(deduplicated).drop(kept_col)


def _compute_sketches(
    method: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
        return to_list_array(
            matrix.ravel().view(np.int64),
            np.arange(0, matrix.size + 1, matrix.shape[1]),
        )

    for chunk in text_chunks(batches, 1 << 19):
        shingle_sets = method.shingle_sets(chunk["text"])
        min_hashes = method.minima(shingle_sets)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "n_shingles": list(map(len, shingle_sets)),
                "set_hash": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                "signature": matrix_to_list_array(method.pack(min_hashes)),
                "bands": matrix_to_list_array(method.band_keys(min_hashes)),
            }
        )


def _link(
    sketches: DataFrame,
    texts: DataFrame,
    known_edges: DataFrame,
    method: MinHash,
    scratch: ScratchTables,
) -> DataFrame:
    """Compute connected components over `known_edges` and the edges found within each neighbourhood."""
    candidates = _find_lsh_candidates(sketches, texts, scratch)
    members = candidates.withColumn("pivot", F.explode("pivots"))

    def find_edges(df: DataFrame) -> DataFrame:
        tiles = df.select(
            "*", *named_columns(tile="0", side="0", root="doc_id", content="text")
        )
        return compare_tiles(tiles, method, method.shingle_sets).union(known_edges)

    sizes = members.groupBy("pivot").agg(
        *named_columns(uses="count(*)", blocks="sum(weight)")
    )
    if (oversized := scratch.store(sizes.where("blocks > 1"))).isEmpty():
        return connected_components(find_edges(members), scratch)

    dense_keys = broadcast_if_small(
        scratch.store(lookup(members, oversized, "pivot").select(*SET_KEY).distinct())
    )
    # `link_dense_candidates` finds all edges among `dense_keys`, so only compare neighbourhoods with other members.
    remaining_pivots = sizes.join(
        members.join(dense_keys, SET_KEY, "left_anti"), "pivot", "left_semi"
    )
    edges = find_edges(lookup(members, scratch.store(remaining_pivots), "pivot"))
    return link_dense_candidates(
        scratch.store(candidates.drop("pivots").join(dense_keys, SET_KEY)),
        edges,
        method,
        scratch,
    )


def _find_lsh_candidates(
    sketches: DataFrame, texts: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return the sketch and text of each set that shares an LSH bucket, with those buckets' minimum ids as `pivots`."""
    band_entries = sketches.select(*SET_KEY, F.explode("bands").alias("band"))
    buckets = band_entries.groupBy("band").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("uses")
    )
    collisions = lookup(band_entries, scratch.store(buckets.where("uses > 1")), "band")
    pivots = scratch.store(
        collisions.groupBy(*SET_KEY).agg(F.collect_set("pivot").alias("pivots"))
    )
    candidate_texts = texts.join(
        broadcast_if_small(pivots, 8 * F.size("pivots")), SET_KEY
    ).dropDuplicates(SET_KEY)
    return scratch.store(candidate_texts.join(sketches, SET_KEY))
