"""Tests for materialized tables, skewed joins, word hashing and connected components."""

import random
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import functions as F

from coopscope.frames import create_local_df
from coopscope.llm.components import connected_components
from coopscope.llm.tables import ScratchTables, broadcast_if_small, lookup, materialize
from coopscope.llm.words import HashedWords, chunk_slices
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    random_text,
    split_words,
)


def test_scratch_cleanup_preserves_materialized_tables(spark):
    with ScratchTables(spark) as scratch:
        scratch_df = scratch.store(spark.range(5))
        materialized_df = materialize(scratch_df)
        scratch_file = Path(urlsplit(scratch_df.inputFiles()[0]).path)
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert materialized_df.count() == 5


def test_large_table_lookup_broadcasts_only_hot_keys(spark, as_if_large):
    skewed_df = spark.range(900).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    lookup_df = materialize(
        skewed_df.where("key <> 1").groupBy("key").agg(F.count("*").alias("uses"))
    )
    joined_df = lookup(skewed_df, lookup_df, "key")
    assert sorted(joined_df.select("id", "uses").collect()) == [
        (n, 1 if n % 3 else 300) for n in range(900) if n != 1
    ]
    assert "LeftAnti" in get_physical_plan(joined_df)
    assert "Broadcast" not in get_physical_plan(
        skewed_df.join(broadcast_if_small(lookup_df), "key")
    )


def test_word_hashes_are_equal_iff_words_are_equal():
    similar_words = (
        "a a\x00 abcdefgh abcdefghi abcdefgh12345678ABCDEFGH abcdefghABCDEFGH12345678"
    )
    texts = [*EDGE_CASE_TEXTS, similar_words, random_text(1, 9_000)]
    words = HashedWords.of(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(expected))
        == len(set(words.hashes))
        == len(set(zip(expected, words.hashes, strict=True)))
    )


def test_chunks_cover_each_text_exactly_once():
    texts = pa.array(EDGE_CASE_TEXTS * 3)
    assert [
        text for chunk in chunk_slices(texts, 1000) for text in texts[chunk].to_pylist()
    ] == EDGE_CASE_TEXTS * 3
    assert chunk_slices(texts[:0]) == []


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(10, 50), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (5, 5),
        (999, 100),
    ]
    with ScratchTables(spark) as scratch:
        roots = connected_components(
            create_local_df(spark, edges, "a long, b long"), scratch
        ).collect()
    star_roots = [(node, 100) for node in (*range(101, 200), 999)]
    assert sorted(roots) == [*((node, 10) for node in range(11, 50)), *star_roots]
