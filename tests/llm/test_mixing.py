"""Tests for Poisson resampling of sources to target weights."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from coopscope.llm.mixing import mix_sources
from coopscope.llm.queries import read_table, source_mixture
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, get_physical_plan


@pytest.fixture
def docs(spark):
    source_expr = "CASE WHEN id < 8000 THEN 'hot' WHEN id < 9998 THEN NULL WHEN id = 9998 THEN 'tiny' ELSE 'unlisted' END"
    return spark.range(10_000).selectExpr(
        "id AS doc_id",
        "repeat('x', int(id % 5) + 8) AS text",
        f"{source_expr} AS source",
    )


def poisson_quantile(rate: float, probability: float) -> int:
    pmf = (math.exp(n * math.log(rate) - rate - math.lgamma(n + 1)) for n in count())
    return next(n for n, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def test_copy_counts_match_inverse_cdf_and_source_shares_match_weights(docs):
    weights = {"hot": 1, None: 4, "tiny": 5, "absent": 9}
    mixed_df = mix_sources(docs, weights, seed=7)
    actual = mixed_df.collect()
    sizes = Counter()
    for row in actual:
        sizes[row.source] += len(row.text)
    assert sizes == pytest.approx(
        {"hot": 10_000, None: 40_000, "tiny": 50_000}, rel=0.1
    )

    rates = {row.source: row.repetition_rate for row in actual}
    draws = docs.select(
        "doc_id", "source", F.xxhash64(F.lit(7), "doc_id", "text")
    ).collect()[:-1]
    counts = {
        doc_id: poisson_quantile(rates[source], (draw % 2**64 >> 11) / 2**53)
        for doc_id, source, draw in draws
    }
    expected = [
        (doc_id, copy_index + 1)
        for doc_id, n_copies in counts.items()
        for copy_index in range(n_copies)
    ]
    assert sorted((row.doc_id, row.copy_no) for row in actual) == expected
    assert len({row.source for row in actual[:100]}) == 3
    assert "Python" not in get_physical_plan(mixed_df)


def test_rows_and_order_are_independent_of_query_plan(docs, request):
    small_plan_rows = mix_sources(docs, size=F.lit(1)).collect()
    request.getfixturevalue("as_if_large")
    large_plan_rows = mix_sources(docs.repartition(7), size=F.lit(1)).collect()
    assert [row.doc_id for row in large_plan_rows] == [
        row.doc_id for row in small_plan_rows
    ]
    hot_share = 8000**0.5 / (8000**0.5 + 1998**0.5 + 2)
    assert sum(row.source == "hot" for row in small_plan_rows) == pytest.approx(
        10_000 * hot_share, rel=0.05
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *((None, text, "a", "mine", 0) for text in EDGE_CASE_TEXTS * 2),
        (1, None, "blank", "mine", 0),
    ]
    actual = mix_sources(
        make_documents_df(spark, rows, "source string, copy string, copy_no int"),
        volume=12,
    ).collect()
    assert Counter(row.text for row in actual) == {
        row.text: 2 * row.n_copies for row in actual
    }
    assert {row.text for row in actual} == set(EDGE_CASE_TEXTS)
    assert {(row.source, row.copy) for row in actual} == {("a", "mine")}
    assert actual[::2] == actual[1::2]


def test_handles_empty_input(spark):
    assert mix_sources(make_documents_df(spark, [], "source string")).collect() == []


def test_source_mixture_matches_reference(spark, sample_dir):
    docs = (
        read_table(spark, sample_dir, "documents")
        .withColumn("draw", F.expr("xxhash64(42, doc_id, text)"))
        .collect()
    )
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(doc.text)
    rates = {
        source: sizes.total() / size**0.5 / sum(n**0.5 for n in sizes.values())
        for source, size in sizes.items()
    }
    expected = {
        doc[:-1]: poisson_quantile(rates[doc.source], (doc.draw % 2**64 >> 11) / 2**53)
        for doc in docs
    }
    actual = source_mixture(spark, sample_dir).collect()
    assert Counter(row[:5] for row in actual) == Counter(expected)
    assert [row.shuffle_key for row in actual] == sorted(
        row.shuffle_key for row in actual
    )
