"""Tests for b-bit MinHash and near-duplicate grouping."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from coopscope.llm import crowds, near_dedup
from coopscope.llm.minhash import MinHash
from coopscope.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from coopscope.llm.queries import near_copy_groups
from coopscope.llm.queries_sql import NEAR_COPY_GROUPS
from coopscope.llm.tiles import DeltaEncodedSets, compare_tiles
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_documents_df,
    replace_random_words,
    random_text,
    split_words,
)


def shingles(text: str | None) -> set[tuple]:
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_near_dedup(texts: list[str | None], threshold_pct: int) -> list[tuple]:
    shingle_sets, components = list(map(shingles, texts)), list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            pair = components[a], components[b]
            components = [
                min(pair) if component in pair else component
                for component in components
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component, doc_id == component)
        for doc_id, component in enumerate(components)
    ]


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_estimates_are_unbiased_and_match_theoretical_variance(bits):
    minhash, errors = MinHash(bits=bits), []
    for seed in range(200):
        words = random_text(seed, 104, 10**6).split()
        minima = minhash.minima(
            minhash.shingle_sets(pa.array([" ".join(words), " ".join(words[:84])]))
        )
        signatures = minhash.pack(minima)
        bands = minhash.band_keys(minima)
        assert (
            signatures.nbytes == 2 * minhash.permutations * bits // 8
            and (bands[0] == bands[1]).any()
        )
        errors.append(minhash.estimate(signatures[0], signatures[1:])[0] - 0.8)
    assert abs(np.mean(errors)) < 0.01
    assert 4 < (minhash.threshold - minhash.least_estimate) / np.std(errors) < 6


@pytest.mark.parametrize("group_sizes", [(2,), (40,), (20, 20), (25, 10, 5), (1, 1, 1)])
@pytest.mark.parametrize("most_edits", [0, 4])
def test_delta_encoded_comparison_matches_full_set_comparison(group_sizes, most_edits):
    originals = [
        random_text(group, 150)
        for group, size in enumerate(group_sizes)
        for _ in range(size)
    ]
    texts = [
        replace_random_words(text, index, index % (most_edits + 1))
        for index, text in enumerate(originals)
    ]
    minhash = MinHash(threshold=0.8)
    shingle_sets = list(map(shingles, texts))
    encoded_sets = DeltaEncodedSets(minhash, minhash.shingle_sets(pa.array(texts)))
    for row, query_set in enumerate(shingle_sets):
        candidates = np.delete(np.arange(len(texts)), row)
        expected = [
            i
            for i in candidates
            if 5 * len(query_set & shingle_sets[i])
            >= 4 * len(query_set | shingle_sets[i])
        ]
        assert encoded_sets.similar(row, candidates).tolist() == expected


@pytest.mark.parametrize("plan", ["small", "large"])
def test_groups_match_brute_force(spark, request, plan):
    options = {}
    if plan == "large":
        request.getfixturevalue("as_if_large")
        options = {"block_shingles": 500}
    chain_words = random_text(3, 400).split()
    dissimilar_texts = [
        replace_random_words(random_text(1, 150), n, 4) for n in range(100, 125)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(replace_random_words(random_text(1, 150), n, n % 4) for n in range(40)),
        *dissimilar_texts,
        *(f"{text} more" for text in dissimilar_texts),
        *(
            " ".join(chain_words[start : start + 200])
            for start in (60, 0, 48, 12, 36, 24)
        ),
        *(random_text(4, n_words, 10**6) for n_words in (24, 21)),
        *(random_text(5, n_words, 10**6) for n_words in (23, 20)),
        *("ONE", "one two", "two one", "É", "é"),
    ]
    groups_df = group_near_duplicates(
        make_documents_df(spark, enumerate(texts)), MinHash(threshold=0.85), **options
    )
    assert sorted(groups_df.drop("text_hash").collect()) == reference_near_dedup(
        texts, 85
    )


@pytest.fixture
def tile_rows(monkeypatch) -> Counter:
    """Count the rows passed to `compare_tiles`, split by whether their content is text."""
    row_counts = Counter()

    def compare_tiles_spy(tiles_df: DataFrame, *args) -> DataFrame:
        row_counts[
            "texts" if dict(tiles_df.dtypes)["content"] == "string" else "atoms"
        ] += tiles_df.count()
        return compare_tiles(tiles_df, *args)

    for module in (near_dedup, crowds):
        monkeypatch.setattr(module, "compare_tiles", compare_tiles_spy)
    return row_counts


def test_skips_pairwise_comparison_for_texts_sharing_only_a_template(spark, tile_rows):
    template = random_text(0, 200)
    texts = [f"{template} {random_text(n, 22)}" for n in range(1, 201)]
    texts += [f"{texts[150]} more"]
    groups_df = group_near_duplicates(
        make_documents_df(spark, enumerate(texts)),
        MinHash(threshold=0.85),
        block_shingles=1_000,
    )
    assert sorted(groups_df.drop("text_hash").collect()) == reference_near_dedup(
        texts, 85
    )
    assert tile_rows.total() < len(texts)


def test_pages_with_shared_template_and_snippets_are_compared_without_raw_text(
    spark, tile_rows
):
    rng = random.Random(1)
    snippets = [random_text(n, 20) for n in range(1, 41)]
    texts = [
        " ".join([random_text(0, 200), *rng.sample(snippets, 4)]) for _ in range(700)
    ]
    groups_df = group_near_duplicates(
        make_documents_df(spark, enumerate(texts)),
        MinHash(threshold=0.8),
        block_shingles=8_000,
    )
    assert sorted(groups_df.drop("text_hash").collect()) == (
        expected := reference_near_dedup(texts, 80)
    )
    assert 100 < sum(is_representative for *_, is_representative in expected) < 600
    assert tile_rows["texts"] == 0 < tile_rows["atoms"] < 20 * len(texts)


def test_keeps_one_row_per_group(spark):
    text = random_text(1, 200)
    expected = [
        (1, text, "a"),
        (3, random_text(2, 200), "c"),
        (4, None, "d"),
        (5, None, "e"),
        (None, text, "f"),
    ]
    duplicates = [
        (1, text, "a"),
        (2, replace_random_words(text, 1, 2), "b"),
        (6, text.upper(), "g"),
    ]
    assert_same_rows(
        drop_near_duplicates(
            make_documents_df(spark, expected + duplicates, "kept string")
        ),
        expected,
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_near_copy_groups_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        near_copy_groups(spark, sample_dir),
        run_corpus_sql(sample_dir, NEAR_COPY_GROUPS),
    )
