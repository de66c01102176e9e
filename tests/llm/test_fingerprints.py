"""Tests for Lempel-Ziv fingerprints."""

import random

import pytest
import xxhash

from coopscope.frames import create_local_df
from coopscope.llm.fingerprints import (
    compare_texts,
    fingerprint,
    likeness,
    lz78_phrases,
)
from coopscope.llm.neighbours import with_next_text
from coopscope.llm.queries import neighbour_likeness
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text


def reference_hashes(text: str | None) -> list[int]:
    """Return the 128 smallest hashes of the text's LZ78 phrases."""
    phrases, start = set(), 0
    for stop in range(1, len(text or "") + 1):
        if text[start:stop] not in phrases:
            phrases.add(text[start:stop])
            start = stop
    return sorted({xxhash.xxh32_intdigest(phrase.encode()) for phrase in phrases})[:128]


def reference_fingerprint(text: str | None) -> str:
    return "".join(f"{value:08x}" for value in reference_hashes(text))


def reference_similarity(left: str | None, right: str | None) -> float:
    left_hashes = set(reference_hashes(left))
    right_hashes = set(reference_hashes(right))
    bottom_k = sorted(left_hashes | right_hashes)[:128]
    return (
        len(left_hashes.intersection(right_hashes, bottom_k)) / len(bottom_k)
        if bottom_k
        else 1.0
    )


def reference_neighbours(rows: list[tuple]) -> list[tuple]:
    ordered = sorted(
        (doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None
    )
    return [
        (*row, ordered[(index + 1) % len(ordered)][1])
        for index, row in enumerate(ordered)
    ]


def make_edge_case_rows(count: int) -> list[tuple]:
    """Generate rows with IDs across the 64-bit range (some null or duplicated), edge-case texts and an extra column."""
    rng = random.Random(count)
    ids = [
        None,
        -(2**63),
        2**63 - 1,
        *range(250, 270),
        *(sign * 3**n for n in range(39) for sign in (1, -1)),
    ]
    texts = [*EDGE_CASE_TEXTS, *(random_text(n, 200) for n in range(20))]
    return [(rng.choice(ids), rng.choice(texts), "mine") for _ in range(count)]


def test_lz78_phrases_match_hand_computed_values():
    assert lz78_phrases("abababaab") == {"a", "b", "ab", "aba"}
    assert lz78_phrases("") == set()


def test_likeness_estimates_jaccard_similarity_of_phrase_sets(spark):
    text = random_text(1, 3_000)
    pairs = [
        *((edge_case, edge_case) for edge_case in EDGE_CASE_TEXTS),
        *((None, ""), ("", "a"), ("abc", "abd")),
        *(
            (text, text[:offset] + random_text(2, 3_000)[offset:])
            for offset in range(0, len(text), len(text) // 5)
        ),
    ]
    df = create_local_df(spark, pairs, "a string, b string").withColumns(
        {"x": fingerprint("a"), "y": fingerprint("b")}
    )
    for row in df.withColumn("likeness", likeness("x", "y")).collect():
        left = lz78_phrases(row.a or "")
        right = lz78_phrases(row.b or "")
        jaccard = len(left & right) / len(left | right) if left | right else 1
        assert row.likeness == pytest.approx(
            jaccard, abs=0.13 if len(left | right) > 128 and jaccard < 1 else 0
        )
        assert len(row.x) == 8 * min(len(left), 128)
        assert row.x == row.y or row.a != row.b


def test_handles_empty_input(spark):
    assert make_documents_df(spark, []).select(fingerprint("text")).collect() == []


@pytest.mark.parametrize("count", [0, 1, 2, 150])
def test_neighbour_likeness_matches_reference(spark, tmp_path, count):
    make_documents_df(
        spark, rows := make_edge_case_rows(count), "key string"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (n, reference_fingerprint(text), reference_similarity(text, next_text))
        for n, text, next_text in reference_neighbours(rows)
    ]
    assert_same_rows(neighbour_likeness(spark, str(tmp_path)), expected)
    assert_same_rows(
        with_next_text(make_documents_df(spark, rows, "borrowed string")),
        reference_neighbours(rows),
    )


def test_compare_texts_overwrites_colliding_columns_and_preserves_others(spark):
    rows = [
        (1, text, other, "old", "old")
        for text in EDGE_CASE_TEXTS
        for other in (None, text, "one")
    ] * 2
    result_df = compare_texts(
        make_documents_df(
            spark, rows, "draft string, fingerprint string, near_draft string"
        ),
        "draft",
    )
    expected = [
        (
            1,
            reference_fingerprint(a),
            reference_fingerprint(b),
            reference_similarity(a, b),
        )
        for _, a, b, *_ in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", "fingerprint", "draft_fingerprint", "near_draft"),
        expected,
    )
    assert len(result_df.columns) == 4
