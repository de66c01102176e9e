"""Tests for removing lines that match recurring templates. The notices and addresses are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from coopscope.llm.line_templates import TemplateTree, drop_template_lines
from coopscope.llm.queries import boilerplate_removal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_documents_df,
    make_near_duplicates,
    get_physical_plan,
    random_text,
    split_words,
)

LONG_NOTICE = random_text(77, 400).split()


def reference_parse(line: str) -> tuple[tuple[str, ...], int]:
    """Return a line's tokens and the maximum number of them that may be variable fields."""
    words = tuple(split_words(line))
    masked = tuple("<*>" if re.search("[0-9@]|://", word) else word for word in words)
    n_literals = len(masked) - masked.count("<*>")
    return (
        (masked, min(max(int(n_literals * 0.3), n_literals > 2), 3))
        if 2 * n_literals >= len(words)
        else (words, 0)
    )


def reference_representatives(parsed: dict[str, dict[int, tuple]]) -> dict[str, int]:
    """Map each text to the hash of its representative, so that near-duplicates count once."""

    def get_anchors(tokens: tuple) -> set[tuple]:
        last_start = max(len(tokens) - 8, 0)
        return {
            tokens[min(start, last_start) :][:8]
            for start in (
                0,
                last_start,
                tokens.index(min(tokens)),
                tokens.index(max(tokens)),
            )
        }

    hashes = {
        text: int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)
        for text in parsed
    }
    hashes_by_anchor = defaultdict(set)
    clusters = defaultdict(dict)
    max_unique_ratio = (1 - 0.8) / (1 + 0.8)
    for text, lines in parsed.items():
        for anchor in (
            anchor for tokens, _ in lines.values() for anchor in get_anchors(tokens)
        ):
            hashes_by_anchor[anchor].add(hashes[text])
    for text, lines in parsed.items():
        shared_counts = Counter()
        n_words = sum(len(tokens) for tokens, _ in lines.values())
        for tokens, _ in lines.values():
            if candidates := [
                min(hashes_by_anchor[anchor])
                for anchor in get_anchors(tokens)
                if len(hashes_by_anchor[anchor]) > 1
            ]:
                shared_counts[min(candidates)] += len(tokens) - tokens.count("<*>")
        if (
            shared_counts
            and (n_unique := n_words - shared_counts.total())
            <= 3 * max_unique_ratio * n_words
        ):
            clusters[max(zip(shared_counts.values(), shared_counts, strict=True))[1]][
                text
            ] = (n_unique, n_words)
    for representative, cluster in clusters.items():
        total_unique, total_words = map(sum, zip(*cluster.values(), strict=True))
        hashes |= {
            t: representative
            for t, (n_unique, n) in cluster.items()
            if n_unique <= max_unique_ratio * n
            or total_unique <= max_unique_ratio * total_words
        }
    return hashes


def reference_dropped_lines(texts: list[str]) -> list[list[int]]:
    """Return the line numbers the default TemplateTree drops, using token dictionaries instead of hashes and joins."""

    def get_token_keys(tokens: tuple, max_fields: int) -> list[tuple]:
        return [
            (len(tokens), max_fields, tokens[:2], *indexed_token)
            for indexed_token in enumerate(tokens)
        ]

    def get_segment_keys(tokens: tuple, max_fields: int) -> list[tuple]:
        bounds = [
            2 + len(tokens[2:]) * i // (max_fields + 1) for i in range(max_fields + 2)
        ]
        return [
            (len(tokens), max_fields, tokens[:2], i, tokens[bounds[i] : bounds[i + 1]])
            for i in range(max_fields + 1)
        ]

    parsed = {
        t: {
            n: reference_parse(line)
            for n, line in enumerate(t.split("\n"))
            if split_words(line)
        }
        for t in texts
    }
    segment_counts = Counter(
        key
        for text in texts
        for pattern in parsed[text].values()
        for key in get_segment_keys(*pattern)
    )
    docs_by_pattern = defaultdict(set)
    docs_by_template = defaultdict(set)
    support = Counter()
    templates = {}
    for text, representative in reference_representatives(parsed).items():
        for pattern in parsed[text].values():
            if any(segment_counts[key] >= 10 for key in get_segment_keys(*pattern)):
                docs_by_pattern[pattern].add(representative)
    for pattern, representatives in docs_by_pattern.items():
        support.update(dict.fromkeys(get_token_keys(*pattern), len(representatives)))
    for pattern, representatives in docs_by_pattern.items():
        min_literal_support = sorted(support[key] for key in get_token_keys(*pattern))[
            pattern[1]
        ]
        templates[pattern] = frozenset(
            key
            for key in get_token_keys(*pattern)
            if 2 * support[key] > min_literal_support
        )
        docs_by_template[templates[pattern]] |= representatives
    return [
        [
            n
            for n, pattern in parsed[text].items()
            if len(docs_by_template[templates.get(pattern)]) >= 10
        ]
        for text in texts
    ]


def make_labelled_lines(n: int) -> list[tuple[str, bool]]:
    """Return (line, should_drop) pairs for one document."""
    name = random_text(n, 1, 10**6)
    return [
        ("All rights  reserved." if n % 2 else " All rights reserved.\r", True),
        (random_text(n, 30), False),
        (f"Page {n} of {2 * n}", True),
        ("", False),
        (f"Posted by {name} on 2020-01-{n} to {name}@example.com", True),
        (f"Posted by {random_text(n + 500, 5)}", False),
        (" ".join([*LONG_NOTICE[:150], name, *LONG_NOTICE[150:], name]), True),
        (f"{n} {n + 1} {n * n}", False),
        (f"Only a few say this {'here' if n < 4 else random_text(n, n)}", False),
    ]


@pytest.mark.parametrize("plan", ["small", "large"])
def test_drops_template_lines_and_preserves_prose(spark, request, plan):
    if plan == "large":
        request.getfixturevalue("as_if_large")
    pages = {n: make_labelled_lines(n) for n in range(12)}
    unchanged_texts = [
        *EDGE_CASE_TEXTS,
        "only within\n" * 50,
        *["a text and\nits exact copies"] * 9,
    ]
    rows = [
        (n or None, "\n".join(line for line, _ in lines), n, 7)
        for n, lines in pages.items()
    ]
    rows += [
        (5, text, 100 + index, 7) for index, text in enumerate(unchanged_texts)
    ] + [(*rows[3][:2], 3, 7)]
    result_df = drop_template_lines(
        make_documents_df(spark, rows, "line_nos int, n_lines int"),
        TemplateTree(min_documents=5),
    )

    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        if lines := pages.get(row.line_nos):
            assert row.dropped_lines == [
                line_no for line_no, (_, should_drop) in enumerate(lines) if should_drop
            ]
            assert (row.text, row.n_lines) == (
                "\n".join(line for line, should_drop in lines if not should_drop),
                len(lines),
            )
        else:
            assert (row.text, row.dropped_lines) == (
                unchanged_texts[row.line_nos - 100],
                [],
            )
    assert "Python" not in get_physical_plan(result_df)


def test_handles_empty_input(spark):
    assert drop_template_lines(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("plan", ["small", "large"])
def test_counts_near_duplicates_once_and_preserves_body_text(spark, request, plan):
    if plan == "large":
        request.getfixturevalue("as_if_large")
    bodies = [random_text(n, 60) for n in range(30)]
    for seed, (count, n_edits) in enumerate(
        [(9, 0), (10, 0), (10, 3), (300, 0), (300, 4)]
    ):
        bodies += make_near_duplicates(seed, count, n_edits)
    names = [random_text(n, 1, 10**6) for n in range(30)] + ["Ani"] * (len(bodies) - 30)
    texts = [
        f"Posted by {name}\nAll rights reserved.\n{body}"
        for name, body in zip(names, bodies, strict=True)
    ]
    actual = [
        row.dropped_lines
        for row in sorted(
            drop_template_lines(make_documents_df(spark, enumerate(texts))).collect()
        )
    ]
    assert actual == reference_dropped_lines(texts) == [[0, 1]] * len(texts)


def test_short_lines_with_tied_tokens_match_reference(spark):
    rng = random.Random(5)
    lines = [
        " ".join(rng.choices("a a a b c 7 d e".split(), k=rng.randint(0, 7)))
        for _ in range(3_000)
    ]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randint(1, 6)) + [random_text(n, n % 9)])
        for n in range(600)
    ]
    actual = [
        row.dropped_lines
        for row in sorted(
            drop_template_lines(make_documents_df(spark, enumerate(texts))).collect()
        )
    ]
    assert actual == reference_dropped_lines(texts)
    assert 100 < sum(map(bool, actual)) < 500


def test_boilerplate_removal_matches_reference(spark, sample_dir):
    texts = [
        text
        for (text,) in run_corpus_sql(
            sample_dir, "SELECT text FROM documents ORDER BY doc_id"
        )
    ]
    actual = sorted(boilerplate_removal(spark, sample_dir).collect())
    assert [row.dropped_lines for row in actual] == reference_dropped_lines(texts)
    for row, text in zip(actual, texts, strict=True):
        assert row.text == "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if n not in row.dropped_lines
        )
