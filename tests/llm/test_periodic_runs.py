"""Tests for periodic run detection and collapsing against a brute-force reference."""

import random
from fractions import Fraction
from itertools import product
from operator import eq

import pytest

from coopscope.llm.last_occurrences import LastOccurrences
from coopscope.llm.periodic_runs import RunRule, collapse_runs, max_exponent_run
from coopscope.llm.queries import repetition_removal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_documents_df,
    get_physical_plan,
    random_text,
    split_words,
)


def reference_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return the maximal periodic runs as (start, length, period), each with its smallest period."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        if sum(map(eq, words, words[period:])) < (min_repeats - 1) * period:
            continue
        start = 0
        for index in range(len(words) - period + 1):
            if index + period == len(words) or words[index] != words[index + period]:
                if (length := index + period - start) >= max(
                    min_words, min_repeats * period
                ):
                    periods.setdefault((start, length), period)
                start = index + 1
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def kept_words(words: list, runs: list[tuple[int, int, int]]) -> list:
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return [word for index, word in enumerate(words) if index not in dropped_indices]


def random_nested_repeats(rng: random.Random, depth: int = 3) -> list[str]:
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 2))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in random_nested_repeats(rng, depth - 1)
    ]
    return (unit * 6)[: rng.randint(1, 5 * len(unit))]


def fibonacci_word(length: int) -> list[str]:
    word, previous = "ab", "a"
    while len(word) < length:
        word, previous = word + previous, word
    return list(word[:length])


def test_tracks_last_occurrence_of_every_suffix():
    for seed in range(60):
        text = "".join(random.Random(seed).choices("abc"[: 1 + seed % 3], k=60))
        suffixes = LastOccurrences(len(text))
        for end, char in enumerate(text):
            starts = {
                size: text.rfind(text[end + 1 - size : end + 1], 0, end)
                for size in range(1, end + 1)
            }
            longest_by_distance = {
                end + 1 - size - start: size
                for size, start in starts.items()
                if start >= 0
            }
            assert suffixes.append(char) == [
                (size, distance)
                for distance, size in reversed(longest_by_distance.items())
            ]


@pytest.mark.parametrize(("min_words", "min_repeats"), [(2, 2), (5, 3), (6, 4)])
def test_runs_match_reference(min_words, min_repeats):
    texts = [
        *map(list, product("ab", repeat=11)),
        fibonacci_word(400),
        [n.bit_count() % 2 for n in range(300)],
    ]
    texts += [
        random_nested_repeats(random.Random(seed))
        + random_nested_repeats(random.Random(-seed))
        for seed in range(300)
    ]
    for words in texts:
        assert RunRule(min_words, min_repeats).runs(words) == reference_runs(
            words, min_words, min_repeats
        )


def test_collapse_runs_keeps_one_period_and_surrounding_whitespace(spark):
    cases = {
        " go\tgo go\ngo go  go\nstop \n": ([(0, 6, 1)], " go\nstop \n"),
        "go go go go go stop": ([], "go go go go go stop"),
        "a b a b a b a b a c": ([(0, 9, 2)], "a b c"),
        "x x x x x x y "
        * 4: ([(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)], "x y "),
        "a b a b a b a b b b b b b": ([(0, 8, 2), (7, 6, 1)], "a b"),
        "Go go go go go go\u00a0go": ([], "Go go go go go go\u00a0go"),
    }
    actual = collapse_runs(make_documents_df(spark, enumerate(cases))).collect()
    assert {row.text: (row.runs, row.collapsed) for row in actual} == cases


def test_handles_edge_case_rows_and_column_collisions(spark):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(" ".join(random_nested_repeats(random.Random(seed))) for seed in range(80)),
    ]
    rows = [(n % 7 or None, text, "mine", n) for n, text in enumerate(texts)] * 2
    result_df = collapse_runs(
        make_documents_df(spark, rows, "runs string, record int")
    ).withColumn("best", max_exponent_run("runs"))
    actual = result_df.collect()
    assert sorted(row.record for row in actual) == sorted(row[3] for row in rows)
    for row in actual:
        runs = reference_runs(words := split_words(texts[row.record]))
        assert (row.text, row.n_words, row.runs) == (
            texts[row.record],
            len(words),
            runs,
        )
        assert split_words(row.collapsed) == kept_words(words, runs) and (
            runs or row.collapsed == row.text
        )
        assert row.best == min(
            runs,
            key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]),
            default=None,
        )
    assert (
        get_physical_plan(result_df).partition("Initial Plan")[0].count("find_runs")
        == 1
    )


def test_handles_very_long_runs_and_periods(spark):
    unit = " ".join(f"w{n}" for n in range(20_000))
    result_df = collapse_runs(
        make_documents_df(
            spark,
            [(1, "la " * 150_000), (2, f"{random_text(1, 3)} {f'{unit} ' * 4}end")],
        )
    )
    assert sorted(result_df.select("runs", "collapsed").collect()) == [
        ([(0, 150_000, 1)], "la "),
        ([(3, 80_000, 20_000)], f"{random_text(1, 3)} {unit} end"),
    ]


def test_repetition_removal_matches_reference(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in repetition_removal(spark, sample_dir).collect()
    }
    for doc_id, text in run_corpus_sql(
        sample_dir, "SELECT doc_id, text FROM documents"
    ):
        runs = reference_runs(words := split_words(text))
        assert (rows_by_id[doc_id].runs, split_words(rows_by_id[doc_id].collapsed)) == (
            runs,
            kept_words(words, runs),
        )


def test_handles_empty_input_and_rejects_invalid_rule(spark):
    assert collapse_runs(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="repeats"):
        RunRule(min_repeats=1)
