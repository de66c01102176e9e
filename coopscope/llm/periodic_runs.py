"""Detect and collapse periodic runs: consecutive repetitions of a word sequence within a text.

A suffix whose previous occurrence ended `distance` words earlier, and that is at least that long, ends a square
(tandem repeat) with that period. Together with the words between the two end positions it covers the run so far, so
the last word to report a run determines its extent. `LastOccurrences` enumerates these suffixes for each word in
amortized polylogarithmic time, regardless of the period. Texts are processed independently, so the operator is a
single scan with no shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopscope.llm.columns import with_struct_fields
from coopscope.llm.last_occurrences import LastOccurrences

_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"


class Run(NamedTuple):
    """A span in which words `period` positions apart are equal. `start` is a zero-based word index."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunRule:
    """Thresholds that a repetition must meet to count as a run."""

    # A run has at least `min_words` words and is at least `min_repeats` times as long as its smallest period.
    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_words < 2 or self.min_repeats < 2:
            raise ValueError(f"a run repeats at least one word once: {self}")

    def runs(self, words: Sequence[bytes]) -> list[Run]:
        """Return the maximal runs, sorted by start and then period."""
        lengths = {}
        for span_start, span_stop in self._stretches(words):
            suffixes = LastOccurrences(span_stop - span_start)
            for end in range(span_start, span_stop):
                for match_length, period in suffixes.append(words[end]):
                    if (length := match_length + period) >= self.min_repeats * period:
                        lengths[end + 1 - length, period] = length
        candidates = (
            Run(start, length, period)
            for (start, period), length in sorted(lengths.items())
        )
        return [run for run in candidates if run.length >= self.min_words]

    def _stretches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Return the candidate spans between words too rare to be in a run. Each span gets its own, smaller automaton."""
        frequent_words = {
            word for word, count in Counter(words).items() if count >= self.min_repeats
        }
        mask = bytes(map(frequent_words.__contains__, words))
        return (
            match.span() for match in re.finditer(b"\x01{%d,}" % self.min_words, mask)
        )


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add `n_words`, `runs` and `collapsed`, which is `text` with each run reduced to a single period.

    Words are split on ASCII whitespace and compared bytewise. A word is removed, along with its leading whitespace,
    if it falls in any run after that run's first period; runs may overlap and nest. All other text is preserved.

    A null or empty text has no words or runs and is returned unchanged. Texts are searched in full regardless of
    length, using memory proportional to their size. All rows are returned, including duplicates, and empty input
    gives empty output. Other columns pass through, but any that share a name with an output column are replaced.
    """

    @F.arrow_udf(_RESULT_SCHEMA)
    def find_runs(texts: pa.Array) -> pa.Array:
        run_type = pa.struct([(name, pa.int64()) for name in Run._fields])
        result_type = pa.struct(
            [
                ("n_words", pa.int64()),
                ("runs", pa.list_(run_type)),
                ("collapsed", pa.binary()),
            ]
        )
        return pa.array(
            [_analyze_text(text.as_py() or b"", rule) for text in texts], result_type
        )

    with_runs = with_struct_fields(docs, find_runs(F.col("text").cast("binary")))
    return with_runs.withColumn(
        "collapsed", F.coalesce(F.col("collapsed").cast("string"), "text")
    )


def max_exponent_run(runs: Column | str) -> Column:
    """Return the first run with the highest exponent (length / period, compared exactly), or null if there are no runs."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_exponent)


def _analyze_text(text: bytes, rule: RunRule) -> tuple[int, list[Run], bytes | None]:
    """Return (word count, runs, collapsed text). The text is None if unchanged, to avoid sending it back to the JVM."""
    words = text.split()
    runs = rule.runs(words)
    return len(words), runs, _collapse(text, runs) if runs else None


def _collapse(text: bytes, runs: Sequence[Run]) -> bytes:
    stripped = text.rstrip()
    tokens = re.findall(rb"\s*+\S++", stripped)
    output = []
    cursor = 0
    for start, stop in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        output += tokens[cursor:start]
        cursor = max(cursor, stop)
    return b"".join([*output, *tokens[cursor:], text[len(stripped) :]])
