"""Substring deduplication: remove long passages that occur in an earlier document, using sharded suffix automata.

The corpus is its own reference, split into shards of bounded size with one automaton each. Text is streamed
through the automata to compute matching statistics, and maximal matches of at least the minimum length are removed.

Streaming every document through every shard would be quadratic, so text is routed by anchor. A window's anchor
is its word n-gram with the minimum hash (its minimizer). Equal windows have equal anchors, so a run of windows is
sent only to the shard that holds its anchor, and is skipped if no other document has that anchor. Hashes are used
only for routing: the automata match on the actual words.
"""

import pickle
import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coopscope.llm.columns import (
    unique_column_name,
    row_key,
    join_by_row_key,
    split_words,
)
from coopscope.llm.suffix_automaton import (
    Automaton,
    build_automaton,
    matching_statistics,
)
from coopscope.llm.tables import (
    MAX_BROADCAST_BYTES,
    NARROW_ROW_BYTES,
    ScratchTables,
    broadcast_if_small,
    lookup,
    materialize,
    total,
)
from coopscope.llm.words import (
    HashedWords,
    ngram_hashes,
    mix64,
    concat_ranges,
    sliding_minima,
    text_chunks,
)

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
# Identifies a piece of a document that starts at word index `offset`.
_PIECE_KEY = ["doc_id", "text_hash", "offset"]
# Anchors that first occur in the same block of this many words of a document are colocated in one shard.
_HOME_WORDS = 1024
# Upper bound on the number of skewed anchors that are broadcast, regardless of corpus size.
_MAX_HOT_ANCHORS = MAX_BROADCAST_BYTES // NARROW_ROW_BYTES
# Amount of text a task streams through one copy of an automaton, as a multiple of the shard size.
_STREAM_RATIO = 4
# Each word adds one or two automaton states, about 32 bytes. Above this limit the automata are too large to broadcast.
_MAX_BROADCAST_WORDS = MAX_BROADCAST_BYTES // 32


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    *,
    shard_words: int = 32_768,
    crowded_words: int = 8_192,
) -> DataFrame:
    """Remove from `text` every sequence of `min_words` or more words that occurs in a document with a smaller id.

    Adds `removed_spans` (zero-based word indices, stop exclusive) and `n_removed`. Words are split on ASCII
    whitespace, which is preserved between the remaining words. Matches are found in the original input, before
    any removal.

    Null texts and texts without a match are unchanged. Rows with a null `doc_id` cannot be ordered and are
    excluded from matching. Rows with the same id are never deduplicated against each other. Texts are searched in
    full regardless of length, and an empty input returns no rows. Input columns with the same names as the added
    columns are overwritten.

    `shard_words` is the target number of words per automaton. An anchor whose windows cover more than
    `crowded_words` words is treated as skewed, and its windows are routed individually. Neither affects the result.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be at least 1, not {min_words}")
    full_texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), row_key()[1], F.lit(0).alias("offset"), "text"
    )
    with ScratchTables(docs.sparkSession) as scratch:
        coarse = _find_shared_passages(
            full_texts, min_words, max(2 * min_words // 5, 1), crowded_words, scratch
        )
        fine = _find_shared_passages(
            coarse.where("crowded"), min_words, min_words, None, scratch
        )
        matches = _match_passages(
            coarse.where("NOT crowded").unionByName(fine),
            min_words,
            shard_words,
            scratch,
        )
        id_hash = F.xxhash64(
            F.col("doc_id").cast(docs.select("doc_id").schema[0].dataType)
        ).alias("id_hash")
        by_doc = matches.groupBy(id_hash, "text_hash")
        doc_spans = materialize(
            by_doc.agg(
                F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")
            )
        )

    joined, spans_col = join_by_row_key(
        docs, broadcast_if_small(doc_spans, 32 * F.size("spans")), "spans"
    )
    result_col = unique_column_name(joined, "cut")
    matched_text = F.when(F.col(spans_col).isNotNull(), F.col("text").cast("binary"))
    joined = joined.withColumn(
        result_col,
        F.arrow_udf(_remove_spans, f"text binary, spans {_SPANS_TYPE}")(
            matched_text, spans_col
        ),
    )
    removed = F.col(result_col)["spans"]
    return joined.withColumns(
        {
            "text": F.coalesce(F.col(result_col)["text"].cast("string"), "text"),
            "removed_spans": removed,
            "n_removed": F.aggregate(
                removed,
                F.lit(0).cast("long"),
                lambda acc, span: acc + span.stop - span.start,
            ),
        }
    ).drop(spans_col, result_col)


def _find_shared_passages(
    pieces: DataFrame,
    window: int,
    gram: int,
    skew_threshold: int | None,
    scratch: ScratchTables,
) -> DataFrame:
    """Materialize the passages (ranges of consecutive windows) whose anchors also occur in other documents.

    Passages that share an anchor have the same `home`. `is_reference` marks passages that may match a later
    document, and `is_query` marks those that may match an earlier one.
    """
    pieces = pieces.select(*_PIECE_KEY, "text")
    schema = "doc_id long, text_hash long, offset int, anchor long, start int, windows int, recurs boolean"
    with ScratchTables(pieces.sparkSession) as routing_scratch:
        runs = routing_scratch.store(
            pieces.mapInArrow(partial(_anchor_runs, window, gram), schema)
        )
        merged_runs = scratch.store(
            _merge_runs(
                _route_runs(runs, window, gram, skew_threshold, routing_scratch)
            )
        )

    n_words = F.col("windows") + window - 1
    text = F.array_join(F.slice("words", F.col("start") + 1, n_words), " ")
    return scratch.store(
        pieces.join(
            broadcast_if_small(merged_runs, 64 * F.size("stretches")), _PIECE_KEY
        )
        .select(*_PIECE_KEY, split_words("text").alias("words"), "stretches")
        .select(*_PIECE_KEY, "words", F.inline("stretches"))
        .withColumns(
            {
                "offset": F.col("offset") + F.col("start"),
                "text": text,
                "n_words": n_words,
            }
        )
        .drop("words", "start", "windows")
    )


def _anchor_runs(
    window: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows with the same anchor. `recurs` marks anchors with multiple runs in a chunk."""
    for chunk in text_chunks(batches):
        if gram == window:
            chunk = chunk.sort_by("doc_id")
        words = HashedWords.of(chunk["text"])
        n_windows = np.maximum(words.counts - window + 1, 0)
        anchors = sliding_minima(ngram_hashes(words.hashes, gram), window - gram + 1)[
            concat_ranges(words.firsts, n_windows)
        ]
        row_idx, starts = np.repeat(np.arange(len(chunk)), n_windows), concat_ranges(
            0, n_windows
        )
        if gram == window:
            row_idx, starts, anchors = _reanchor_duplicate_windows(
                chunk, row_idx, starts, anchors
            )
        is_adjacent = (row_idx == np.roll(row_idx, 1)) & (
            starts == np.roll(starts, 1) + 1
        )
        run_starts = np.flatnonzero(~is_adjacent | (anchors != np.roll(anchors, 1)))
        _, anchor_idx, counts = np.unique(
            anchors[run_starts], return_inverse=True, return_counts=True
        )
        runs = {
            "anchor": anchors[run_starts].view(np.int64),
            "start": starts[run_starts].astype(np.int32),
            "windows": np.diff(run_starts, append=len(anchors)).astype(np.int32),
            "recurs": counts[anchor_idx] > 1,
        }
        yield pa.record_batch(
            {name: chunk[name].take(row_idx[run_starts]) for name in _PIECE_KEY} | runs
        )


def _reanchor_duplicate_windows(
    chunk: pa.RecordBatch, row_idx: np.ndarray, starts: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row indices, starts, anchors) from the full-window hashes of a chunk sorted by `doc_id`.

    Anchoring each window on its own hash would produce one run per window. One earlier occurrence is enough, so a
    window with an earlier source in the chunk is anchored on that source's location. Its neighbours are too, which
    collapses a copied passage into one run. Source windows are emitted twice: under their location, and under their
    own hash so that they can match windows in other chunks.
    """
    doc_ids = chunk["doc_id"].to_numpy()[row_idx]
    blocks = (chunk["offset"].to_numpy()[row_idx] + starts) // _HOME_WORDS
    locations = mix64(mix64(doc_ids.astype(np.uint64)) + blocks.astype(np.uint64))
    _, first_idx, hash_idx = np.unique(hashes, return_index=True, return_inverse=True)
    first_occurrence = first_idx[hash_idx]
    is_duplicate = doc_ids[first_occurrence] < doc_ids
    sources = np.unique(first_occurrence[is_duplicate])
    anchors = np.where(is_duplicate, locations[first_occurrence], hashes)
    return (
        np.append(row_idx, row_idx[sources]),
        np.append(starts, starts[sources]),
        np.append(anchors, locations[sources]),
    )


def _route_runs(
    runs: DataFrame,
    window: int,
    gram: int,
    skew_threshold: int | None,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the runs whose anchor occurs in multiple documents, with their routing columns.

    Duplicate input rows may produce duplicate runs.

    In full texts most anchors are unique, so an aggregate would be as large as the runs, and joining it back would
    shuffle them again. A single window partitioned by anchor is used instead. The hottest skewed anchors bypass it:
    the runs that recur within a chunk are enough to detect their skew, and no other statistics are needed for them.
    """
    anchor_aggs = {
        "first_doc": F.min("doc_id"),
        "last_doc": F.max("doc_id"),
        "first_start": F.min(F.col("offset") + F.col("start")),
        "uses": F.sum(F.col("windows") + window - 1),
    }
    is_skewed = (
        F.lit(False) if skew_threshold is None else F.col("uses") > skew_threshold
    )
    # When the n-gram is the full window, an anchor's first document has all its windows and suffices as the reference.
    is_reference = (
        F.col("doc_id") == F.col("first_doc")
        if gram == window
        else F.col("doc_id") < F.col("last_doc")
    )
    output_cols = [
        *_PIECE_KEY,
        F.when(
            ~is_skewed,
            F.xxhash64("first_doc", F.floor(F.col("first_start") / _HOME_WORDS)),
        ).alias("home"),
        is_skewed.alias("crowded"),
        (~is_skewed & (F.col("doc_id") > F.col("first_doc"))).alias("is_query"),
        (~is_skewed & is_reference).alias("is_reference"),
        "start",
        "windows",
    ]
    is_shared = F.col("first_doc") < F.col("last_doc")

    def aggregate_shared_anchors(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("anchor")
            .agg(*(agg.alias(name) for name, agg in anchor_aggs.items()))
            .where(is_shared)
        )

    if skew_threshold is None:
        # In skewed text many runs share a few anchors, so the aggregate is small here.
        return (
            lookup(runs, scratch.store(aggregate_shared_anchors(runs)), "anchor")
            .select(output_cols)
            .distinct()
        )

    skewed = scratch.store(
        aggregate_shared_anchors(runs.where("recurs")).where(is_skewed)
    )
    hot = F.broadcast(
        skewed.where(F.col("uses") > total(skewed, "uses") / _MAX_HOT_ANCHORS)
    )
    per_anchor = {
        name: agg.over(Window.partitionBy("anchor"))
        for name, agg in anchor_aggs.items()
    }
    cold_runs = (
        runs.join(hot, "anchor", "left_anti")
        .repartition("anchor")
        .withColumns(per_anchor)
        .where(is_shared)
    )
    # A heavily duplicated row has hot anchors. Without `distinct`, all its duplicates would end up in one task.
    return cold_runs.select(output_cols).unionByName(
        runs.join(hot, "anchor").select(output_cols).distinct()
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge each piece's adjacent or overlapping runs that share a route, to avoid duplicating their text."""
    route_cols = ["home", "crowded", "is_query"]
    window_spec = Window.partitionBy(*_PIECE_KEY, *route_cols).orderBy("start")
    stop = F.col("start") + F.col("windows")
    merge_aggs = {
        "start": F.min("start"),
        "windows": F.max(stop) - F.min("start"),
        "is_reference": F.bool_or("is_reference"),
    }
    return (
        runs.repartition(*_PIECE_KEY)
        .withColumn(
            "reached",
            F.max(stop).over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn(
            "gaps", F.count_if(F.col("start") > F.col("reached")).over(window_spec)
        )
        .groupBy(*_PIECE_KEY, *route_cols, "gaps")
        .agg(*(agg.alias(name) for name, agg in merge_aggs.items()))
        .groupBy(*_PIECE_KEY)
        .agg(F.collect_list(F.struct(*route_cols, *merge_aggs)).alias("stretches"))
    )


def _match_passages(
    passages: DataFrame, min_words: int, shard_words: int, scratch: ScratchTables
) -> DataFrame:
    """Return (doc_id, text_hash, start, stop) for the maximal matches of each query passage in its shard.

    The automata are broadcast if their measured size is within the limit. Otherwise each task builds the automaton
    it needs, since an automaton is several times larger than its source passages. In both cases, the queries of a
    hot shard are salted across multiple tasks.
    """
    reference = passages.where("is_reference")
    reference_words = total(reference, "n_words")
    shard = F.pmod("home", F.lit(reference_words // shard_words + 1)).alias("shard")
    deduped = reference.groupBy(shard, _text_bytes()).agg(
        F.min("doc_id").alias("doc_id")
    )

    queries = passages.where("is_query").select(
        shard, *_PIECE_KEY, _text_bytes(), "n_words"
    )
    shard_loads = scratch.store(
        queries.groupBy("shard").agg(F.sum("n_words").alias("uses"))
    )
    n_salts = F.ceil(F.col("uses") / (_STREAM_RATIO * shard_words))
    query_groups = (
        lookup(queries, shard_loads, "shard")
        .select(
            "shard",
            F.pmod(F.xxhash64(*_PIECE_KEY), n_salts).alias("salt"),
            *_PIECE_KEY,
            "text",
        )
        .groupBy("shard", "salt")
    )
    schema = "doc_id long, text_hash long, start int, stop int"
    if reference_words <= _MAX_BROADCAST_WORDS:
        automata = scratch.store(
            deduped.groupBy("shard").applyInArrow(
                _serialize_shard, "shard long, automaton binary"
            )
        )
        if (
            hinted := broadcast_if_small(automata, F.length("automaton"))
        ) is not automata:
            joined = query_groups.agg(
                F.collect_list(F.struct(*_PIECE_KEY, "text")).alias("passages")
            ).join(hinted, "shard")
            return joined.select("automaton", "passages").mapInArrow(
                partial(_deserialize_and_probe, min_words), schema
            )

    exploded_salt = F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("salt")
    replicas = lookup(deduped, shard_loads, "shard").select(
        "shard", exploded_salt, "doc_id", "text"
    )
    return (
        replicas.groupBy("shard", "salt")
        .cogroup(query_groups)
        .applyInArrow(partial(_build_and_probe, min_words), schema)
    )


def _text_bytes() -> Column:
    return F.col("text").cast("binary").alias("text")


def _serialize_shard(reference: pa.Table) -> pa.Table:
    return pa.table(
        {
            "shard": reference["shard"][:1],
            "automaton": [pickle.dumps(tuple(_build_shard_automaton(reference)))],
        }
    )


def _deserialize_and_probe(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for serialized, passages in zip(
            batch["automaton"], batch["passages"], strict=True
        ):
            yield _probe_automaton(
                min_words,
                Automaton(*pickle.loads(serialized.as_buffer())),
                passages.as_py(),
            )


def _build_and_probe(
    min_words: int, reference: pa.Table, passages: pa.Table
) -> pa.Table:
    return pa.table(
        _probe_automaton(
            min_words, _build_shard_automaton(reference), passages.to_pylist()
        )
    )


def _build_shard_automaton(passages: pa.Table) -> Automaton:
    interned: dict[bytes, bytes] = {}
    sorted_passages = sorted(
        zip(passages["doc_id"].to_pylist(), passages["text"].to_pylist(), strict=True)
    )
    tokenized = (
        (doc_id, [interned.setdefault(word, word) for word in text.split()])
        for doc_id, text in sorted_passages
    )
    return build_automaton(tokenized)


def _probe_automaton(
    min_words: int, automaton: Automaton, passages: Iterable[dict]
) -> pa.RecordBatch:
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text_hash": pa.int64(),
            "start": pa.int32(),
            "stop": pa.int32(),
        }
    )
    matches = []
    for passage in passages:
        lengths = matching_statistics(
            automaton, passage["text"].split(), passage["doc_id"]
        )
        stops = enumerate(lengths, start=passage["offset"] + 1)
        spans = _merge_spans(
            (stop - length, stop) for stop, length in stops if length >= min_words
        )
        matches.extend(
            passage | {"start": start, "stop": stop} for start, stop in spans
        )
    return pa.RecordBatch.from_pylist(matches, schema)


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping spans. The input must be sorted."""
    merged: list[tuple[int, int]] = []
    for start, stop in spans:
        if not merged or start > merged[-1][1]:
            merged.append((start, stop))
        elif stop > merged[-1][1]:
            merged[-1] = (merged[-1][0], stop)
    return merged


def _remove_spans(texts: pa.Array, matches: pa.Array) -> pa.Array:
    """Remove matched words and their trailing whitespace, returning each cleaned text with its merged spans."""
    word_pattern = re.compile(rb"\S+\s*")
    cleaned, removed = [], []
    for text, text_matches in zip(texts.to_pylist(), matches.to_pylist(), strict=True):
        spans = _merge_spans(
            (span["start"], span["stop"]) for span in text_matches or ()
        )
        if spans:
            words = word_pattern.findall(text)
            for start, stop in reversed(spans):
                del words[start:stop]
            text = text[: len(text) - len(text.lstrip())] + b"".join(words)
        cleaned.append(text)
        removed.append(spans)
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
    return pa.StructArray.from_arrays(
        [pa.array(cleaned, pa.binary()), pa.array(removed, spans_type)],
        ["text", "spans"],
    )
