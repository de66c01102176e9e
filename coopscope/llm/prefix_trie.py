"""Build a trie of conversation prefixes and count the words that prefix sharing would save.

Conversations are split into blocks of a few turns, each keyed by a hash of the prefix that it ends. A single
aggregation on that key finds the shared blocks at every depth. Distinct blocks are split into individual turns only
where siblings share a prefix and then diverge. The resulting whole blocks and single turns are the trie's segments:
chains of nodes with the same member conversations.

The number of shuffles is independent of the trie's depth, and no text is shuffled. No stage collects all members of
a node, or all turns of a long conversation, into a single task.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coopscope.functions.sql import named_columns
from coopscope.llm.columns import split_words
from coopscope.llm.tables import ScratchTables, lookup, materialize
from coopscope.operators.ordering import with_prefix_sum

# Conversations with more turns than this count as long; their prefix sums are computed in chunks of about this size.
_PART_TURNS = 4096
# The IDs of conversations ending at a node are collected in chunks that each cover an ID range of this size.
_PIECE_IDS = 4096
_NODE_ID = pa.decimal128(38, 0)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie as two materialized tables. A node is a prefix of turns; its members are the conversations with that prefix.

    `nodes` has node_id and parent_id; depth; conv_id and parent_conv_id, the lowest member IDs of the node and its
    parent; `turn` and `n_words` of the node's last turn in conversation conv_id; n_convs and n_children; and two
    subtree totals that include the node itself: n_leaves and saved_tokens, the number of words that need no
    reprocessing for additional members.

    `ends` maps each conv_id to the node_id of the full conversation.
    """

    nodes: DataFrame
    ends: DataFrame

    def end_digests(self) -> DataFrame:
        """Return (node_id, ends_sha256) per terminal node, hashing the sorted conv_ids that end there, e.g. '3,7,12'.

        Partial SHA-256 digests cannot be merged, so the IDs are concatenated into bounded chunks in parallel and each
        node's chunks are then streamed through the hash in order.
        """
        ids_expr = "array_join(sort_array(collect_list(conv_id)), ',')"
        chunks = self.ends.groupBy(
            "node_id", *named_columns(piece=f"conv_id DIV {_PIECE_IDS}")
        ).agg(*named_columns(ids=ids_expr))
        sorted_chunks = chunks.repartition("node_id").sortWithinPartitions(
            "node_id", "piece"
        )
        return sorted_chunks.mapInArrow(
            _digest_pieces, "node_id decimal(38, 0), ends_sha256 string"
        )


def number_turns(
    turns: DataFrame, tiebreakers: Sequence[str] = ("role", "text")
) -> DataFrame:
    """Add `depth`, the 1-based row number within each conversation, ordered by `turn` (nulls first) and `tiebreakers`.

    Rows with a null conv_id are dropped.
    """
    valid_turns = turns.where("conv_id IS NOT NULL")
    long_convs = materialize(
        valid_turns.groupBy("conv_id")
        .agg(*named_columns(uses="count(*)"))
        .where(f"uses > {_PART_TURNS}")
    )
    return _apply_by_length(
        valid_turns,
        long_convs,
        lambda df, chunked: _with_depth(df, tiebreakers, chunked),
    )


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, *, block_turns: int = 4
) -> PrefixTrie:
    """Build the trie from (conv_id, turn, role, text) rows. The root, at depth 0, has all conversations as members.

    `conversations` may supply additional conv_ids; those with no turns end at the root. Two turns are equal if their
    roles and full texts match, treating null as empty. Words are split on ASCII whitespace.

    Turns are ordered by `turn`, nulls first, with ties broken by role and then by digest. Duplicate rows count as
    separate turns. Rows with a null conv_id are dropped, and other columns are ignored. If there are no
    conversations, the trie has no nodes. `block_turns` affects only the node IDs in the result.
    """
    if block_turns < 1:
        raise ValueError(f"a block has at least one turn, not {block_turns}")
    with ScratchTables(turns.sparkSession) as scratch:
        hashed_turns = scratch.store(_hash_turns(turns))
        turn_counts = scratch.store(_sizes(hashed_turns, conversations))
        long_convs = turn_counts.where(f"uses > {_PART_TURNS}")
        turn_blocks = _apply_by_length(
            hashed_turns,
            long_convs,
            lambda df, chunked: _build_blocks(df, block_turns, chunked, scratch),
        )
        blocks = scratch.store(turn_blocks.unionByName(_root_blocks(turn_counts)))
        ends = materialize(
            blocks.groupBy("conv_id").agg(
                *named_columns(node_id="max_by(block_id, depth)")
            )
        )
        split_blocks = scratch.store(_split_at_branches(blocks, scratch))
        segments = scratch.store(_link_segments(split_blocks, scratch))
        return PrefixTrie(
            materialize(
                _explode_nodes(
                    _with_subtree_totals(segments, split_blocks, blocks, long_convs)
                )
            ),
            ends,
        )


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Return (conv_id, turn, role, digest, n_words) for each turn with a non-null conv_id."""
    role_expr = "coalesce(role, '')"
    text_expr = "coalesce(text, '')"
    digest_expr = f"sha2({role_expr} || sha2({text_expr}, 256), 256)"
    return turns.where("conv_id IS NOT NULL").select(
        *named_columns(
            conv_id="bigint(conv_id)",
            turn="bigint(turn)",
            role=role_expr,
            digest=digest_expr,
        ),
        F.size(split_words("text")).cast("long").alias("n_words"),
    )


def _sizes(hashed_turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return (conv_id, uses) for each conversation, where `uses` is its turn count."""
    ids = hashed_turns.selectExpr("conv_id", "1 AS turns")
    if conversations is not None:
        ids = ids.union(conversations.selectExpr("bigint(conv_id)", "0").dropna())
    return ids.groupBy("conv_id").agg(*named_columns(uses="sum(turns)"))


def _apply_by_length(
    df: DataFrame,
    long_convs: DataFrame,
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply `transform` in chunked mode to long conversations and unchunked, with a single shuffle, to the rest."""
    if long_convs.isEmpty():
        return transform(df, False)
    joined = lookup(
        df.select("conv_id", F.struct("*").alias("row")),
        long_convs,
        "conv_id",
        how="left",
    )
    short_rows, long_rows = (
        joined.where(condition).select("row.*")
        for condition in ("uses IS NULL", "uses IS NOT NULL")
    )
    return transform(short_rows, False).unionByName(transform(long_rows, True))


def _with_prefix_sum(
    df: DataFrame, output_col: str, value_col: str, order: Sequence[str], chunked: bool
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `value_col` per conversation. `order` must start with turn or depth."""
    if chunked:
        with_chunk_ids = df.select(
            "*",
            *named_columns(_part=f"coalesce({order[0]} DIV {_PART_TURNS}, {-(2**62)})"),
        )
        return with_prefix_sum(
            with_chunk_ids,
            output_col,
            value_col,
            group=["conv_id"],
            part="_part",
            order=order,
        ).drop("_part")
    window = (
        Window.partitionBy("conv_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn(output_col, F.sum(value_col).over(window) - F.col(value_col))


def _with_depth(
    turns: DataFrame, tiebreakers: Sequence[str], chunked: bool
) -> DataFrame:
    numbered = _with_prefix_sum(
        turns.select("*", *named_columns(_one="1")),
        "depth",
        "_one",
        ["turn", *tiebreakers],
        chunked,
    )
    return numbered.select(*turns.columns, *named_columns(depth="depth + 1"))


def _node_id_delta(turns_expr: str) -> str:
    """Return a SQL expression for a 96-bit hash of the given leading turns of the block at `depth`.

    A node's ID is the sum of its blocks' deltas. Unlike a hash chain, a sum can be computed in parallel over a long
    conversation.
    """
    digest_expr = f"sha2(depth || ':' || array_join({turns_expr}.digest, ''), 256)"
    high, low = (
        f"CAST(conv(substr({digest_expr}, {start}, 12), 16, 10) AS decimal(15, 0))"
        for start in (1, 13)
    )
    return f"CAST({high} * {2**48} + {low} AS decimal(38, 0))"


def _build_blocks(
    hashed_turns: DataFrame, block_turns: int, chunked: bool, scratch: ScratchTables
) -> DataFrame:
    """Return (conv_id, depth, turns, start_id, block_id) per block. The last two are the node IDs before and after it."""
    blocks = (
        _with_depth(hashed_turns, ["role", "digest"], chunked)
        .groupBy("conv_id", *named_columns(block=f"(depth - 1) DIV {block_turns:d}"))
        .agg(
            *named_columns(
                turns="sort_array(collect_list(struct(depth, turn, digest, n_words)))"
            )
        )
        .select("conv_id", "turns", *named_columns(depth="turns[0].depth"))
        .select("*", *named_columns(step=_node_id_delta("turns")))
    )
    # A chunked prefix sum reads its input twice, so materialize the blocks first.
    with_start_ids = _with_prefix_sum(
        scratch.store(blocks) if chunked else blocks,
        "start_id",
        "step",
        ["depth"],
        chunked,
    )
    return with_start_ids.select(
        "conv_id",
        "depth",
        "turns",
        "start_id",
        *named_columns(block_id="start_id + step"),
    )


def _root_blocks(conversations: DataFrame) -> DataFrame:
    """Return a sentinel block per conversation: one empty turn leading to node 0, where its first real block starts."""
    turns_expr = (
        "array(struct(0L AS depth, bigint(NULL) AS turn, '' AS digest, 0L AS n_words))"
    )
    roots = conversations.select(
        "conv_id", *named_columns(depth="0L", turns=turns_expr)
    )
    return roots.select(
        "*",
        *named_columns(
            start_id=f"-{_node_id_delta('turns')}", block_id="CAST(0 AS decimal(38, 0))"
        ),
    )


def _split_at_branches(blocks: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Deduplicate blocks, then split those that share their first node with another block into single turns.

    Returns (block_id, node_id, parent_id, conv_id, n_convs, turns), with one row per unsplit block or single turn.
    """
    distinct_blocks = scratch.store(
        blocks.groupBy("block_id")
        .agg(
            *named_columns(
                n_convs="count(*)", first="min(struct(conv_id, depth, start_id, turns))"
            )
        )
        .select("block_id", "n_convs", "first.*")
        .select(
            "*",
            *named_columns(
                head_id=f"start_id + {_node_id_delta('slice(turns, 1, 1)')}"
            ),
        )
    )
    shared_heads = scratch.store(
        distinct_blocks.groupBy("head_id")
        .agg(*named_columns(uses="count(*)"))
        .where("uses > 1")
    )
    # Compute the ID at each split point once and reuse it for the segments on both sides.
    ids_expr = f"array_prepend(transform(cuts, cut -> start_id + {_node_id_delta('slice(turns, 1, cut)')}), start_id)"
    return (
        lookup(distinct_blocks, shared_heads, "head_id", how="left")
        .select(
            "*",
            *named_columns(
                cuts="if(uses IS NULL, array(size(turns)), sequence(1, size(turns)))"
            ),
        )
        .select("*", *named_columns(ids=ids_expr))
        .selectExpr("*", "posexplode(cuts) AS (place, cut)")
        .select(
            "block_id",
            *named_columns(node_id="ids[place + 1]", parent_id="ids[place]"),
            "conv_id",
            "n_convs",
            *named_columns(turns="slice(turns, place + 1, cut - place)"),
        )
    )


def _link_segments(split_blocks: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return segments keyed by their last node, with the first node's `parent_conv_id` and the last node's `n_children`."""
    segments = scratch.store(
        split_blocks.groupBy("node_id")
        .agg(
            *named_columns(
                n_convs="sum(n_convs)", first="min(struct(conv_id, parent_id, turns))"
            )
        )
        .select("node_id", "n_convs", "first.*")
    )
    child_counts = segments.groupBy(F.col("parent_id").alias("node_id")).agg(
        *named_columns(uses="count(*)")
    )
    parents = scratch.store(
        child_counts.join(segments.select("node_id", "conv_id"), "node_id")
    )
    with_child_counts = segments.join(
        parents.select("node_id", *named_columns(n_children="uses")), "node_id", "left"
    )
    parent_lookup = parents.select(
        *named_columns(parent_id="node_id", parent_conv_id="conv_id"), "uses"
    )
    return lookup(
        with_child_counts.fillna({"n_children": 0}),
        parent_lookup,
        "parent_id",
        how="left",
    ).drop("uses")


def _with_subtree_totals(
    segments: DataFrame,
    split_blocks: DataFrame,
    blocks: DataFrame,
    long_convs: DataFrame,
) -> DataFrame:
    """Add `n_leaves` and `saved_tokens` for the subtree rooted at each segment's first node.

    Each segment is attributed to its member with the lowest conv_id. Segments attributed to a node's other members
    all lie below that node, so the subtree total is the sum over all members, minus the amount attributed to the
    lowest member above the node.
    """
    saved_expr = (
        "(n_convs - 1) * aggregate(turns, 0L, (words, turn) -> words + turn.n_words)"
    )
    with_savings = segments.select(
        "*", *named_columns(saved=saved_expr, depth="turns[0].depth")
    )
    sums = named_columns(n_leaves="sum(n_leaves)", all_saved="sum(all_saved)")
    by_member = with_savings.groupBy("conv_id").agg(
        *named_columns(n_leaves="count_if(n_children = 0)", all_saved="sum(saved)")
    )
    by_block = (
        blocks.select("conv_id", "block_id")
        .join(by_member, "conv_id")
        .groupBy("block_id")
        .agg(*sums)
    )
    by_segment = (
        split_blocks.select("block_id", "node_id")
        .join(by_block, "block_id")
        .groupBy("node_id")
        .agg(*sums)
    )

    shared = with_savings.where("n_convs > 1").select(
        "node_id", "conv_id", "depth", "saved"
    )
    ancestor_sums = _apply_by_length(
        shared,
        long_convs,
        lambda df, chunked: _with_prefix_sum(df, "above", "saved", ["depth"], chunked),
    )
    totals = ancestor_sums.join(by_segment, "node_id").select(
        "node_id", "n_leaves", *named_columns(saved_tokens="all_saved - above")
    )
    # The subtree of a single-member node is one chain, with one leaf and no savings.
    return segments.join(totals, "node_id", "left").fillna(
        {"n_leaves": 1, "saved_tokens": 0}
    )


def _explode_nodes(segments: DataFrame) -> DataFrame:
    """Explode segments into one row per turn. Only unsplit blocks have inner nodes, so their IDs derive from the block start."""
    inner_ids_expr = f"transform(slice(turns, 2, size(turns)), (_, place) -> parent_id + {_node_id_delta('slice(turns, 1, place + 1)')})"
    preceding_words_expr = (
        "aggregate(slice(turns, 1, place), 0L, (words, turn) -> words + turn.n_words)"
    )
    return (
        segments.select("*", *named_columns(depth="turns[0].depth"))
        .select(
            "*",
            *named_columns(
                ids=f"concat(array(if(depth > 0, parent_id, NULL)), {inner_ids_expr}, array(node_id))"
            ),
        )
        .selectExpr("*", "posexplode(turns) AS (place, last)")
        .select(
            *named_columns(
                node_id="ids[place + 1]",
                parent_id="ids[place]",
                depth="last.depth",
                conv_id="conv_id",
                parent_conv_id="if(place = 0, parent_conv_id, conv_id)",
                turn="last.turn",
                n_words="last.n_words",
                n_convs="n_convs",
                n_children="if(place + 1 < size(turns), 1, n_children)",
                n_leaves="n_leaves",
                saved_tokens=f"saved_tokens - (n_convs - 1) * {preceding_words_expr}",
            )
        )
    )


def _digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(chunks)[1].encode())
        for _, ids in chunks:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = (
        (row["node_id"], row["ids"]) for batch in batches for row in batch.to_pylist()
    )
    digests = (
        (node_id, hash_chunks(chunks))
        for node_id, chunks in groupby(rows, itemgetter(0))
    )
    for digest_batch in batched(digests, _PIECE_IDS):
        node_ids, hex_digests = zip(*digest_batch, strict=True)
        yield pa.record_batch(
            {
                "node_id": pa.array(node_ids, _NODE_ID),
                "ends_sha256": pa.array(hex_digests),
            }
        )
