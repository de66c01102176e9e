"""Shuffle n-grams from text blocks to shards, and route the shards' responses back to the blocks.

If every block sent a packet to every shard, the packet count would grow quadratically with corpus size and packets
would become too small to compress. Each sender therefore has a bounded fan-out. When there are more shards than that,
n-grams take several hops, each of which sets one digit of the shard id. Duplicate n-grams are merged at every routing
node (the `stop` column). Responses follow the reverse route in request order, so they need no keys.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopscope.llm.packed import (
    ArrowRows,
    binary_schema,
    pack_columns,
    iter_rows,
    unpack_column,
)
from coopscope.llm.tables import ScratchTables
from coopscope.llm.words import GOLDEN_GAMMA, lengths_to_offsets, mix64

# A node's sender ids, n-gram count per sender, and delta-encoded indices of those n-grams in its merged list.
REQUEST_COLUMNS = ("senders", "asked", "steps")
# These value columns are summed when n-grams are merged. All others take the maximum.
_SUMMED_COLUMNS = ("counts", "uses")


def extend(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the key of each context extended by one word. Word 0 pads the start of a text, so context 0 is empty."""
    return contexts * GOLDEN_GAMMA.view(np.int64) + words


def distinct_pairs(
    contexts: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct (context, word), sorted by pair, and each row's index into that list."""
    context_ranks, word_ranks = (
        pd.factorize(column, sort=True)[0] for column in (contexts, words)
    )
    keys, inverse = np.unique(context_ranks << 32 | word_ranks, return_inverse=True)
    unique_indices = np.empty(len(keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return unique_indices, inverse


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning scheme for n-grams of one order: by context, or by context and word for hot contexts."""

    order: int
    hot_contexts: np.ndarray
    # A shard id has `hops` digits in this base.
    base: int
    hops: int

    @classmethod
    def of(
        cls, order: int, hot_contexts: np.ndarray, min_shards: int, fan_out: int
    ) -> Self:
        """Create a layout with at least `min_shards` shards and the fewest hops for `fan_out` receivers per sender."""
        hops = next(hops for hops in count(1) if fan_out**hops >= min_shards)
        return cls(
            order,
            hot_contexts,
            next(base for base in count(1) if base**hops >= min_shards),
            hops,
        )

    @property
    def shards(self) -> int:
        return self.base**self.hops

    def is_hot(self, contexts: np.ndarray) -> np.ndarray:
        return pd.Index(contexts).isin(self.hot_contexts)

    def digits(self, hop: int, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the shard id digit that `hop` sets for each n-gram."""
        keys = mix64(extend(contexts, words * self.is_hot(contexts)).view(np.uint64))
        return (keys // np.uint64(self.base**hop) % np.uint64(self.base)).astype(
            np.min_scalar_type(self.base - 1)
        )

    def packets(
        self, sender: int, ngrams: Mapping[str, np.ndarray], hop: int = 0
    ) -> pa.Table:
        """Pack n-grams into one row per receiver. The first hop starts from the node that the sender id hashes to."""
        digits = self.digits(hop, ngrams["contexts"], ngrams["words"])
        stride = self.base**hop
        origin = (
            sender
            if hop
            else int(mix64(np.int64([sender]).view(np.uint64))[0]) % self.shards
        )
        send_order = np.argsort(digits, kind="stable")
        sizes = np.bincount(digits)
        receivers = (
            origin + (np.flatnonzero(sizes) - origin // stride % self.base) * stride
        )
        packet_sizes = sizes[sizes > 0]
        arrays = pack_columns(
            {name: values[send_order] for name, values in ngrams.items()},
            lengths_to_offsets(packet_sizes),
        )
        return pa.table(
            {
                "stop": receivers,
                "sender": np.full(len(receivers), sender),
                "asked": packet_sizes,
            }
            | arrays
        )


def packet_schema(*values: str) -> str:
    return f"stop long, sender long, asked long, {binary_schema('contexts', 'words', *values)}"


def restore_request_order(
    responses: pa.Table, digits: np.ndarray, names: Sequence[str]
) -> dict[str, np.ndarray]:
    """Unpack response values and reorder them to match the order of the n-grams before they were sent."""
    sorted_responses = responses.sort_by("stop")
    ranks = np.empty(len(digits), np.int64)
    ranks[np.argsort(digits, kind="stable")] = np.arange(len(digits))
    return {name: unpack_column(sorted_responses, name)[ranks] for name in names}


class ReturnRoute(NamedTuple):
    """Request metadata for routing responses back through the relay nodes, one scratch table per intermediate hop."""

    relays: list[DataFrame]

    def answer(self, shards: DataFrame, *names: str) -> DataFrame:
        """Return (sender, stop, *names) with the shards' values for the n-grams that each original sender sent."""
        schema = f"sender long, stop long, {binary_schema(*names)}"
        responses = shards.select("stop", *REQUEST_COLUMNS, *names).mapInArrow(
            partial(_respond_from_shards, names), schema
        )
        for relay in reversed(self.relays):
            cogrouped = relay.groupBy("stop").cogroup(responses.groupBy("sender"))
            responses = cogrouped.applyInArrow(
                lambda node, rows: _relay_responses(names, node, rows), schema
            )
        return responses.where(F.col("sender") >= 0)


def shuffle_to_shards(
    packets: DataFrame, layout: PartitionLayout, scratch: ScratchTables
) -> tuple[DataFrame, ReturnRoute]:
    """Shuffle packets to their shards and return a scratch table of the shards, along with the return route.

    Each row holds one shard's sorted, distinct n-grams and their merged values. Negative sender ids get no response.
    """
    names = packets.columns[3:]
    schema = f"stop long, {binary_schema(*names)}, senders array<long>, asked array<long>, steps binary"
    nodes = scratch.store(packets.groupBy("stop").applyInArrow(_merge_packets, schema))
    relays = []
    for hop in range(1, layout.hops):
        relay_schema = "stop long, senders array<long>, asked array<long>, steps binary, onward binary"
        requests = nodes.select("stop", *REQUEST_COLUMNS, "contexts", "words")
        relays.append(
            scratch.store(
                requests.mapInArrow(
                    partial(_record_return_route, layout, hop), relay_schema
                )
            )
        )
        forwarded = nodes.select("stop", *names).mapInArrow(
            partial(_forward_packets, layout, hop, names), packets.schema
        )
        nodes, previous_nodes = (
            scratch.store(
                forwarded.groupBy("stop").applyInArrow(_merge_packets, schema)
            ),
            nodes,
        )
        scratch.discard(previous_nodes)
    return nodes, ReturnRoute(relays)


def _merge_packets(packets: pa.Table) -> pa.Table:
    contexts = unpack_column(packets, "contexts")
    words = unpack_column(packets, "words")
    unique_indices, inverse = distinct_pairs(contexts, words)
    arrays = {"contexts": contexts[unique_indices], "words": words[unique_indices]}
    for name in packets.column_names[5:]:
        arrays[name] = np.zeros(
            len(unique_indices), (values := unpack_column(packets, name)).dtype
        )
        (np.add if name in _SUMMED_COLUMNS else np.maximum).at(
            arrays[name], inverse, values
        )
    # N-grams are sorted within each packet, so the index deltas are small.
    request_metadata = (
        packets["sender"].to_numpy(),
        packets["asked"].to_numpy(),
        np.diff(inverse, prepend=0),
    )
    return pa.table(
        {"stop": packets["stop"][:1]}
        | pack_columns(
            arrays | dict(zip(REQUEST_COLUMNS, request_metadata, strict=True))
        )
    )


def _forward_packets(
    layout: PartitionLayout,
    hop: int,
    names: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for node in iter_rows(batches):
        yield from layout.packets(
            node["stop"][0].as_py(),
            {name: unpack_column(node, name) for name in names},
            hop,
        ).to_batches()


def _record_return_route(
    layout: PartitionLayout, hop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for node in iter_rows(batches):
        digits = layout.digits(
            hop, unpack_column(node, "contexts"), unpack_column(node, "words")
        )
        yield pa.record_batch(
            {name: node[name] for name in ("stop", *REQUEST_COLUMNS)}
            | pack_columns({"onward": digits})
        )


def _build_responses(node: ArrowRows, values: Mapping[str, np.ndarray]) -> pa.Table:
    indices = np.cumsum(unpack_column(node, "steps"))
    senders = unpack_column(node, "senders")
    arrays = pack_columns(
        {name: column[indices] for name, column in values.items()},
        lengths_to_offsets(unpack_column(node, "asked")),
    )
    return pa.table(
        {"sender": senders, "stop": pa.repeat(node["stop"][0], len(senders))} | arrays
    )


def _respond_from_shards(
    names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in iter_rows(batches):
        yield from _build_responses(
            shard, {name: unpack_column(shard, name) for name in names}
        ).to_batches()


def _relay_responses(
    names: Sequence[str], node: pa.Table, responses: pa.Table
) -> pa.Table:
    return _build_responses(
        node, restore_request_order(responses, unpack_column(node, "onward"), names)
    )
