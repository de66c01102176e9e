"""Find similar pairs in oversized MinHash buckets, such as pages of a site that all share a template.

Comparing all pairs of blocks in such a bucket would take quadratic time. Instead, its texts are re-bucketed by their
rarest shingles. This loses no edges: if all sets are sorted in the same global order, any two similar sets share an
element in their prefixes (the prefix filter of Chaudhuri et al. 2006). Template shingles sort last, so they generate
no candidate pairs.

Each text is read once and then represented as atoms: shingles that occur in exactly the same texts are merged into
one atom, weighted by the number of shingles. A template is a single atom regardless of its length.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopscope.functions.sql import named_columns
from coopscope.llm.components import connected_components
from coopscope.llm.minhash import MinHash
from coopscope.llm.tables import ScratchTables, broadcast_if_small, lookup
from coopscope.llm.tiles import SET_KEY, compare_tiles
from coopscope.llm.words import (
    to_list_array,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    text_chunks,
)

# An atom's top byte increases with its document frequency; the other bytes hash the set of texts containing it.
_ATOM = "shiftleft(bigint(3 * log2(uses)), 56) | shiftrightunsigned(owners, 8)"
_OWNERS = "shingle long, holders array<long>, owners long"
_ATOMS = "holder long, content array<struct<atom: long, weight: int>>, prefix array<struct<atom: long, rest: int>>"
# A pivot group has four kinds of members: remote (0) or non-remote (1) inside its largest component, and non-remote
# (2) or remote (3) outside it. Each entry is the half-open range of kinds that a kind can form a new edge with.
_PARTNER_KINDS = ((2, 3), (2, 4), (0, 4), (1, 3))


def link_dense_candidates(
    candidates: DataFrame,
    known_edges: DataFrame,
    method: MinHash,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the connected components of `known_edges` plus all similar pairs in `candidates`.

    `candidates` is a materialized table of sketches and their texts. `weight` sums to about 1 per block.
    """
    members = _bucket_by_prefix(
        scratch.store(_with_atoms(candidates, method, scratch)), method, scratch
    )
    group_sizes = scratch.store(
        members.groupBy("pivot").agg(
            *named_columns(uses="count(*)", blocks="ceil(sum(weight))")
        )
    )

    # First compare each block with itself and with the pivot, which connects most of a duplicate cluster.
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    own_block = F.array(_block_id(F.col("blocks")))
    blocks = F.when(F.col("doc_id") == F.col("pivot"), all_blocks).otherwise(own_block)
    tiles = lookup(members, group_sizes, "pivot").withColumns(
        {"root": F.col("doc_id"), "side": F.lit(0)}
    )
    edges = compare_tiles(
        tiles.withColumn("tile", F.explode(blocks)), method, atom_sets
    )
    roots = connected_components(edges.union(known_edges), scratch)
    if (large_groups := group_sizes.where("blocks > 1")).isEmpty():
        return roots

    labelled = lookup(members, large_groups, "pivot").join(
        broadcast_if_small(roots), F.col("doc_id") == F.col("node"), "left"
    )
    tiles = _candidate_tiles(
        labelled.withColumn("root", F.coalesce("root", "doc_id")).drop(
            "uses", "blocks"
        ),
        scratch,
    )
    return connected_components(
        compare_tiles(tiles, method, atom_sets).union(roots), scratch
    )


def atom_sets(contents: pa.Array) -> list[np.ndarray]:
    """Expand each atom into `weight` integers, giving sets with the same sizes and overlaps as the shingle sets."""
    atoms, weights = (field.to_numpy() for field in contents.flatten().flatten())
    offsets = lengths_to_offsets(weights)[
        lengths_to_offsets(contents.value_lengths().to_numpy())
    ]
    return np.split(
        concat_ranges(mix64(atoms.view(np.uint64)).view(np.int64), weights),
        offsets[1:-1],
    )


def _with_atoms(
    candidates: DataFrame, method: MinHash, scratch: ScratchTables
) -> DataFrame:
    """Replace `text` with `content` (its weighted atoms) and `prefix` (its rarest atoms).

    Each prefix atom carries `rest`, the number of shingles from that atom onward.
    """
    keyed = candidates.withColumn("holder", F.xxhash64(*SET_KEY))
    shingles = scratch.store(
        keyed.select("holder", "text").mapInArrow(
            partial(_build_shingle_index, method), _OWNERS
        )
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        *named_columns(uses="sum(size(holders))", owners="bit_xor(owners)")
    )
    atoms = scratch.store(
        shingle_stats.select("shingle", "uses", *named_columns(atom=_ATOM))
    )
    postings = lookup(shingles.drop("owners"), atoms, "shingle").select(
        F.explode("holders").alias("holder"), "atom"
    )
    atoms_by_text = postings.groupBy("holder").agg(
        F.collect_list("atom").alias("atoms")
    )
    return (
        keyed.drop("text")
        .join(
            atoms_by_text.mapInArrow(partial(_compute_atom_weights, method), _ATOMS),
            "holder",
        )
        .drop("holder")
    )


def _build_shingle_index(
    method: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an inverted index per chunk: each distinct shingle, the texts containing it, and a hash of that set."""
    for chunk in text_chunks(batches):
        shingle_sets = method.shingle_sets(chunk["text"])
        order = np.argsort(
            shingles := np.concatenate(shingle_sets).view(np.int64), kind="stable"
        )
        text_ids = np.repeat(chunk["holder"].to_numpy(), list(map(len, shingle_sets)))[
            order
        ]
        distinct, starts = np.unique(shingles[order], return_index=True)
        columns = [
            distinct,
            to_list_array(text_ids, np.append(starts, len(order))),
            np.bitwise_xor.reduceat(text_ids, starts),
        ]
        yield pa.record_batch(columns, names=["shingle", "holders", "owners"])


def _compute_atom_weights(
    method: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_atom_column(
        rows: list[tuple[np.ndarray, np.ndarray]], field_name: str
    ) -> pa.Array:
        atoms, counts = map(np.concatenate, zip(*rows, strict=True))
        pairs = pa.StructArray.from_arrays(
            [atoms, counts.astype(np.int32)], ["atom", field_name]
        )
        return to_list_array(pairs, lengths_to_offsets([len(row[0]) for row in rows]))

    def get_prefix(
        atoms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        suffix_sizes = np.cumsum(weights[::-1])[::-1]
        in_prefix = method.is_similar(suffix_sizes, suffix_sizes[0])
        return atoms[in_prefix], suffix_sizes[in_prefix]

    for batch in batches:
        contents = [
            np.unique(atoms.values.to_numpy(), return_counts=True)
            for atoms in batch["atoms"]
        ]
        columns = [
            batch["holder"],
            build_atom_column(contents, "weight"),
            build_atom_column([get_prefix(*row) for row in contents], "rest"),
        ]
        yield pa.record_batch(columns, names=["holder", "content", "prefix"])


def _bucket_by_prefix(
    sets: DataFrame, method: MinHash, scratch: ScratchTables
) -> DataFrame:
    """Bucket sets by prefix atom and return one row per set and `pivot`, the smallest doc_id in a bucket.

    Applies a positional filter. Consider the rarest atom that two sets share: shingles before it in either set are
    in the union but not the intersection, as is any excess of the bucket's smallest set over this set's suffix.
    A set is dropped from the bucket if these two counts together exceed the mismatches the threshold allows. A set
    that uses over half of that budget before the atom is `remote`; two remote sets cannot match in this bucket.
    """
    entries = sets.select(*SET_KEY, "n_shingles", F.inline("prefix"))
    position = F.col("n_shingles") - F.col("rest")
    max_mismatches = F.ceil(F.col("rest") * (1 / method.threshold - 1))
    flagged = entries.withColumn("remote", 2 * position > max_mismatches)
    aggregates = named_columns(
        uses="count(*)",
        pivot="min(doc_id)",
        smallest="min(n_shingles)",
        all_remote="bool_and(remote)",
    )
    buckets = scratch.store(
        flagged.groupBy("atom").agg(*aggregates).where("uses > 1 AND NOT all_remote")
    )
    size_gap = F.greatest(F.col("smallest") - F.col("rest"), F.lit(0))
    assignments = (
        lookup(flagged, buckets, "atom")
        .where(position + size_gap <= max_mismatches)
        .groupBy(*SET_KEY, "pivot")
        .agg(*named_columns(remote="bool_and(remote)"))
        .groupBy(*SET_KEY)
        .agg(*named_columns(places="collect_list(struct(pivot, remote))"))
    )
    return (
        scratch.store(sets.drop("prefix").join(assignments, SET_KEY))
        .select("*", F.inline("places"))
        .drop("places")
    )


def _block_id(blocks: Column) -> Column:
    return F.pmod(F.xxhash64(*SET_KEY), blocks)


def _candidate_tiles(members: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return the block pairs that may still contain a new edge. `side` is -1 or 1, or 0 for a self-comparison."""
    component_sizes = members.groupBy("pivot", "root").agg(F.count("*").alias("uses"))
    largest_components = component_sizes.groupBy("pivot").agg(
        F.sum("uses").alias("uses"), F.max_by("root", "uses").alias("main")
    )
    kind = F.expr("if(root = main, if(remote, 0, 1), if(remote, 3, 2))")
    classified = (
        lookup(members, scratch.store(largest_components), "pivot")
        .withColumn("kind", kind)
        .drop("uses")
    )

    block_counts = [
        F.ceil(F.sum(F.when(F.col("kind") == kind, F.col("weight")).otherwise(0)))
        for kind in range(4)
    ]
    starts = F.array(*accumulate(block_counts, initial=F.lit(0))).alias("starts")
    layouts = scratch.store(
        classified.groupBy("pivot").agg(F.count("*").alias("uses"), starts)
    )

    starts, kind, block, partner = map(F.col, ("starts", "kind", "block", "partner"))
    first, stop = (
        starts[F.lit(list(bounds))[kind]]
        for bounds in zip(*_PARTNER_KINDS, strict=True)
    )
    return (
        lookup(classified, layouts, "pivot")
        .withColumn("block", starts[kind] + _block_id(starts[kind + 1] - starts[kind]))
        .withColumn(
            "partner", F.explode(F.when(first < stop, F.sequence(first, stop - 1)))
        )
        .withColumn(
            "tile", F.greatest(block, partner) * starts[4] + F.least(block, partner)
        )
        .withColumn("side", F.signum(block - partner).cast("int"))
    )
