"""Remove boilerplate lines whose template recurs across documents, such as 'Posted by <*> on <*>'.

Lines are parsed with a fixed-depth tree, as in the Drain log parser (He et al. 2017): first by token count,
then by leading tokens. Within a leaf, tokens that are rare at their position are treated as variable fields.
Using aggregate counts instead of line-by-line updates makes the templates independent of row order.
Rows are processed with built-in Spark functions only.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopscope.llm.columns import ROW_KEY, row_key, join_by_row_key, split_words
from coopscope.llm.line_witnesses import anchor_hashes, find_near_duplicate_texts
from coopscope.llm.tables import ScratchTables, broadcast_if_small, lookup, materialize

WILDCARD = "<*>"

# Numbers, dates, email addresses and URLs are variable fields regardless of position.
_VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"


@dataclass(frozen=True)
class TemplateTree:
    """Line parsing settings and thresholds for detecting recurring templates."""

    # Number of leading tokens shared by all lines in a leaf.
    leading_tokens: int = 2
    # Maximum number and fraction of a template's plain (unmasked) words that can be variable fields. A short line
    # is still allowed one field if it has more plain words than leading tokens.
    max_fields: int = 3
    max_field_share: float = 0.3
    # A template recurs if it appears in at least `min_documents` distinct texts. Duplicates with a similarity of
    # roughly `copy_similarity` or more count once.
    min_documents: int = 10
    copy_similarity: float = 0.8

    def __post_init__(self) -> None:
        ratios_valid = 0 <= self.max_field_share < 1 and 0 < self.copy_similarity <= 1
        if (
            min(self.leading_tokens, self.max_fields) < 0
            or not ratios_valid
            or self.min_documents < 2
        ):
            raise ValueError(f"parameters out of range: {self}")

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add the tokens, plain word count, allowed number of variable fields and leaf hash for each `line`.

        A line that is mostly numbers is data rather than a template, so its tokens are left unmasked.
        """
        masked = F.transform(
            "words",
            lambda word: F.when(
                word.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD
            ).otherwise(word),
        )
        n_plain = F.col("plain")
        is_template = 2 * n_plain >= F.size("words")
        min_fields = (n_plain > max(self.leading_tokens, 1)).cast("int")
        n_fields = F.least(
            F.greatest(F.floor(n_plain * self.max_field_share), min_fields),
            F.lit(self.max_fields),
        )
        return (
            lines.withColumn("words", split_words("line"))
            .withColumn(
                "masked",
                F.when(F.col("line").rlike(_VARIABLE_TOKEN_PATTERN), masked).otherwise(
                    F.col("words")
                ),
            )
            .withColumn("plain", F.size(F.array_remove("masked", WILDCARD)))
            .withColumn(
                "tokens", F.when(is_template, F.col("masked")).otherwise(F.col("words"))
            )
            .withColumn(
                "n_plain", F.when(is_template, n_plain).otherwise(F.size("words"))
            )
            .withColumn(
                "fields", F.when(is_template, n_fields.cast("int")).otherwise(0)
            )
            .withColumn(
                "leaf",
                F.xxhash64(
                    F.size("tokens"),
                    "fields",
                    F.slice("tokens", 1, self.leading_tokens),
                ),
            )
            .select(*lines.columns, "tokens", "n_plain", "fields", "leaf")
        )

    def parts(self) -> Column:
        """Split the tokens after a line's leading tokens into `fields` + 1 segments and hash each one.

        At least one segment has no variable field and is identical across all lines of a template. Prose has no
        frequent segment, so it can be filtered out without counting its tokens.
        """
        n_segments = F.col("fields") + 1
        n_remaining = F.greatest(F.size("tokens") - self.leading_tokens, F.lit(0))
        offsets = [
            F.floor(n_remaining.cast("long") * i / n_segments).cast("int")
            for i in range(self.max_fields + 2)
        ]
        segments = (
            F.slice("tokens", self.leading_tokens + start + 1, stop - start)
            for start, stop in pairwise(offsets)
        )
        hashes = [
            F.xxhash64("leaf", F.lit(i), segment) for i, segment in enumerate(segments)
        ]
        return F.slice(F.array(*hashes), 1, n_segments)


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Remove lines with a recurring template from `text`, and add `n_lines` and `dropped_lines` (0-based indices).

    Lines are split on line feeds and can be any length. Blank lines are kept, as are lines that repeat only
    within one text and its exact or near duplicates, however many there are. Equally frequent tokens are either
    all variable or all fixed. A null text stays null and has no lines. All rows are returned, including those with
    a null or duplicate `doc_id`, and empty input gives empty output. Added columns overwrite any of the same name.
    """
    texts = docs.select(*row_key(), "text")
    with ScratchTables(docs.sparkSession) as scratch:
        candidates = scratch.store(_find_candidate_lines(texts, tree, scratch))
        templates = scratch.store(_extract_templates(texts, candidates, tree, scratch))
        lines = scratch.store(
            lookup(candidates, templates, "shape").select(
                *ROW_KEY, "line_no", "witness", "template"
            )
        )
        recurring = scratch.store(
            lines.groupBy("template")
            .agg(
                F.count("*").alias("uses"),
                F.count_distinct("witness").alias("documents"),
            )
            .where(F.col("documents") >= tree.min_documents)
        )
        lines_to_drop = materialize(
            _group_line_numbers(lookup(lines, recurring, "template"))
        )

    joined, line_nos_col = join_by_row_key(
        docs, broadcast_if_small(lines_to_drop, 4 * F.size("line_nos")), "line_nos"
    )
    all_lines = F.split("text", "\n")
    indexed_lines = F.transform(
        all_lines, lambda line, i: F.struct(i.alias("place"), line.alias("line"))
    )
    drop_flags = F.map_from_arrays(
        line_nos_col, F.array_repeat(F.lit(True), F.size(line_nos_col))
    )
    retained_lines = F.map_zip_with(
        F.map_from_entries(indexed_lines),
        drop_flags,
        lambda _, line, drop: F.when(drop.isNull(), line),
    )
    return joined.withColumns(
        {
            "text": F.when(F.col(line_nos_col).isNull(), F.col("text")).otherwise(
                F.array_join(F.map_values(retained_lines), "\n")
            ),
            "n_lines": F.coalesce(F.array_size(all_lines), F.lit(0)),
            "dropped_lines": F.coalesce(line_nos_col, F.array()),
        }
    ).drop(line_nos_col)


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        *ROW_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )


def _group_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list("line_no")).alias("line_nos")
    )


def _find_candidate_lines(
    texts: DataFrame, tree: TemplateTree, scratch: ScratchTables
) -> DataFrame:
    """Return (row key, line_no, shape, witness) for lines with a frequent segment.

    Lines with identical tokens have the same `shape` hash.
    """
    parsed = tree.parse(_explode_lines(texts).where(F.col("line").rlike(r"\S")))
    features = {
        "shape": F.xxhash64("leaf", "tokens"),
        "parts": tree.parts(),
        "anchors": anchor_hashes("tokens"),
        "n_words": F.size("tokens"),
    }
    lines = scratch.store(
        parsed.withColumns(features).select(*ROW_KEY, "line_no", "n_plain", *features)
    )
    segments = lines.withColumn("part", F.explode("parts"))
    segment_counts = segments.groupBy("part").agg(F.count("*").alias("uses"))
    frequent_segments = scratch.store(
        segment_counts.where(F.col("uses") >= tree.min_documents)
    )
    candidates = (
        lookup(segments, frequent_segments, "part")
        .select(*ROW_KEY, "line_no", "shape")
        .distinct()
    )
    joined = lookup(
        candidates,
        find_near_duplicate_texts(lines, tree.copy_similarity, scratch),
        "text_hash",
        how="left",
    )
    return joined.select(
        *candidates.columns, F.coalesce("witness", "text_hash").alias("witness")
    )


def _extract_templates(
    texts: DataFrame, candidates: DataFrame, tree: TemplateTree, scratch: ScratchTables
) -> DataFrame:
    """Return (shape, uses, template), parsing only one example line per shape."""
    shapes = scratch.store(
        candidates.groupBy("shape")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("witness").alias("documents"),
            F.min(F.struct(*ROW_KEY, "line_no")).alias("example"),
        )
        .select("shape", "lines", "documents", "example.*")
    )
    examples = (
        _explode_lines(texts)
        .join(broadcast_if_small(shapes), [*ROW_KEY, "line_no"])
        .dropDuplicates(["shape"])
    )
    shape_cols = ["shape", "lines", "documents", "fields", "leaf"]
    tokens = (
        scratch.store(tree.parse(examples).select(*shape_cols, "tokens"))
        .select(*shape_cols, F.posexplode("tokens").alias("place", "token"))
        .withColumn("cell", F.xxhash64("leaf", "place", "token"))
    )
    cell_counts = scratch.store(
        tokens.groupBy("cell").agg(
            F.count("*").alias("uses"), F.sum("documents").alias("support")
        )
    )

    # A variable field is one of a line's rarest tokens and at most half as frequent as any of the others.
    min_fixed_support = F.get(F.sort_array("cells.support"), F.col("fields"))
    fixed_cells = F.filter(
        "cells", lambda cell: 2 * cell.support > F.col("least_fixed")
    )
    return (
        lookup(tokens.select("shape", "lines", "fields", "cell"), cell_counts, "cell")
        .groupBy("shape", "lines", "fields")
        .agg(F.sort_array(F.collect_list(F.struct("cell", "support"))).alias("cells"))
        # Exploding a single-element array makes Spark evaluate this once per line instead of once per token.
        .select("*", F.explode(F.array(min_fixed_support)).alias("least_fixed"))
        .select(
            "shape",
            F.col("lines").alias("uses"),
            F.xxhash64(fixed_cells["cell"]).alias("template"),
        )
    )
