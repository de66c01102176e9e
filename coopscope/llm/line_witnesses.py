"""Group near-duplicate texts so they count once in a line's document frequency. Uses built-in Spark functions only.

Every line of a widely copied article is frequent, but that does not make it boilerplate. Texts that consist almost
entirely of another text's lines are therefore mapped to one representative text, stored in the `witness` column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopscope.functions.sql import named_columns
from coopscope.llm.tables import ScratchTables, lookup

ANCHOR_TOKENS = 8
# A text that exceeds the unique-word limit by up to this factor is classified by the mean over its source's copies.
UNCERTAINTY_FACTOR = 3


def anchor_hashes(tokens_col: str) -> Column:
    """Hash up to four token windows per line: at both ends, and at the minimum and maximum token.

    These positions are content-defined, so some anchor still matches after a few words are changed, inserted or deleted.
    """
    last_start = F.greatest(F.size(tokens_col) - ANCHOR_TOKENS + 1, F.lit(1))
    min_max_positions = (
        F.array_position(tokens_col, func(tokens_col)).cast("int")
        for func in (F.array_min, F.array_max)
    )
    starts = [
        F.lit(1),
        last_start,
        *(F.least(position, last_start) for position in min_max_positions),
    ]
    return F.array_distinct(
        F.array(
            *(F.xxhash64(F.slice(tokens_col, start, ANCHOR_TOKENS)) for start in starts)
        )
    )


def find_near_duplicate_texts(
    lines: DataFrame, similarity: float, scratch: ScratchTables
) -> DataFrame:
    """Return a scratch table of (text_hash, witness, uses) for near-duplicate texts.

    `lines` must contain (text_hash, line_no, anchors, n_words, n_plain). A line is shared if one of its anchors
    appears in another text, and its source is the lowest text hash with such an anchor. A text's unique words
    (`own`) are those in its unshared lines, plus its numbers and addresses. Its representative (`witness`) is the
    source of most of its shared words, provided two texts with that few unique words would reach the Jaccard
    `similarity`.
    """
    anchors = lines.select(
        "text_hash",
        "line_no",
        "n_words",
        "n_plain",
        F.explode("anchors").alias("anchor"),
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        *named_columns(source="min(text_hash)", last="max(text_hash)", uses="count(*)")
    )
    max_unique_ratio = (1 - similarity) / (1 + similarity)
    main_source_expr = "max(struct(shared, source)).source"
    text_stats = scratch.store(
        lookup(
            anchors,
            scratch.store(anchor_stats.where("source <> last")),
            "anchor",
            how="left",
        )
        .groupBy("text_hash", "line_no", "n_words", "n_plain")
        .agg(*named_columns(source="min(source)", uses="count(*)"))
        .groupBy("text_hash", "source")
        .agg(
            *named_columns(
                words="sum(n_words)",
                shared="sum(if(source IS NULL, 0, n_plain))",
                uses="sum(uses)",
            )
        )
        .groupBy("text_hash")
        .agg(
            *named_columns(
                witness=main_source_expr,
                words="sum(words)",
                own="sum(words - shared)",
                uses="sum(uses)",
            )
        )
        .where(
            F.col("witness").isNotNull()
            & (F.col("own") <= UNCERTAINTY_FACTOR * max_unique_ratio * F.col("words"))
        )
    )
    is_duplicate_group = (F.sum("own") <= max_unique_ratio * F.sum("words")).alias(
        "are_copies"
    )
    group_stats = scratch.store(
        text_stats.groupBy("witness").agg(
            F.count("*").alias("uses"), is_duplicate_group
        )
    )
    joined = lookup(
        text_stats.withColumnRenamed("uses", "lines"), group_stats, "witness"
    )
    duplicates = joined.where(
        F.col("are_copies") | (F.col("own") <= max_unique_ratio * F.col("words"))
    )
    return scratch.store(
        duplicates.select("text_hash", "witness", F.col("lines").alias("uses"))
    )
