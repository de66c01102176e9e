"""Add the next document's text to each document without a global window."""

from pyspark.sql import DataFrame

from coopscope.functions.sql import named_columns

# The window over texts is partitioned into ranges of 2^8 ids.
_RANGE_BITS = 8
# Ranges are partitioned into groups of 2^19, recursively, until all 64 bits of the id are covered.
_GROUP_BITS = 19


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text, next_text), taking the next document by id and wrapping around from last to first.

    Null texts become empty strings, and ties on id are broken by text. Rows with a null id cannot be ordered
    and are dropped. Texts are shuffled once into id ranges, and each range also receives the first text of
    the next range. Neither the query plan nor the range size depends on the number of documents.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        *named_columns(doc_id="bigint(doc_id)", text="coalesce(text, '')")
    )
    keyed_texts = texts.select(
        "*", *named_columns(key=f"shiftright(doc_id, {_RANGE_BITS})", borrowed="false")
    )
    first_rows = keyed_texts.groupBy("key").agg(
        *named_columns(first="min(struct(doc_id, text))")
    )
    ranges = _with_previous(
        keyed_texts.select("key", *named_columns(last="key")).distinct(),
        64 - _RANGE_BITS,
    )
    boundary_rows = first_rows.join(ranges, "key").select(
        "first.*", *named_columns(key="previous", borrowed="true")
    )
    lead_expr = "lead(text) OVER (PARTITION BY key ORDER BY borrowed, doc_id, text)"
    return (
        keyed_texts.union(boundary_rows)
        .select("*", *named_columns(next_text=lead_expr))
        .where("NOT borrowed")
        .drop("key", "borrowed")
    )


def _with_previous(df: DataFrame, key_bits: int) -> DataFrame:
    """Map (key, last) rows with distinct keys to (key, previous).

    `previous` is the `last` value of the preceding key. The smallest key wraps around to the largest.
    """
    if key_bits <= _GROUP_BITS:
        return df.select(
            "key",
            *named_columns(
                previous="coalesce(lag(last) OVER (ORDER BY key), max(last) OVER ())"
            ),
        )
    grouped = df.select("*", *named_columns(group=f"shiftright(key, {_GROUP_BITS})"))
    groups = (
        grouped.groupBy("group")
        .agg(*named_columns(last="max(last)"))
        .toDF("key", "last")
    )
    group_predecessors = _with_previous(groups, key_bits - _GROUP_BITS).toDF(
        "group", "before_group"
    )
    lag_expr = (
        "coalesce(lag(last) OVER (PARTITION BY group ORDER BY key), before_group)"
    )
    return grouped.join(group_predecessors, "group").select(
        "key", *named_columns(previous=lag_expr)
    )
