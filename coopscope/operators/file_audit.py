"""Validate landed files using the same parsing rules as their readers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from coopscope.functions.csv_text import csv_records, csv_width, ends_in_quotes
from coopscope.functions.sql import named_columns
from coopscope.sources.json_files import geo_key, with_geo_entries
from coopscope.sources.landing import CSV_KINDS, GEO_KINDS

# Files with these statuses are quarantined.
CORRUPT_STATUSES = ("broken", "unclosed_quote")


def inspect_pieces(splits: DataFrame) -> DataFrame:
    """Validate each file split, returning (file_no, file_kind, status, record_count, flawed_count, file_text).

    `flawed_count` counts array elements missing a region key, or CSV records whose field count differs from the header's.
    `file_text` is retained only for corrupt splits.
    """
    is_geo = f"file_kind IN {GEO_KINDS}"
    is_csv = f"file_kind IN {CSV_KINDS}"
    texts = splits.select(
        "*",
        *named_columns(
            json=f"if({is_geo}, file_text, NULL)", csv=f"if({is_csv}, file_text, NULL)"
        ),
    )
    field_counts = f"transform({csv_records('csv')}, record -> {csv_width('record')})"
    status = f"""CASE WHEN NOT coalesce({is_geo} OR {is_csv}, false) THEN 'unknown_kind'
        WHEN coalesce(file_text, '') = '' THEN 'empty'
        WHEN {is_geo} AND entries IS NULL THEN 'broken'
        WHEN {ends_in_quotes("csv")} THEN 'unclosed_quote'
        ELSE 'ok' END"""
    is_key_missing = " OR ".join(
        f"{part} IS NULL" for part in geo_key("entry").values()
    )
    invalid_entries = f"filter(entries, entry -> {is_key_missing})"
    mismatched_widths = "array_remove(widths, get(widths, 0))"
    audit_columns = named_columns(
        record_count="bigint(greatest(array_size(entries), array_size(widths) - 1, 0))",
        flawed_count=f"bigint(coalesce(array_size({invalid_entries}), array_size({mismatched_widths}), 0))",
        file_text=f"if(status IN {CORRUPT_STATUSES}, file_text, NULL)",
    )
    parsed = with_geo_entries(texts, "json").select(
        "*", *named_columns(widths=field_counts, status=status)
    )
    return parsed.select("file_no", "file_kind", "status", *audit_columns)


def aggregate_file_statuses(inspected: DataFrame) -> DataFrame:
    """Aggregate inspected splits into one (file_no, file_kind, status, record_count, flawed_count) row per file."""
    return inspected.groupBy("file_no", "file_kind").agg(
        *named_columns(
            status="coalesce(max(nullif(status, 'ok')), 'ok')",
            record_count="sum(record_count)",
            flawed_count="sum(flawed_count)",
        )
    )


def get_corrupt_files(
    statuses: DataFrame, inspected: DataFrame, large_file_chunks: Iterable[DataFrame]
) -> DataFrame:
    """Return (file_no, file_kind, status, part_no, file_text) for corrupt files. Large files have one row per chunk."""
    texts = inspected.where("file_text IS NOT NULL").select(
        "file_no", *named_columns(part_no="0L"), "file_text"
    )
    for chunks in large_file_chunks:
        texts = texts.join(chunks.where("position = 0"), "file_no", "left_anti").union(
            chunks
        )
    corrupt_files = statuses.where(f"status IN {CORRUPT_STATUSES}").select(
        "file_no", "file_kind", "status"
    )
    # Avoid skew: joining the text on file_no alone would send all parts of a file to one task.
    parts = corrupt_files.join(texts.drop("file_text"), "file_no")
    return parts.join(texts, ["file_no", "part_no"]).select(*parts.columns, "file_text")
