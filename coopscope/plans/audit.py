"""Audit the landed files before a run. The readers silently skip corrupt files; this job reports them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coopscope.operators.file_audit import (
    get_corrupt_files,
    aggregate_file_statuses,
    inspect_pieces,
)
from coopscope.session import checkpoint_rows
from coopscope.sources.folder import Folder
from coopscope.sources.landing import (
    CSV_KINDS,
    GEO_KINDS,
    PieceSizes,
    landed,
    list_files,
    read_files,
)
from coopscope.sources.pieces import CSV_WIDTHS, JSON_ARRAY, as_pieces

_FORMATS = {GEO_KINDS: JSON_ARRAY, CSV_KINDS: CSV_WIDTHS}


def landed_file_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    path: str | None = None,
    kind: str | None = None,
    sizes: PieceSizes = PieceSizes(),
) -> DataFrame:
    """Assign each landed file a status, count its total and malformed records, and quarantine corrupt files.

    The status is the first match among 'unknown_kind', 'empty', 'broken' (a coordinate file that is not one valid
    JSON array), 'unclosed_quote' (a CSV file that ends inside quotes) and 'ok'. The result is written to
    `file_audit`, and the contents of 'broken' and 'unclosed_quote' files to `quarantined_files`. A quarantined file
    over 32 MB is split across several rows; concatenate them in `part_no` order to reconstruct it.

    If `path` is given, the files there are audited as the given `kind`, and `audited_files` lists their URIs.
    """
    out = Folder.for_output(spark, out_dir)
    if path is None:
        landed_files = Folder(spark, data_dir).table("landed_files", spread=True)
        file_groups = [
            landed(landed_files, kinds, file_format, sizes)
            for kinds, file_format in _FORMATS.items()
        ]
        skipped_files = landed_files.where(
            ~F.col("file_kind").isin(*GEO_KINDS, *CSV_KINDS).eqNullSafe(True)
        )
    elif kind is None:
        raise ValueError(
            f"name the kind of the files at {path}: one of {', '.join(GEO_KINDS + CSV_KINDS)}"
        )
    else:
        file_listing = out.write_table(
            "audited_files", list_files(spark, path, with_empty=True)
        )
        file_groups = [
            read_files(spark, path, _FORMATS[kinds], sizes, kind)
            for kinds in _FORMATS
            if kind in kinds
        ]
        skipped_files = file_listing.where(
            "size = 0" if file_groups else "true"
        ).withColumn("file_kind", F.lit(kind))

    placeholder_pieces = as_pieces(
        skipped_files.selectExpr("file_no", "file_kind", "string(NULL) AS file_text")
    )
    pieces = reduce(
        DataFrame.unionByName,
        (files.pieces() for files in file_groups),
        placeholder_pieces,
    )
    inspected = checkpoint_rows(inspect_pieces(pieces))
    statuses = out.write_table("file_audit", aggregate_file_statuses(inspected))
    large_file_chunks = [
        files.chunks for files in file_groups if files.chunks is not None
    ]
    out.write_table(
        "quarantined_files", get_corrupt_files(statuses, inspected, large_file_chunks)
    )
    return statuses
