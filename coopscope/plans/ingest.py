"""Extract and clean regency data in two persisted stages so that a later run can resume."""

from pyspark.sql import DataFrame, SparkSession

from coopscope.operators.ordering import renumber_rows, renumber_rows_by_group
from coopscope.plans.extract import RAW_REGENCIES, store_raw_regencies
from coopscope.plans.transform import load_lookup, store_clean_regencies
from coopscope.session import cached
from coopscope.settings import DEFAULTS, Settings
from coopscope.sources.csv_files import read_raw_regency_csv
from coopscope.sources.folder import Folder
from coopscope.sources.landing import REGENCY_GEO

_ORIGIN = ("source_id", "row_order")


def ingest_regencies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    settings: Settings = DEFAULTS,
    *,
    extract_only: bool = False
) -> DataFrame | None:
    """Extract and clean the regencies, returning each row with its source ID and position in that source.

    A complete raw CSV in `out_dir` is reused without reading the pages; an incomplete one is
    rewritten. With `extract_only`, return None once the CSV is stored.
    """
    data = Folder(spark, data_dir)
    out = Folder(spark, out_dir)
    if not out.is_complete(RAW_REGENCIES):
        store_raw_regencies(
            data.table("fetched_pages", spread=True), out, settings, staged=True
        )
    if extract_only:
        return None
    with cached(read_raw_regency_csv(spark, out.path(RAW_REGENCIES))) as raw_df:
        numbered_df = renumber_rows_by_group(
            renumber_rows(raw_df, "position"), "source_id", "row_order"
        )
        regencies_df = numbered_df.drop("row_no").withColumnRenamed(
            "position", "row_no"
        )
        cleaned_df = store_clean_regencies(
            regencies_df, load_lookup(data, REGENCY_GEO), out, settings, keep=_ORIGIN
        )
    return cleaned_df.select(
        *_ORIGIN,
        *(name for name in cleaned_df.columns if name not in ("row_no", *_ORIGIN))
    )


def ingest_with_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run extraction, then resume ingestion in a second run with the raw CSV as the only shared state."""
    out = Folder.for_output(spark, out_dir)
    ingest_regencies(spark, data_dir, out.root, settings, extract_only=True)
    return ingest_regencies(spark, data_dir, out.root, settings)
