"""Serving tables stored as versioned Parquet snapshots.

Overwriting a Parquet folder deletes the old data before the new data is committed. Each load therefore writes
a new snapshot alongside the existing ones, and readers use the latest complete snapshot.
"""

from pyspark.sql import DataFrame

from coopscope.schemas import TABLE_SCHEMAS
from coopscope.sources.folder import Folder

# Requests filter on one province. Sorting co-locates its rows, so Parquet statistics let readers skip the other files.
_SORT_COLUMNS = {"served_regencies": ("province_id", "id")}


def _list_versions(folder: Folder, name: str) -> list[int]:
    return sorted(
        int(entry) for entry in folder.entries(f"{name}.versions") if entry.isdecimal()
    )


def _get_snapshot_folder(folder: Folder, name: str, version: int) -> Folder:
    return folder.child(f"{name}.versions/{version:06d}")


def _resolve_current_folder(folder: Folder, name: str) -> Folder:
    """Return the latest complete snapshot, falling back to `folder`, which may hold an unversioned Parquet table."""
    snapshots = (
        _get_snapshot_folder(folder, name, version)
        for version in reversed(_list_versions(folder, name))
    )
    return next(
        (snapshot for snapshot in snapshots if snapshot.is_complete(f"{name}.parquet")),
        folder,
    )


def read_serving_table(folder: Folder, name: str, *, spread: bool = False) -> DataFrame:
    """Read the current version of a serving table."""
    return _resolve_current_folder(folder, name).table(name, spread=spread)


def read_serving_table_or_empty(name: str, *folders: Folder) -> DataFrame:
    """Read a serving table from the first folder that contains it, or return an empty DataFrame."""
    candidates = [_resolve_current_folder(folder, name) for folder in folders]
    return next(
        (candidate for candidate in candidates if candidate.has_table(name)),
        candidates[0],
    ).table_or_empty(name)


def sort_for_storage(name: str, df: DataFrame) -> DataFrame:
    """Sort by the table's sort columns, if any. Sorting by id is not enough: a large province spans several id ranges."""
    return df.orderBy(*_SORT_COLUMNS[name]) if name in _SORT_COLUMNS else df


def write_serving_table(folder: Folder, name: str, df: DataFrame) -> DataFrame:
    """Write `df` as the next snapshot of a serving table and read it back."""
    snapshot = _get_snapshot_folder(
        folder, name, max(_list_versions(folder, name), default=0) + 1
    )
    df.select(*TABLE_SCHEMAS[name]).write.mode("errorifexists").parquet(
        snapshot.path(f"{name}.parquet")
    )
    return snapshot.table(name)
