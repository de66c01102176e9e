"""Spark session setup and helpers for checkpointing, caching, concurrent actions and config overrides."""

import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep the last value for duplicate JSON keys. Without this, such documents fall back to Python parsing.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming deduplication keeps state for every distinct row, so the state store must be off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For each overridden config key: the original value, followed by the active overrides.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_lock = threading.Lock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("coopscope").config(
        map={**SESSION_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which outlives any executor.

    A local session without the setting gets a temporary folder. A cluster must name one, because a
    folder on one machine would be invisible to the others.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or f"{PurePosixPath(urlsplit(configured_dir).path)}/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="coopscope-"))
    return sc.getCheckpointDir()


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage to avoid recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Partitions lost to executor failure are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the actions within a `with` block.

    Blocks in different threads may overlap and exit in any order. The last to exit restores the original value.
    """
    with _conf_lock:
        values = _conf_overrides.setdefault((spark, name), [spark.conf.get(name, None)])
        values.append(value)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_lock:
            del values[values.index(value, 1)]
            if len(values) == 1:
                del _conf_overrides[spark, name]
            if values[-1] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, values[-1])
