"""Incremental exact deduplication of a document folder using stateful streaming.

RocksDB holds one non-expiring entry per digest: the id and locator (file and row) of the first document with that
digest, those of the document to keep, and the document count. No text is stored in the state. A document whose
digest has already been seen is compared byte for byte with the text at the first locator before it counts as a
duplicate. Rows are processed with built-in Spark functions only.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coopscope.frames import create_local_df
from coopscope.functions.sql import named_columns
from coopscope.llm.tables import (
    NARROW_ROW_BYTES,
    ScratchTables,
    broadcast_if_small,
    lookup,
    materialize,
)
from coopscope.session import setting
from coopscope.sources.folder import (
    Folder,
    MissingInputError,
    StaleInputError,
    resolve_hadoop_path,
)

LOCATOR_COLUMNS = ["file", "row"]

# A streaming query captures the session configuration when it starts.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# `other_text` is set only on a hash collision, when the text differs from the first one with its digest.
_CHECKED_SCHEMA = "doc_id long, digest string, file string, row long, first_id long, other_text string"


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes as a lowercase hex string."""
    return F.sha2(text, 256)


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicate identical texts in the Parquet file or folder `source`, which has the columns doc_id and text.

    The source is append-only: files may be added at any time, but must not be changed or removed, since the locators
    reference them. With the same `state_dir`, `update` resumes from the last checkpoint, including after a crash.

    Texts of any length are compared byte for byte, with null treated as empty. Among duplicates, the row with the
    largest id is kept. Null ids sort lowest, and exactly one of any identical rows is kept. Empty input produces
    no rows. Other columns do not affect deduplication, and `unique_documents` preserves them regardless of name.
    """

    spark: SparkSession
    source: str
    # Defaults to a new folder under `spark.checkpoint.dir`.
    state_dir: str | None = None
    # Results do not depend on hash strength: collisions are resolved by comparing bytes.
    digest: Callable[[Column], Column] = sha256

    @cached_property
    def _state(self) -> Folder:
        return Folder.for_output(self.spark, self.state_dir)

    def update(self, files_per_batch: int | None = None) -> None:
        """Ingest the files added since the last update, in a single micro-batch by default."""
        reader = self.spark.readStream.schema(
            self._documents().select("doc_id", "text").schema
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        located = self._located(
            reader.parquet(_as_stream_path(self.spark, self.source))
        )
        # Both the aggregation and the collision check read these rows. The shuffle ensures each text is hashed once.
        new_rows = located.select(
            "digest", F.struct("doc_id", *LOCATOR_COLUMNS).alias("arrival")
        ).repartition("arrival")
        # current_timestamp() is the micro-batch timestamp, so a digest's first document never changes.
        by_digest = new_rows.select(
            "digest", "arrival.*", F.current_timestamp().alias("batch_time")
        ).groupBy("digest")
        entries = by_digest.agg(
            F.min(F.struct("batch_time", *LOCATOR_COLUMNS, "doc_id")).alias("first"),
            *_group_aggregates(),
        )
        writer = new_rows.unionByName(
            entries, allowMissingColumns=True
        ).writeStream.outputMode("update")
        with ExitStack() as stack:
            for name, value in _ROCKSDB_STATE_CONF.items():
                stack.enter_context(setting(self.spark, name, value))
            query = (
                writer.foreachBatch(self._check_batch)
                .trigger(availableNow=True)
                .start(checkpointLocation=self._state.path("checkpoint"))
            )
        query.awaitTermination()

    def verdicts(self) -> DataFrame:
        """Return (doc_id, keep_id, group_size, kept, digest, file, row) for every row ingested so far."""
        if not self._state.exists("checked"):
            raise MissingInputError(f"no file of {self.source} has been taken in yet")
        grouped = self._with_groups(
            self.spark.read.schema(_CHECKED_SCHEMA).parquet(self._state.path("checked"))
        )
        return grouped.select(
            "doc_id",
            *named_columns(
                keep_id="if(uses IS NULL, doc_id, keeper.doc_id)",
                group_size="coalesce(uses, 1L)",
            ),
            *named_columns(
                kept="uses IS NULL OR (keeper.file = file AND keeper.row = row)"
            ),
            "digest",
            *LOCATOR_COLUMNS,
        )

    def unique_documents(self) -> DataFrame:
        """Return the deduplicated rows ingested so far, with all source columns."""
        kept_locators = materialize(
            self.verdicts().where("kept").select(*LOCATOR_COLUMNS)
        )
        docs = self._documents()
        located = docs.select(F.struct("*").alias("document"), *_locator_columns(docs))
        return located.join(
            broadcast_if_small(kept_locators, F.length("file")),
            LOCATOR_COLUMNS,
            "left_semi",
        ).select("document.*")

    def _documents(self) -> DataFrame:
        return self.spark.read.parquet(self.source)

    def _located(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            *named_columns(doc_id="bigint(doc_id)", text="coalesce(text, '')"),
            *_locator_columns(docs),
        )
        return texts.withColumn("digest", self.digest(F.col("text")).cast("string"))

    def _check_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Check a micro-batch's digest matches for hash collisions and write a result for every row."""
        with ScratchTables(self.spark) as scratch:
            rows = scratch.store(batch_df)
            duplicate_digests = scratch.store(
                rows.where("uses > 1").select("digest", "first", "uses")
            )
            new_rows = rows.where("uses IS NULL").select("digest", "arrival.*")
            joined = lookup(
                new_rows,
                duplicate_digests,
                "digest",
                _estimate_entry_bytes(duplicate_digests, "digest", "first.file"),
                "left",
            )
            collisions = self._other_texts(
                joined.where("uses > 1"), duplicate_digests, scratch
            )
            checked = joined.join(
                broadcast_if_small(collisions, F.expr("octet_length(file || text)")),
                LOCATOR_COLUMNS,
                "left",
            )
            first_id = "if(uses IS NULL, doc_id, first.doc_id)"
            result = checked.select(
                "doc_id",
                "digest",
                *LOCATOR_COLUMNS,
                *named_columns(first_id=first_id, other_text="text"),
            )
            # The write is idempotent: a batch replayed after a crash overwrites its output with the same rows.
            result.write.mode("overwrite").parquet(
                self._state.path(f"checked/batch={batch_id}")
            )

    def _other_texts(
        self, matches: DataFrame, duplicate_digests: DataFrame, scratch: ScratchTables
    ) -> DataFrame:
        """Return (file, row, text) for hash collisions: matches that differ from their digest's first text.

        Identical texts are combined map-side, so each task shuffles only one copy of a heavily duplicated text.
        """
        first_rows = duplicate_digests.select(
            "digest",
            *(f"first.{name}" for name in LOCATOR_COLUMNS),
            F.lit(True).alias("is_first"),
        )
        later_rows = matches.where("first.file <> file OR first.row <> row").select(
            "digest", *LOCATOR_COLUMNS, F.lit(False)
        )
        texts = self._fetch(scratch.store(first_rows.union(later_rows)))
        distinct = texts.groupBy("digest", "text").agg(
            F.bool_or("is_first").alias("is_first")
        )
        compared = scratch.store(
            distinct.select("digest", *named_columns(text="if(is_first, NULL, text)"))
        )
        first_text_count, collision_count = compared.selectExpr(
            "count_if(text IS NULL)", "count(text)"
        ).first()
        if first_text_count < duplicate_digests.count():
            raise StaleInputError(
                f"files of {self.source} were changed or removed after they were taken in"
            )
        if not collision_count:
            return create_local_df(self.spark, [], "file string, row long, text string")
        collisions = texts.join(
            compared.where("text IS NOT NULL"), ["digest", "text"], "left_semi"
        )
        return scratch.store(collisions.select(*LOCATOR_COLUMNS, "text"))

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Join materialized digests and locators to the texts that still match, reading only the referenced files."""
        # Safe to collect: these are a subset of the paths that Spark lists for any scan of the source.
        files = [file for (file,) in locators.select("file").distinct().collect()]
        located = (
            self._located(self._documents())
            .where(F.col("file").isin(files))
            .select(*LOCATOR_COLUMNS, "text")
        )
        texts = located.join(
            broadcast_if_small(locators, F.length(F.concat("file", "digest"))),
            LOCATOR_COLUMNS,
        )
        # Spark would turn a plain equality into a join key and hash every text in these files.
        return texts.where(
            F.array_contains(
                F.array(self.digest(F.col("text")).cast("string")), F.col("digest")
            )
        )

    def _with_groups(self, checked: DataFrame) -> DataFrame:
        """Add each group's retained row (`keeper`) and size (`uses`). Both are null for a text without duplicates."""
        state = self.spark.read.format("statestore").load(
            self._state.path("checkpoint")
        )
        entries = state.select("key.*", "value.*").toDF(
            "digest", "first", "keeper", "uses"
        )
        duplicate_digests = materialize(entries.where("uses > 1").drop("first"))
        colliding_digests = materialize(
            checked.where("other_text IS NOT NULL").select("digest").distinct()
        )
        if colliding_digests.isEmpty():
            return lookup(
                checked,
                duplicate_digests,
                "digest",
                _estimate_entry_bytes(duplicate_digests, "digest", "keeper.file"),
                "left",
            )

        # The state counts different texts together for colliding digests, so add the text to the grouping key.
        group_key = F.struct("digest", "other_text").alias("group")
        regrouped = checked.join(
            broadcast_if_small(colliding_digests, F.length("digest")), "digest"
        ).groupBy(group_key)
        collision_free = duplicate_digests.join(
            colliding_digests, "digest", "left_anti"
        ).withColumn("other_text", F.expr("string(NULL)"))
        groups = materialize(
            collision_free.select(group_key, "keeper", "uses").union(
                regrouped.agg(*_group_aggregates())
            )
        )
        row_bytes = _estimate_entry_bytes(
            groups, "group.digest", "group.other_text", "keeper.file"
        )
        return lookup(
            checked.select("*", group_key), groups, "group", row_bytes, "left"
        )


def _group_aggregates() -> list[Column]:
    return [
        F.max(F.struct("doc_id", *LOCATOR_COLUMNS)).alias("keeper"),
        F.count("*").alias("uses"),
    ]


def _locator_columns(source_df: DataFrame) -> list[Column]:
    metadata = source_df.metadataColumn("_metadata")
    return [metadata["file_path"].alias("file"), metadata["row_index"].alias("row")]


def _estimate_entry_bytes(entries: DataFrame, *string_columns: str) -> int:
    """Return an upper bound on the size in bytes of a hash table entry with the given string columns."""
    max_string_bytes = entries.agg(
        F.max(F.octet_length(F.concat_ws("", *string_columns)))
    ).first()[0]
    return 2 * NARROW_ROW_BYTES + (max_string_bytes or 0)


def _as_stream_path(spark: SparkSession, source: str) -> str:
    """Convert a single-file path to a glob, since streaming sources reject file paths but accept patterns."""
    file_system, path = resolve_hadoop_path(spark, source)
    folder, slash, name = source.rpartition("/")
    return f"{folder}{slash}{{{name}}}" if file_system.isFile(path) else source
