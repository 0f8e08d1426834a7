"""Helpers to stream files from an inbox, upsert them into a table, and replay archived tables."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.session import overridden
from aulario.sources.folders import (
    MaterializeFn,
    exists,
    is_folder,
    create_scratch_folder,
    workspace,
)
from aulario.sources.outputs import KeyedTable
from aulario.sources.tables import SCHEMAS, read_table

COMPACT_EVERY = 50
BYTES_PER_CORE_AND_BATCH = 512 * 2**20
PILOT_FILES = 64

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Expired state can be evicted by the next non-empty batch, so no-data batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class Inbox:
    """The source folder and optional glob filter for each input table."""

    folders: Mapping[str, str]
    patterns: Mapping[str, str] = field(default_factory=dict)


StreamJob = Callable[[SparkSession, str | Inbox, str], DataFrame]


def read_inbox(spark: SparkSession, inbox: str | Inbox, table: str) -> DataFrame:
    """Stream Parquet files from ``<inbox>/<table>``, splitting any backlog into bounded batches."""
    inbox = inbox if isinstance(inbox, Inbox) else Inbox({table: f"{inbox}/{table}"})
    max_batch_bytes = BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    # The default maxFileAge would skip files moved in with a modification time over a week old.
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )
    pattern = inbox.patterns.get(table)
    return reader.schema(SCHEMAS[table]).parquet(
        inbox.folders[table], pathGlobFilter=pattern
    )


@dataclass(frozen=True)
class MicroBatch:
    """The context for one micro-batch. A retried batch has the same ``number`` and rows.

    Data materialized with ``keep`` is deleted when the batch ends.
    """

    number: int
    keep: MaterializeFn

    @property
    def compacts(self) -> bool:
        """Whether this batch should run table compaction."""
        return self.number % COMPACT_EVERY == COMPACT_EVERY - 1

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add this batch's number to ``df`` as the ``batch_id`` column."""
        return df.withColumn("batch_id", F.lit(self.number).cast("bigint"))


def run_available_now(
    stream_df: DataFrame, path: str, store: Callable[[DataFrame, MicroBatch], None]
) -> None:
    """Call ``store`` on each micro-batch since the checkpoint at ``<path>_progress``, then stop."""
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(spark, "batch") as materialize_temp:
            store(batch_df, MicroBatch(batch_id, materialize_temp))

    missing_settings = {
        key: value
        for key, value in _STATE_STORE_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    with overridden(spark, missing_settings):
        query = writer.start(checkpointLocation=f"{path}_progress")
    query.awaitTermination()


def upsert_stream(changes_df: DataFrame, table: KeyedTable) -> None:
    """Upsert each micro-batch's latest row per key into ``table``. Retries are idempotent."""

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table.put(batch_df, latest_only=True)
        if batch.compacts:
            table.compact()

    run_available_now(changes_df, table.table.path, upsert_batch)


def _prepare_source_folder(
    spark: SparkSession, data_dir: str, table: str, output_dir: str
) -> str:
    """Return a folder to stream ``table`` from.

    A file source needs a folder, so a single-file table is first repartitioned into an inbox.
    """
    if is_folder(spark, archive_path := f"{data_dir}/{table}.parquet"):
        return archive_path
    if exists(spark, folder := f"{output_dir}/inbox/{table}"):
        raise FileExistsError(
            f"{folder} is in use; stream from it, or name a new output folder"
        )
    n_files = 2 * spark.sparkContext.defaultParallelism
    read_table(spark, data_dir, table).repartition(n_files).write.parquet(folder)
    return folder


def _build_pilot_glob(spark: SparkSession, folder: str, table: str) -> str:
    """Build a glob that matches the first half of a folder's files, up to ``PILOT_FILES``."""
    files = sorted(spark.read.schema(SCHEMAS[table]).parquet(folder).inputFiles())
    file_names = (
        unquote(path.rpartition("/")[2])
        for path in files[: len(files) // 2][:PILOT_FILES]
    )
    return "{" + ",".join(re.sub(r"[^\w.-]", "?", name) for name in file_names) + "}"


def replay(
    spark: SparkSession,
    job: StreamJob,
    data_dir: str,
    output_dir: str | None,
    *tables: str,
) -> DataFrame:
    """Backfill a streaming job from archived tables, reading table folders in place.

    A pilot run processes a few files and stops. The job then restarts from its checkpoint and
    processes the rest, just as later runs do for newly arrived files.
    """
    output_dir = output_dir or create_scratch_folder(spark, "replay")
    folders = {
        table: _prepare_source_folder(spark, data_dir, table, output_dir)
        for table in tables
    }
    pilot_globs = {
        table: _build_pilot_glob(spark, folder, table)
        for table, folder in folders.items()
    }
    job(spark, Inbox(folders, pilot_globs), output_dir)
    return job(spark, Inbox(folders), output_dir)
