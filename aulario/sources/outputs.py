"""Output tables stored as plain Parquet or CSV folders. Files are never deleted or overwritten.

Writes to every table type can be retried after a crash at any point. Each table supports only one
writer at a time.
"""

import logging
import math
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aulario.operators.dedupe import latest
from aulario.operators.joins import apply_bloom_filter, disable_broadcast
from aulario.session import overridden, get_shuffle_partitions
from aulario.sources.folders import (
    children,
    count_during_write,
    exists,
    qualify_path,
    touch,
    append_and_count,
    write_empty_file,
)

log = logging.getLogger(__name__)

# Bucketing and sort column of bucketed tables: the key's SHA-256, truncated to 128 bits.
DIGEST_COLUMN = "key_digest"
# Up to this many keys are pushed down to the scan, enabling bucket pruning and page skipping.
SMALL_KEY_COUNT = 1000
BUCKETS_SETTING = "spark.aulario.buckets"
_BUCKETS_PER_CORE = 4

# RFC 4180 in UTF-8. An explicit line separator preserves CR and CRLF inside quoted values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Versioning relies on the _SUCCESS marker, which some clusters disable.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _null_safe_join_condition(key: Sequence[str]) -> Column:
    return reduce(and_, (F.expr(f"new.`{name}` <=> stored.`{name}`") for name in key))


@dataclass(frozen=True)
class Table:
    """An append-only table backed by a folder. Columns are resolved by name, never by position.

    ``headings`` maps column names to arbitrary CSV header text. ``partition_by`` lists the
    partition columns, which let readers prune subfolders.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    headings: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()

    @classmethod
    def like(cls, df: DataFrame, path: str, **layout) -> Self:
        """Return a table at ``path`` with the same schema as ``df``."""
        return cls(df.sparkSession, path, df.schema, **layout)

    @property
    def _options(self) -> dict:
        return (
            _CSV_OPTIONS | {"maxColumns": len(self.schema) + 1}
            if self.file_format == "csv"
            else {}
        )

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.load(
            self.path, self.file_format, self.schema, **self._options
        )

    def _write(self, df: DataFrame) -> int:
        columns = self.schema.names
        if df.columns != columns:
            df = df.to(self.schema.toNullable())
        renamed_df = df.toDF(*(self.headings.get(name, name) for name in columns))
        options = (
            self._options
            | _SUCCESS_MARKER_OPTIONS
            | {"partitionBy": list(self.partition_by) or None}
        )
        return append_and_count(renamed_df, self.path, self.file_format, **options)

    def append(self, df: DataFrame) -> int:
        """Append ``df``, creating the table if needed, and return the number of rows written."""
        if unknown_columns := set(df.columns) - {*self.schema.names, DIGEST_COLUMN}:
            raise ValueError(f"{self.path} has no columns {sorted(unknown_columns)}")
        return self._write(df)

    def lacking(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table, using a null-safe anti join.

        The key must determine a row's partition, because only the partitions present in ``df`` are
        read. A Bloom filter drops nearly all non-matching stored keys before the shuffle.
        """
        if not self.exists():
            return df
        stored_df = self.read()
        for name in self.partition_by:
            partition_values = [row[0] for row in df.select(name).distinct().collect()]
            stored_df = stored_df.filter(F.col(name).isin(partition_values))
        key_hash = F.xxhash64(*key).alias("_hash")
        candidates_df = apply_bloom_filter(
            stored_df.select(*key, key_hash), df.select(key_hash), "_hash"
        )
        return df.alias("new").join(
            candidates_df.alias("stored"), _null_safe_join_condition(key), "left_anti"
        )

    def append_new(self, df: DataFrame, key: Sequence[str]) -> int:
        """Append rows with new keys and return their count. Expects one row per key."""
        return self.append(self.lacking(df, key))

    def mark(self, marker: str) -> None:
        """Create the marker file ``_<marker>`` in the table folder. Readers ignore it."""
        touch(self.spark, f"{self.path}/_{marker}")

    def is_marked(self, marker: str) -> bool:
        """Return whether the given marker file exists."""
        return exists(self.spark, f"{self.path}/_{marker}")


def _default_bucket_count(spark: SparkSession) -> int:
    """Return the configured bucket count, or else the shuffle partition count capped per core."""
    max_buckets = _BUCKETS_PER_CORE * spark.sparkContext.defaultParallelism
    return int(
        spark.conf.get(BUCKETS_SETTING, None)
        or min(get_shuffle_partitions(spark), max_buckets)
    )


def _bucket_aligned_settings(spark: SparkSession, n_buckets: int) -> dict[str, str]:
    """Return settings for writing a shuffle on ``DIGEST_COLUMN`` without another shuffle or sort.

    Shuffling and bucketing use the same hash, so when the partition count is a multiple of
    ``n_buckets``, each partition maps to a single bucket. Allowing two concurrent file writers
    stops Spark from sorting by bucket first.
    """
    partitions_per_bucket = math.ceil(get_shuffle_partitions(spark) / n_buckets)
    return {
        "spark.sql.shuffle.partitions": str(partitions_per_bucket * n_buckets),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.maxConcurrentOutputFileWriters": "2",
    }


@dataclass(frozen=True)
class BucketedTable(Table):
    """A Parquet table bucketed and sorted by ``DIGEST_COLUMN``, a hash of its ``key``.

    Incoming batches are repartitioned to match the buckets, so stored rows are never shuffled.
    Joins use a single digest of the whole key because Spark cannot use bucketing for null-safe
    joins. An existing unbucketed table stays unbucketed.

    Set ``grouped`` when the rows to append come from an aggregation on ``DIGEST_COLUMN``. The
    bucketed write then reuses that aggregation's shuffle and sort.
    """

    key: Sequence[str] = ()
    grouped: bool = False

    def n_buckets(self) -> int | None:
        """Return the bucket count, or None if the table is missing or unbucketed."""
        return max(
            map(int, children(self.spark, f"{self.path}/_buckets")), default=None
        )

    @property
    def _stored_schema(self) -> StructType:
        return self.schema.toNullable().add(DIGEST_COLUMN, "binary")

    @contextmanager
    def _in_catalog(self, spark: SparkSession, n_buckets: int) -> Iterator[str]:
        """Temporarily register the folder as a table, since bucketing requires the catalog."""
        table_name = f"aulario_{uuid.uuid4().hex}"
        sort_clause = "" if self.grouped else f"SORTED BY ({DIGEST_COLUMN})"
        spark.sql(
            f"CREATE TABLE {table_name} ({self._stored_schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({DIGEST_COLUMN}) {sort_clause} INTO {n_buckets} BUCKETS LOCATION :path",
            {"path": qualify_path(spark, self.path)},
        )
        try:
            yield table_name
        finally:
            spark.sql(
                f"DROP TABLE {table_name}"
            )  # Dropping an external table keeps its files

    def digested(self, df: DataFrame) -> DataFrame:
        """Add ``DIGEST_COLUMN`` to ``df`` unless it is already present."""
        json_options = {
            "timeZone": "UTC",
            "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        }
        digest = F.unhex(
            F.substring(
                F.sha2(F.to_json(F.struct(*self.key), json_options), 256), 1, 32
            )
        )
        return (
            df if DIGEST_COLUMN in df.columns else df.withColumn(DIGEST_COLUMN, digest)
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        n_buckets = self.n_buckets() or _default_bucket_count(self.spark)
        return self.digested(df).repartition(n_buckets, DIGEST_COLUMN)

    def _write(self, df: DataFrame) -> int:
        if not (n_buckets := self.n_buckets()):
            if any(
                file_name[0] not in "_."
                for file_name in children(self.spark, self.path)
            ):
                return super()._write(df)
            n_buckets = _default_bucket_count(self.spark)
            self.mark(f"buckets/{n_buckets}")
            # Spark writes no file for an empty bucket, but other readers need one for the schema.
            write_empty_file(
                self.spark, self._stored_schema, f"{self.path}/schema_00000.parquet"
            )
        spark = df.sparkSession
        df = self.digested(df).to(self._stored_schema)
        partitioned_df = (
            df.sortWithinPartitions(DIGEST_COLUMN) if self.grouped else self._dealt(df)
        )
        settings = _bucket_aligned_settings(spark, n_buckets) if self.grouped else {}
        with overridden(spark, settings), self._in_catalog(
            spark, n_buckets
        ) as table_name:
            n_rows = count_during_write(
                partitioned_df, lambda writer: writer.insertInto(table_name)
            )
        self.mark("SUCCESS")
        return n_rows

    def scan(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table with its bucketing and ``DIGEST_COLUMN``.

        ``keys_df`` is only a pruning hint: rows with other keys may also be returned.
        """
        if not (n_buckets := self.n_buckets()):
            return self.digested(self.read())
        with self._in_catalog(self.spark, n_buckets) as table_name:
            stored_df = self.spark.table(table_name)
        digests = (
            None
            if keys_df is None
            else self.digested(keys_df).select(DIGEST_COLUMN).take(SMALL_KEY_COUNT + 1)
        )
        if digests is None or len(digests) > SMALL_KEY_COUNT:
            return stored_df
        in_list = ", ".join({f"X'{row[0].hex()}'" for row in digests})
        return stored_df.filter(
            f"{DIGEST_COLUMN} IN ({in_list})" if digests else "false"
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows for ``keys_df``, preserving bucketing and ``DIGEST_COLUMN``."""
        digests_df = self._dealt(
            self.digested(keys_df).select(DIGEST_COLUMN).distinct()
        )
        return self.scan(keys_df).join(
            disable_broadcast(digests_df), DIGEST_COLUMN, "left_semi"
        )

    def unmatched(
        self, df: DataFrame, keys_df: DataFrame, condition: Column
    ) -> DataFrame:
        """Return the rows of ``df`` with no stored row that matches on key and ``condition``.

        ``condition`` refers to the two sides as ``new`` and ``stored``. ``keys_df`` is any cheaply
        read DataFrame with the same keys as ``df``. The result includes ``DIGEST_COLUMN``.
        """
        if not self.exists():
            return self.digested(df)
        stored_df = disable_broadcast(self.scan(keys_df)).alias("stored")
        is_match = (
            F.col(f"new.{DIGEST_COLUMN}") == F.col(f"stored.{DIGEST_COLUMN}")
        ) & condition
        # An anti join would be pushed below the repartition and could then shuffle the stored side.
        joined_df = self._dealt(df).alias("new").join(stored_df, is_match, "left")
        return joined_df.filter(F.isnull(f"stored.{DIGEST_COLUMN}")).select("new.*")

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table. Key matching is null-safe."""
        return self.unmatched(df, df, F.lit(True)).drop(DIGEST_COLUMN)

    def append_new(self, df: DataFrame) -> int:
        """Append rows with new keys and return their count. Expects one row per key."""
        return self.append(self.unmatched(df, df, F.lit(True)))


@dataclass(frozen=True)
class VersionedTable:
    """A table that is fully replaced by writing a new version folder: ``v1``, ``v2``, ...

    A version is committed once it has a ``_SUCCESS`` marker, so readers never see a partial write.
    Old versions are not cleaned up automatically.
    """

    table: Table

    def _numbers(self) -> list[int]:
        names = children(self.table.spark, self.table.path)
        return sorted(int(name[1:]) for name in names if re.fullmatch("v[0-9]+", name))

    def _version(self, version_number: int) -> Table:
        return replace(self.table, path=f"{self.table.path}/v{version_number}")

    def upcoming(self) -> Table:
        """Return the next version to write, which does not exist yet."""
        return self._version(max(self._numbers(), default=0) + 1)

    def current(self) -> Table:
        """Return the latest committed version, or the next version if none is committed."""
        for version in map(self._version, reversed(self._numbers())):
            if exists(version.spark, f"{version.path}/_SUCCESS"):
                return version
        return self.upcoming()


def publish(df: DataFrame, path: str, **layout) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and read it back."""
    version = VersionedTable(Table.like(df, path, **layout)).upcoming()
    n_rows = version.append(df)
    log.info("%d rows written to %s", n_rows, version.path)
    return version.read()


def quarantine(rejected_df: DataFrame, path: str) -> None:
    """Append rejected rows to the table at ``path``, skipping any that are already stored."""
    n_rows = Table.like(rejected_df, path).append_new(rejected_df, rejected_df.columns)
    log.info("%d rows quarantined in %s", n_rows, path)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per ``key``: the latest by ``order``.

    Updates append the changed rows and ``read`` deduplicates them, so write cost scales with the
    batch rather than the table, and out-of-order, repeated or partial batches are safe. Storage is
    bucketed, so neither reads nor updates shuffle the table. ``compact`` writes a new version
    without the superseded rows, using the current default bucket count.
    """

    table: Table
    key: Sequence[str]
    order: Sequence[str]

    @property
    def _versions(self) -> VersionedTable:
        base_table = self.table
        return VersionedTable(
            BucketedTable(
                base_table.spark, base_table.path, base_table.schema, key=self.key
            )
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest(df, [DIGEST_COLUMN], self.order)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in ``keys_df``."""
        version = self._versions.current()
        return self._winners(
            version.scan() if keys_df is None else version.matching(keys_df)
        ).drop(DIGEST_COLUMN)

    def put(self, df: DataFrame, latest_only: bool = False) -> int:
        """Insert or update rows without reading stored data, and return the number written.

        ``latest_only`` deduplicates ``df`` to the latest row per key, with no extra shuffle.
        """
        version = replace(self._versions.current(), grouped=latest_only)
        return version.append(
            self._winners(version.digested(df)) if latest_only else df
        )

    def upsert(self, batch_df: DataFrame) -> int:
        """Write only rows that are new or newer than the stored ones, and return their count."""
        version = self._versions.current()
        new_order, stored_order = (
            F.struct(*(f"{side}.{name}" for name in self.order))
            for side in ("new", "stored")
        )
        latest_df = self._winners(version.digested(batch_df))
        return version.append(
            version.unmatched(latest_df, batch_df, stored_order >= new_order)
        )

    def compact(self) -> DataFrame:
        """Write a new version with only the latest row per key and read it back."""
        latest_df = self._winners(self._versions.current().scan())
        version = self._versions.upcoming()
        log.info("%d rows written to %s", version.append(latest_df), version.path)
        return version.read()
