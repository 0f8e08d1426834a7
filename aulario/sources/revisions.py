"""Atomic commits across multiple tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aulario.sources.folders import get_folder_size, children, touch
from aulario.sources.outputs import DIGEST_COLUMN, BucketedTable, VersionedTable


class RevisionLog:
    """A log of numbered revisions, stored as begin and commit marker files in ``folder``.

    Rows from a revision that never commits remain in storage but are invisible to readers.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self._folder = spark, folder
        markers = [name.partition("-") for name in children(spark, folder)]
        started, committed = (
            {int(n) for prefix, _, n in markers if prefix == status}
            for status in ("begun", "done")
        )
        self.number = max(started, default=0)
        self._abandoned = started - committed

    def is_visible(self) -> Column:
        """Return a predicate for rows whose ``revision`` is committed or open in this instance."""
        revision = F.col("revision")
        return (revision <= self.number) & ~revision.isin(sorted(self._abandoned))

    @contextmanager
    def change(self) -> Iterator[None]:
        """Commit all appends in the ``with`` block atomically as the next revision."""
        self.number += 1
        touch(self.spark, f"{self._folder}/begun-{self.number}")
        try:
            yield
            touch(self.spark, f"{self._folder}/done-{self.number}")
        except BaseException:
            self._abandoned.add(self.number)
            raise


@dataclass(frozen=True)
class ChangeLogTable:
    """A bucketed change log, which ``settle`` merges into the current rows on read.

    The input to ``settle`` also includes ``revision`` and ``DIGEST_COLUMN``. Grouping by the latter
    needs no shuffle.
    """

    revisions: RevisionLog
    path: str
    schema: StructType
    key: Sequence[str]
    settle: Callable[[DataFrame], DataFrame]

    @property
    def _versions(self) -> VersionedTable:
        schema = StructType([*self.schema]).add("revision", "integer")
        return VersionedTable(
            BucketedTable(self.revisions.spark, self.path, schema, key=self.key)
        )

    def n_bytes(self) -> int:
        """Return the size of the current version in bytes, or 0 if it does not exist."""
        return get_folder_size(self.revisions.spark, self._versions.current().path)

    def read(
        self, keys_df: DataFrame | None = None, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the current rows, optionally restricted to ``keys_df`` and ``columns``."""
        version = self._versions.current()
        changes_df = version.scan() if keys_df is None else version.matching(keys_df)
        visible_df = changes_df.filter(self.revisions.is_visible())
        columns = columns or self.schema.names
        return self.settle(
            visible_df.select(*columns, "revision", DIGEST_COLUMN)
        ).select(*columns)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` to the open revision and return the number of rows written."""
        changes_df = df.withColumn("revision", F.lit(self.revisions.number))
        return self._versions.current().append(changes_df)

    def compact(self) -> None:
        """Write the current rows to a new version as revision 0. Call only between revisions."""
        self._versions.upcoming().append(self.read().withColumn("revision", F.lit(0)))
