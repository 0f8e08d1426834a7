"""Exact streaming aggregates, stored in tables rather than in the state store.

Without a watermark, a streaming aggregation retains every group indefinitely, and a distinct count
retains every key. Instead, each batch appends its partial aggregates to one table and records the
keys it counted in a ledger table. Both are bucketed, so stored data is never reshuffled. Every row
carries its batch id, so a batch can be retried after a crash at any point.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aulario.sources.outputs import DIGEST_COLUMN, BucketedTable, VersionedTable
from aulario.streaming.once import for_first_arrivals
from aulario.streaming.runner import MicroBatch


@dataclass(frozen=True)
class AggregateTable:
    """A table of running aggregates, with its DDL schema given by ``columns``.

    ``merges`` maps each aggregated column to ``F.sum``, ``F.min`` or ``F.max``. The other columns
    form the grouping key. Summed columns must be integers, so a retried batch writes identical rows.
    """

    spark: SparkSession
    path: str
    columns: str
    merges: Mapping[str, Callable[[str], Column]]

    @property
    def _versions(self) -> VersionedTable:
        schema = StructType.fromDDL(self.columns)
        key = [name for name in schema.names if name not in self.merges]
        stored_schema = schema.add("batch_id", "long")
        return VersionedTable(
            BucketedTable(self.spark, self.path, stored_schema, key=key)
        )

    def _merged(self, partials_df: DataFrame, *bucket_cols: str) -> DataFrame:
        agg_fns = {**self.merges, "batch_id": F.max}
        grouped = partials_df.groupBy(*bucket_cols, *self._versions.table.key)
        return grouped.agg(
            *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
        )

    def add(self, deltas_df: DataFrame, batch: MicroBatch) -> None:
        """Append a batch's partial aggregates, periodically compacting earlier batches first."""
        versions = self._versions
        if batch.compacts:
            previous_df = (
                versions.current().scan().filter(F.col("batch_id") < batch.number)
            )
            versions.upcoming().append(
                self._merged(previous_df.distinct(), DIGEST_COLUMN)
            )
        versions.current().append(self._merged(batch.stamped(deltas_df)))

    def read(self) -> DataFrame:
        """Merge the partial aggregates and return the current totals."""
        partials_df = self._versions.current().scan().distinct()
        return self._merged(partials_df, DIGEST_COLUMN).drop(DIGEST_COLUMN, "batch_id")


def claim_new_keys(
    df: DataFrame,
    key: Sequence[str],
    path: str,
    batch: MicroBatch,
    needs_lookup: Column | bool = True,
    spans: Mapping[str, tuple] | None = None,
) -> DataFrame:
    """Return rows not claimed by an earlier batch and record their keys in the ledger at ``path``.

    ``df`` must be unique on ``key``. Only rows matching ``needs_lookup`` are checked against the
    ledger; the rest are treated as new. ``spans`` maps key columns to their (min, max) in ``df``,
    so that stored rows outside those ranges are skipped.
    """
    df = batch.stamped(df)
    needs_lookup = F.lit(needs_lookup)
    ledger_cols = [*key, "batch_id"]
    ledger = BucketedTable.like(df.select(*ledger_cols), path, key=key)
    is_claimed = F.col("stored.batch_id") < batch.number
    for name, bounds in (spans or {}).items():
        is_claimed &= F.col(f"stored.{name}").between(*bounds) | F.isnull(
            f"stored.{name}"
        )
    lookup_df = df.filter(needs_lookup)
    recent_df = ledger.digested(df.filter(~needs_lookup))
    claimed_df = batch.keep(
        recent_df.unionByName(ledger.unmatched(lookup_df, lookup_df, is_claimed))
    )
    ledger.append(claimed_df.select(*ledger_cols, DIGEST_COLUMN))
    return claimed_df


def aggregate_exactly_once(
    stream_df: DataFrame,
    key: Sequence[str],
    event_time_col: str,
    state_ttl: timedelta,
    totals: AggregateTable,
) -> DataFrame:
    """Add newly arrived rows to ``totals`` exactly once per ``key`` and return the totals.

    Keys stay in the streaming state for ``state_ttl``; the ledger catches later duplicates.
    Duplicates of a row must have the same value in ``event_time_col``.
    """

    def process_batch(
        batch_df: DataFrame, needs_lookup: Column, batch: MicroBatch
    ) -> None:
        totals.add(
            claim_new_keys(
                batch_df, key, f"{totals.path}_counted", batch, needs_lookup
            ),
            batch,
        )

    for_first_arrivals(
        stream_df, key, event_time_col, state_ttl, totals.path, process_batch
    )
    return totals.read()
