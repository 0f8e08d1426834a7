"""Deduplication operators that select one row per key."""

from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _select_record_per_key(
    agg_func: Callable,
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    *totals: Column,
) -> DataFrame:
    payload = F.struct(*(name for name in rows.columns if name not in key))
    selected = rows.groupBy(*key).agg(
        agg_func(payload, F.struct(*order)).alias("_picked"), *totals
    )
    columns = (name if name in key else f"_picked.{name}" for name in rows.columns)
    return selected.select(*columns, *selected.columns[len(key) + 1 :])


def latest(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], *totals: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` per key, plus any aggregates in ``totals``.

    Uses an aggregation instead of a window, so each task shuffles only one candidate per key,
    regardless of how many rows the key has.
    """
    return _select_record_per_key(F.max_by, rows, key, order, *totals)


def get_earliest_records(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], *totals: Column
) -> DataFrame:
    """Like ``latest``, but return the row with the smallest ``order`` per key."""
    return _select_record_per_key(F.min_by, rows, key, order, *totals)


def null_if_superseded(text: Column, key: str, order: Sequence[str]) -> Column:
    """Return ``text``, or null if the same Arrow batch contains a later row with the same key.

    This skips expensive processing of rows that ``latest`` would discard, without a shuffle. It
    helps most on hot keys, whose rows are more likely to share a batch. When rows tie on ``order``,
    only one keeps its text, so the caller must break the tie in favour of that row.
    """

    def is_latest(keys: pa.Array, order_values: pa.Array) -> pa.Array:
        # Stay in Arrow: converting to or from NumPy would load pandas on every worker.
        latest_first = pc.sort_indices(
            order_values, [(name, "descending") for name in order]
        )
        best_rank = pc.index_in(keys, keys.take(latest_first))
        return pc.equal(pc.sort_indices(latest_first), best_rank)

    is_latest_udf = F.arrow_udf(is_latest, "boolean").asNondeterministic()
    return F.when(is_latest_udf(key, F.struct(*order)), text)


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str], state_ttl: timedelta | None = None
) -> DataFrame:
    """Deduplicate a stream by key for as long as the key is retained in state.

    By default, state never expires. With ``state_ttl``, a key is retained for at least that long
    after the row arrives and at most about twice that, and the arrival time is added as
    ``arrived_at``. The watermark is based on arrival time, so no row can be late.

    Streaming ``dropDuplicates`` has no map-side aggregation and would send every duplicate of a row
    to the same task, so each Arrow batch is deduplicated first.
    """
    key = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key)).append_column(
                "_row", [range(len(batch))]
            )
            first_rows = indexed.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    batch_deduped = stream.mapInArrow(deduplicate_batches, stream.schema)
    if state_ttl is None:
        return batch_deduped.dropDuplicates(key)
    return (
        batch_deduped.withColumn("arrived_at", F.current_timestamp())
        .withWatermark("arrived_at", f"{state_ttl.total_seconds():f} seconds")
        .dropDuplicatesWithinWatermark(key)
    )
