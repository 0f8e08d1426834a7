"""Running sums, forward fill and lag for groups that are too large for one task.

A window partitioned by a key sorts all of the key's rows in one task. These operators instead
range-partition the rows evenly by (key, order) and scan each range independently. When a key spans
several ranges, one row of state is carried over from each range to the next.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulario.operators.joins import disable_broadcast
from aulario.session import get_shuffle_partitions
from aulario.sources.folders import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate and the function that merges it with state from earlier ranges."""

    value: Column
    aggregate: Callable[[Column], Column]
    resume: Callable[[Column, Column], Column]
    includes_own_row: bool = True


_last_non_null = partial(F.last, ignorenulls=True)


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum of a non-null value, including the current row."""
    return RunningAggregate(
        value, F.sum, lambda local, carry: local + F.coalesce(carry, F.lit(0))
    )


def last_non_null_value(value: Column) -> RunningAggregate:
    """Define a forward fill: the last non-null value at or before the current row."""
    return RunningAggregate(value, _last_non_null, F.coalesce)


def previous_non_null_value(value: Column) -> RunningAggregate:
    """Define a null-skipping lag: the last non-null value strictly before the current row."""
    return RunningAggregate(value, _last_non_null, F.coalesce, includes_own_row=False)


def with_running_aggregates(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates per non-null ``key``. ``order`` must be unique within each key."""
    range_window = Window.partitionBy(*key, "_range").orderBy(*order)
    inclusive_frame = range_window.rowsBetween(Window.unboundedPreceding, 0)
    exclusive_frame = range_window.rowsBetween(Window.unboundedPreceding, -1)
    local_aggs = {
        name: spec.aggregate(spec.value).over(
            inclusive_frame if spec.includes_own_row else exclusive_frame
        )
        for name, spec in columns.items()
    }
    state = [
        spec.aggregate(spec.value).over(inclusive_frame).alias(n)
        for n, spec in columns.items()
    ]
    is_last_in_range = F.lead(F.lit(True)).over(range_window).isNull()

    n_ranges = get_shuffle_partitions(df.sparkSession)
    # Range boundaries are sampled, so materialize to give both readers below the same ranges.
    scanned = materialize(
        df.repartitionByRange(*key, *order)
        .withColumn("_range", F.spark_partition_id())
        .repartitionById(
            n_ranges, "_range"
        )  # Hash partitioning would put several ranges in one task
        .withColumns(
            {**local_aggs, "_state": F.when(is_last_in_range, F.struct(*state))}
        ),
        "ranges",
    )

    key_window = Window.partitionBy(*key).orderBy("_range")
    preceding_ranges = key_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_aggs = [
        spec.aggregate(F.col("_state")[name]).over(preceding_ranges).alias(name)
        for name, spec in columns.items()
    ]
    carry_df = (
        scanned.filter(F.col("_state").isNotNull())
        .withColumns(
            {"_earlier": F.struct(*carry_aggs), "_nth": F.row_number().over(key_window)}
        )
        .filter("_nth > 1")
        .select(*key, "_range", "_earlier")
    )
    # Only one key can span each range boundary, so this broadcasts at most one row per partition.
    joined = scanned.join(F.broadcast(carry_df), [*key, "_range"], "left")
    merged_aggs = [
        spec.resume(F.col(name), F.col("_earlier")[name]).alias(name)
        for name, spec in columns.items()
    ]
    return joined.select(*df.columns, *merged_aggs)


def with_row_number(
    df: DataFrame, key: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number within each ``key``, sorted by ``order`` with nulls first.

    Only the key and order columns go through the ordered scan, so wide rows are shuffled once.
    ``df`` is read twice and should come from stored tables.
    """
    join_key = F.struct(*key, *order).alias("_place")
    counted = with_running_aggregates(
        df.select(*key, *order), key, order, _nth=running_sum(F.lit(1))
    )
    row_numbers = counted.select(join_key, (F.col("_nth") - 1).alias(name))
    return (
        df.select("*", join_key)
        .join(disable_broadcast(row_numbers), "_place")
        .drop("_place")
    )
