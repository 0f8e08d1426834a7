"""Joins that handle skewed keys and underestimated table sizes."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulario.session import get_shuffle_partitions
from aulario.sources.files import sample_by_files
from aulario.sources.folders import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
# At most about a million 64-bit words, which keeps the broadcast to tens of megabytes.
BITMAP_BITS = 2**26
# Hot key detection: maximum files and rows to sample, and minimum occurrences in the sample.
SAMPLE_FILES = 64
SAMPLE_ROWS = 2**18
_MIN_HITS = 8
_SAMPLE_ROWS_PER_PARTITION = 128


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that both sides are shuffled instead of broadcast.

    Spark's size estimate counts each array as one element and each exploded row once, so it may
    broadcast a table of long arrays that is really fifty times the broadcast threshold.
    """
    return rows.hint("merge")


def _key_hash(rows: DataFrame, key: Sequence[str]) -> Column:
    """Hash the key cast to its types in ``rows``, so hashes match across differing schemas."""
    schema = rows.schema.toNullable()
    return F.xxhash64(*(F.col(name).try_cast(schema[name].dataType) for name in key))


def hot_keys(rows: DataFrame, key: Column) -> dict[int, list[int]]:
    """Return the integer keys that fill over half a shuffle partition, grouped by salts needed.

    Frequencies are estimated from a bounded random sample, without a shuffle. The number of hot
    keys is less than twice the partition count, and salt counts are powers of two.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    sample_size = min(SAMPLE_ROWS, _SAMPLE_ROWS_PER_PARTITION * n_partitions)
    sample = sample_by_files(rows, SAMPLE_FILES).select(key, F.rand(0).alias("_lot"))
    key_counts = Counter(
        row[0] for row in sample.sort("_lot").limit(sample_size).collect()
    )
    keys_by_salt_count = defaultdict(list)
    half_partition = key_counts.total() / (2 * n_partitions)
    for value, count in key_counts.items():
        if count >= _MIN_HITS and count > half_partition:
            keys_by_salt_count[
                2 ** math.ceil(math.log2(count / half_partition))
            ].append(value)
    return keys_by_salt_count


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``skewed_df.join(lookup_df, on, how)``, salting hot keys to mitigate data skew.

    Each hot key gets salts in proportion to its row count. Its ``skewed_df`` rows are distributed
    across the salts by a hash of ``spread_by``, and its ``lookup_df`` rows are replicated to every
    salt. Each side is shuffled once, and without hot keys this is a regular join. Hot keys are
    embedded in the plan as literals, which keeps task retries consistent. ``how`` must be ``left``,
    ``inner`` or ``right``.

    Sampling reads only a few files of a stored table. If ``skewed_df`` is the output of a shuffle,
    pass its stored source table as ``like`` to sample that instead. For a right join, ``like`` must
    not contain keys that are missing from ``skewed_df``.
    """
    key = _key_hash(skewed_df, on)
    skewed_keys = hot_keys(skewed_df if like is None else like, key)
    if not skewed_keys:
        return skewed_df.join(disable_broadcast(lookup_df), list(on), how)
    cases = (
        f"WHEN _hash IN ({', '.join(map('{}L'.format, skewed_keys[n]))}) THEN {n}"
        for n in skewed_keys
    )
    salt_count_expr = F.expr(f"CASE {' '.join(cases)} ELSE 1 END")

    def with_salt_count(rows: DataFrame, key_hash: Column) -> DataFrame:
        return (
            rows.withColumn("_hash", key_hash)
            .withColumn("_salts", salt_count_expr)
            .drop("_hash")
        )

    n_salts = F.col("_salts")
    key_not_null = reduce(and_, map(F.isnotnull, on))
    salt = F.pmod(F.hash(*spread_by), n_salts)
    salted = with_salt_count(skewed_df, key).withColumns(
        {"_salt": salt, "_met": F.lit(True)}
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    replicated = with_salt_count(lookup_df, F.when(key_not_null, key)).withColumn(
        "_salt", all_salts
    )
    joined = salted.drop("_salts").join(
        disable_broadcast(replicated), [*on, "_salt"], how
    )
    if (
        how == "right"
    ):  # Drop unmatched replicas: a hot key always matches, but not on every salt
        joined = joined.filter("_met OR _salts = 1")
    return joined.drop("_salt", "_salts", "_met")


def with_group_totals(
    rows: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    **totals: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add aggregates over each ``key`` group to every row. The key must not be null.

    Each total is a tuple of (``F.sum``, ``F.min`` or ``F.max``, value). A plain window would send
    all of a key's rows to one task, so rows are salted by ``spread_by`` and only their partial
    aggregates are combined.
    """
    salt = F.pmod(
        F.xxhash64(*spread_by), F.lit(get_shuffle_partitions(rows.sparkSession))
    )
    salted = rows.withColumn("_salt", salt)
    salted_key = [*key, "_salt"]
    subtotals = salted.groupBy(*salted_key).agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in totals.items())
    )
    key_window = Window.partitionBy(*key)
    group_totals = subtotals.withColumns(
        {
            name: agg_func(name).over(key_window)
            for name, (agg_func, _) in totals.items()
        }
    )
    return salted.join(disable_broadcast(group_totals), salted_key).select(
        *rows.columns, *totals
    )


def broadcast_join_if_small(
    large_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join with a lookup table that is expected, but not guaranteed, to be small.

    ``lookup_df`` is materialized and measured. If it fits in ``max_bytes``, it is broadcast to
    avoid shuffling ``large_df``; otherwise this falls back to a salted join.
    """
    lookup_df = materialize(lookup_df, "lookup")
    size_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes > max_bytes:
        return salted_join(large_df, lookup_df, on, spread_by, how)
    return large_df.join(F.broadcast(lookup_df), list(on), how)


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: str, bits: int = BITMAP_BITS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be in ``keys_df`` and those whose key is not.

    The keys of ``keys_df`` are hashed into a fixed-size bitmap, which is broadcast so that ``rows``
    is not shuffled. With n keys, the false positive rate is at most n / ``bits``.
    """
    bit = F.pmod(_key_hash(rows, [key]), F.lit(bits))
    word = F.shiftright(bit, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
    bitmap = F.broadcast(
        keys_df.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    is_set = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0)
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: str, bits: int = BITMAP_BITS
) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df``, using ``split_by_bloom_filter``.

    False positives remain, so this is a prefilter for an exact join, never a replacement for it.
    """
    return split_by_bloom_filter(rows, keys_df, key, bits)[0]
