"""Helpers for small, ordered array columns."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIRS_TYPE = "array<struct<label:string,val:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it.

    Spark does not eliminate common subexpressions inside higher-order functions, so an expensive
    value referenced by a lambda would otherwise be recomputed for every array element.
    """
    return F.transform(F.array(value), body)[0]


def first(items: Column) -> Column:
    """Return the first element, or null if there is none."""
    return F.get(items, 0)


def last(items: Column) -> Column:
    """Return the last element, or null if there is none."""
    return F.try_element_at(items, F.lit(-1))


def cumulative_sum(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array. Each pass doubles the summed range."""

    def scan_step(sums: Column, bit: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), bit)
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - offset)))

    def prefix_scan(values: Column) -> Column:
        bits = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(values) - 1, F.lit(1))).cast("int")
        )
        return F.aggregate(bits, values, scan_step)

    return let(numbers, prefix_scan)


def pair(label: Column, val: Column) -> Column:
    """Build a label-value struct."""
    return F.struct(label.alias("label"), val.alias("val"))


def pairs_or_empty(pairs: Column) -> Column:
    """Coalesce a null array of label-value pairs to an empty array."""
    return F.coalesce(pairs, F.array().cast(PAIRS_TYPE))


def get_last_value(pairs: Column, label: str) -> Column:
    """Return the value of the last pair with the given label."""
    return last(F.filter(pairs, lambda item: item["label"] == label))["val"]


def deduplicate_keep_last(items: Column, key: str = "label") -> Column:
    """Deduplicate by null-safe ``key``, keeping each key's last item at its first position."""

    def deduplicate(rows: Column, keys: Column) -> Column:
        distinct_keys = F.array_distinct(keys)
        deduplicated = let(
            F.reverse(keys),
            lambda reversed_keys: F.transform(
                distinct_keys,
                lambda k: F.element_at(
                    rows, -F.array_position(reversed_keys, k).cast("int")
                ),
            ),
        )
        return F.when(F.size(distinct_keys) == F.size(keys), rows).otherwise(
            deduplicated
        )

    def null_safe_key(row: Column) -> Column:
        return F.coalesce(F.concat(F.lit("="), row[key]), F.lit(""))

    return let(
        items,
        lambda rows: let(
            F.transform(rows, null_safe_key), lambda k: deduplicate(rows, k)
        ),
    )


def constant_array(values: Iterable[str]) -> Column:
    """Build a string array literal, sent to the JVM in one call and constant-folded."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def constant_map(values: Mapping[str, str]) -> Column:
    """Build a string-to-string map literal, sent to the JVM in one call and constant-folded."""
    return F.from_json(F.lit(json.dumps(dict(values))), "map<string,string>")
