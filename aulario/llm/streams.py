"""Running Python code over whole partitions and groups of any size, without holding them."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aulario.llm.batches import SLICE_BYTES, slice_batches

_BYTES_PER_ROW = 256


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """The rows in batches of a few megabytes, going by the length of their texts and bytes."""
    row_type = pa.struct(list(schema))
    held = []
    size = 0
    for row in rows:
        held.append(row)
        size += _BYTES_PER_ROW + sum(
            len(own) for own in row if isinstance(own, (bytes, str))
        )
        if size >= SLICE_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(held, row_type))
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_struct_array(pa.array(held, row_type))


def map_ordered_groups(
    rows: DataFrame,
    order: Sequence[Column | str],
    function: Callable[[object, Iterator[tuple]], Iterable[tuple]],
    schema: str,
    partitions: int | None = None,
) -> DataFrame:
    """The tuples that ``function`` makes of each value of the first column and its rows in order.

    The rows come one by one, without that column, so a group need not fit into memory. Give a
    number of ``partitions`` where a few rows make much work, or they will be merged into one task.
    """
    key = rows.columns[0]
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        given = (
            row
            for batch in slice_batches(batches)
            for row in zip(*batch.to_pydict().values())
        )
        for value, group in groupby(given, lambda row: row[0]):
            yield from function(value, (row[1:] for row in group))

    dealt = rows.repartition(partitions, key) if partitions else rows.repartition(key)
    in_order = dealt.sortWithinPartitions(key, *order)
    return in_order.mapInArrow(
        lambda batches: to_record_batches(made(batches), arrow_schema), schema
    )
