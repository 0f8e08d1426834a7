"""Run NumPy code over rows and bounded groups of rows in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aulario.session import overridden, get_shuffle_partitions

T = TypeVar("T")

SLICE_BYTES = 4 * 2**20
_OUTPUT_BATCH_ROWS = 4096


def encode_utf8(text: Column | str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def decoded(data: bytes) -> str:
    """Decode UTF-8 bytes, replacing malformed sequences with U+FFFD."""
    return data.decode("utf-8", "replace")


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def cache_per_worker(spark: SparkSession, obj: T) -> Callable[[], T]:
    """Broadcast a small object and return a getter for a per-worker copy reused across tasks."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(obj)})

    def get_cached() -> T:
        if "pickled" in broadcast.value:
            broadcast.value["tool"] = cloudpickle.loads(broadcast.value.pop("pickled"))
        return broadcast.value["tool"]

    return get_cached


def limit_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to ``SLICE_BYTES`` for jobs run in a ``with`` block.

    Slicing a batch only bounds the data derived from it. The whole batch is still held off-heap in
    both the JVM and Python, and by default it holds ten thousand documents regardless of size.
    """
    return overridden(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each fits in ``max_bytes`` or has a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from slice_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_bytes
            )
        elif len(batch):
            yield batch


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` and release unused memory to the OS at the end of each task.

    Workers are reused across tasks and would otherwise retain the peak memory of both Arrow's
    allocator and the C allocator, which NumPy and the tokenizers use.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        for pool in pa.default_memory_pool(), pa.system_memory_pool():
            pool.release_unused()

    return rows.mapInArrow(map_partition, schema)


def _to_record_batches(rows: list[tuple], schema: pa.Schema) -> list[pa.RecordBatch]:
    if not rows:
        return []
    columns = [
        pa.array(values, field.type) for values, field in zip(zip(*rows), schema)
    ]
    return pa.Table.from_arrays(columns, schema=schema).to_batches()


def _to_column_lists(batch: pa.RecordBatch) -> list[list]:
    return [column.to_pylist() for column in batch.columns]


def map_slices(
    rows: DataFrame,
    function: Callable[..., Iterable[tuple]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Flat-map ``function`` over batch slices; it takes one list per column and yields tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes):
            yield from _to_record_batches(
                list(function(*_to_column_lists(batch))), arrow_schema
            )

    return map_batches(rows, map_partition, schema)


def map_rows(
    rows: DataFrame, function: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``function`` over rows; it takes one value per column and yields tuples."""

    def apply_to_rows(*columns: list) -> Iterator[tuple]:
        for values in zip(*columns):
            yield from function(*values)

    return map_slices(rows, apply_to_rows, schema)


def _iter_groups(
    batches: Iterable[pa.RecordBatch], n_keys: int
) -> Iterator[list[list]]:
    """Group consecutive rows by the first ``n_keys`` columns and yield the remaining columns."""
    current_key, current_group = None, []
    for batch in slice_batches(batches):
        columns = _to_column_lists(batch)
        keys = list(zip(*columns[:n_keys]))
        boundaries = [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]]
        for start, end in pairwise([0, *boundaries, len(keys)]):
            chunk = [column[start:end] for column in columns[n_keys:]]
            if keys[start] == current_key:
                chunk = [
                    buffered + incoming
                    for buffered, incoming in zip(current_group, chunk)
                ]
            elif current_group:
                yield current_group
            current_key, current_group = keys[start], chunk
    if current_group:
        yield current_group


def map_groups(
    rows: DataFrame,
    key: Sequence[str],
    function: Callable[..., Iterable[tuple]],
    schema: str,
    merge_small: bool = True,
) -> DataFrame:
    """Flat-map ``function`` over groups; it takes one list per non-key column and yields tuples.

    The caller must bound the group size. Unlike with ``applyInArrow``, many small groups share one
    Arrow batch. Disable ``merge_small`` when the input is small but expensive to process, or
    adaptive query execution will coalesce the work into a single task.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    n_keys = len(key)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows: list[tuple] = []
        for group in _iter_groups(batches, n_keys):
            output_rows += function(*group)
            if len(output_rows) >= _OUTPUT_BATCH_ROWS:
                yield from _to_record_batches(output_rows, arrow_schema)
                output_rows = []
        yield from _to_record_batches(output_rows, arrow_schema)

    keys_first = rows.select(*key, *(name for name in rows.columns if name not in key))
    partition_args = [] if merge_small else [get_shuffle_partitions(rows.sparkSession)]
    return map_batches(
        keys_first.repartition(*partition_args, *key).sortWithinPartitions(*key),
        map_partition,
        schema,
    )
