"""Test helpers for writing input tables and comparing results regardless of row order."""

import re
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aulario.sources.tables import SCHEMAS


def write_rows(path, table, rows):
    """Write one Parquet file of an input table. Rows are tuples, or dicts that may omit nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir, **tables):
    for table, rows in tables.items():
        write_rows(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles_bucketed_scan(df):
    """Return whether the plan has an exchange downstream of its single bucketed scan."""
    nodes = [
        re.match(r"(\W*)(.*)", line).groups()
        for line in get_executed_plan(df).splitlines()
    ]
    (scan_index,) = (i for i, (_, node) in enumerate(nodes) if "Bucketed: true" in node)
    depth = len(nodes[scan_index][0])
    for indent, node in reversed(nodes[:scan_index]):
        if len(indent) < depth and "Exchange" in node:
            return True
        depth = min(depth, len(indent))
    return False


def count_shuffles(spark, action):
    """Count the shuffles across all jobs of an action, using Spark's sequential shuffle IDs."""
    start_id = spark.sparkContext._jsc.sc().newShuffleId()
    action()
    return spark.sparkContext._jsc.sc().newShuffleId() - start_id - 1


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.timestamp()
    return round(value, 9) if isinstance(value, float) else value


def to_multiset(rows):
    """Convert a DataFrame, an Arrow table or any iterable to a multiset of normalized rows."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return Counter(map(_normalize_value, rows))


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected: {unexpected[:2]}\n{len(missing)} missing: {missing[:2]}"
