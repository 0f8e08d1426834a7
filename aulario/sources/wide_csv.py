"""Wide, sparse CSV tables with one column per label.

Spark's CSV writer and reader process every field, so their cost is rows times labels, both of which
grow with the crawl. This module writes and reads lines as text, so an empty cell costs one comma.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.functions.arrays import constant_array
from aulario.functions.cells import constant_label_dictionary, build_csv_line
from aulario.functions.csv_text import (
    parse_non_empty_fields,
    format_csv_record,
    csv_records,
)
from aulario.operators.project import with_columns_evaluated_once
from aulario.operators.wide import deduplicate_headings
from aulario.sources.folders import change_suffixes, append_and_count
from aulario.sources.outputs import Table, VersionedTable

log = logging.getLogger(__name__)

# Each file is read whole by a single task, so cap the lines and fields per file.
LINES_PER_FILE, FIELDS_PER_FILE = 5_000, 2**24
# Defer the _SUCCESS marker: a version is complete only after its files have been renamed.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def _write(
    df: DataFrame,
    key: Sequence[str],
    pairs_col: str,
    labels: Mapping[str, str],
    folder: str,
) -> int:
    headings = [*key, *deduplicate_headings(labels, key).values()]
    header = format_csv_record(constant_array(headings))
    if df.isEmpty():
        df.sparkSession.range(1, numPartitions=1).select(header).write.save(
            folder, "text", **_NO_SUCCESS_MARKER_OPTIONS
        )
        return 0
    rows_per_file = max(1, min(LINES_PER_FILE, FIELDS_PER_FILE // len(headings)))
    key_fields = F.array(*(F.col(name).cast("string") for name in key))
    record = build_csv_line(
        key_fields, F.col(pairs_col), constant_label_dictionary(labels.values())
    )
    # The id's lower 33 bits are the row index within the partition. Each task starts a new file,
    # which needs a header, every ``rows_per_file`` rows.
    indexed_df = df.orderBy(*key).withColumn(
        "_nth", F.monotonically_increasing_id() % 2**33
    )
    lines_df = indexed_df.select(
        F.concat_ws("\n", F.when(F.col("_nth") % rows_per_file == 0, header), record)
    )
    return append_and_count(
        lines_df,
        folder,
        "text",
        maxRecordsPerFile=rows_per_file,
        **_NO_SUCCESS_MARKER_OPTIONS,
    )


def publish_wide_csv(
    df: DataFrame,
    key: Sequence[str],
    pairs_col: str,
    labels: Mapping[str, str],
    path: str,
) -> DataFrame:
    """Write ``df`` as a new wide CSV version at ``path`` and read back its non-empty cells.

    Rows are sorted by the ``key`` columns, which must not be null or empty. These come first,
    followed by the columns from ``map_columns_to_labels`` for ``pairs_col``. All files have the
    same header. The result has one row per cell, with the ``key`` columns, ``label`` and ``val``.
    """
    spark = df.sparkSession
    version = VersionedTable(Table.like(df, path)).upcoming()
    n_rows = _write(df, key, pairs_col, labels, version.path)
    change_suffixes(spark, version.path, ".txt", ".csv")
    version.mark("SUCCESS")
    log.info("%d rows written to %s", n_rows, version.path)

    files_df = spark.read.text(version.path, wholetext=True)
    records_df = files_df.select(
        F.posexplode(csv_records(F.col("value"))).alias("nth", "record")
    )
    parsed_df = with_columns_evaluated_once(
        records_df.filter("nth > 0"), fields=parse_non_empty_fields(F.col("record"))
    )
    fields = F.col("fields")
    key_cols = (
        fields[i]["val"].cast(df.schema[name].dataType).alias(name)
        for i, name in enumerate(key)
    )
    cells_df = parsed_df.select(
        *key_cols, F.slice(fields, len(key) + 1, F.size(fields)).alias("cells")
    )
    label = constant_array(labels.values())[F.col("column") - len(key)].alias("label")
    return cells_df.select(*key, F.inline("cells")).select(*key, label, "val")
