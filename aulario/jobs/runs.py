"""Append-only spreadsheet exports of every run: one CSV table per sheet, each with its own schema.

Spark's CSV writer uses the same header for all files, so lines are formatted as text and written in
a single job for any number of sheets. A sheet's table consists of segments, the
``version=<n>/sheet=<id>`` folders listed for it in the ``index`` table. Segments store the lines in
numbered parts, each a UTF-8 CSV file with the same header. Every line starts with its run and line
number, followed by the label columns.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aulario.functions.arrays import first, pair
from aulario.functions.cells import build_csv_line, build_label_dictionary
from aulario.functions.csv_text import (
    csv_fields,
    parse_non_empty_fields,
    format_csv_record,
    csv_records,
)
from aulario.jobs.legacy import legacy_catalog_sheet, spreadsheet_cells
from aulario.operators.joins import (
    broadcast_join_if_small,
    disable_broadcast,
    with_group_totals,
)
from aulario.operators.ordered import (
    with_row_number,
    running_sum,
    with_running_aggregates,
)
from aulario.operators.project import with_columns_evaluated_once
from aulario.sources.folders import (
    children,
    create_scratch_folder,
    materialize,
    materialize_and_count,
)
from aulario.sources.outputs import KeyedTable, Table
from aulario.sources.tables import read_table

log = logging.getLogger(__name__)

_LEADING_COLUMNS = ["_run", "_line"]
_FILES_SCHEMA = "value string, version int, sheet bigint, part bigint"
_INDEX_SCHEMA = (
    "sheet bigint, version int, segments array<int>, runs array<string>, labels array<string>, "
    "n_lines bigint"
)
# Readers prune the partitions of other sheets by filtering on the sheet ID modulo this value.
_N_SHEET_BUCKETS = 4093


def _drop_leading_fields(fields: Column) -> Column:
    return F.slice(fields, len(_LEADING_COLUMNS) + 1, F.size(fields))


def _collect_labels_in_order(lines: DataFrame) -> DataFrame:
    """Collect the distinct labels of each ``sheet`` into ``used``, ordered by first occurrence."""
    occurrences = lines.select(
        "sheet", "line_no", F.posexplode("cells.label").alias("pos", "label")
    )
    first_occurrences = occurrences.groupBy("sheet", "label").agg(
        F.min(F.struct("line_no", "pos")).alias("place")
    )
    ordered_labels = F.sort_array(F.collect_list(F.struct("place", "label")))["label"]
    return first_occurrences.groupBy("sheet").agg(
        F.array_compact(ordered_labels).alias("used")
    )


def _build_index_updates(
    index: DataFrame, new_lines: DataFrame, version: int
) -> DataFrame:
    """Return updated index rows for the sheets in ``new_lines``, plus each ``first_line`` to write."""

    def null_safe_union(stored: str, added: Column | str) -> Column:
        return F.array_union(
            F.coalesce(stored, F.array()), F.coalesce(added, F.array())
        )

    additions = new_lines.groupBy("sheet").agg(
        F.collect_set("run").alias("added"), F.count("*").alias("n")
    )
    has_same_header = F.array_size(null_safe_union("labels", "used")) == F.array_size(
        "labels"
    )
    new_segment = F.array(F.lit(version))
    return (
        additions.join(
            disable_broadcast(_collect_labels_in_order(new_lines)), "sheet", "left"
        )
        .join(disable_broadcast(index), "sheet", "left")
        .select(
            "sheet",
            F.lit(version).alias("version"),
            F.when(has_same_header, F.concat("segments", new_segment))
            .otherwise(new_segment)
            .alias("segments"),
            null_safe_union("runs", "added").alias("runs"),
            null_safe_union("labels", "used").alias("labels"),
            (F.zeroifnull("n_lines") + F.col("n")).alias("n_lines"),
            F.when(has_same_header, F.col("n_lines")).otherwise(0).alias("first_line"),
        )
    )


@dataclass(frozen=True)
class SheetFiles:
    """CSV sheets under ``path``. ``lines_per_file`` caps each file, as one task reads it whole."""

    spark: SparkSession
    path: str
    lines_per_file: int = 5_000

    @property
    def _index(self) -> KeyedTable:
        table = Table(
            self.spark, f"{self.path}/index", StructType.fromDDL(_INDEX_SCHEMA)
        )
        return KeyedTable(table, ["sheet"], ["version"])

    def _files(self, index: DataFrame) -> DataFrame:
        """Read the ``records`` and header ``labels`` of each file of the sheets in ``index``."""
        segments = index.select("sheet", F.explode("segments").alias("version"))
        bucket = F.col("sheet") % _N_SHEET_BUCKETS
        versions, buckets = segments.agg(
            F.collect_set("version"), F.collect_set(bucket)
        ).first()
        files = self.spark.createDataFrame([], _FILES_SCHEMA).limit(0)
        if versions:
            reader = self.spark.read.schema(_FILES_SCHEMA).option("basePath", self.path)
            files = reader.text(
                [f"{self.path}/version={n}" for n in versions], wholetext=True
            )
            files = files.filter(bucket.isin(buckets))
            files = broadcast_join_if_small(
                files, segments, ["sheet", "version"], ["part"]
            )
        parsed = with_columns_evaluated_once(
            files, records=csv_records(F.col("value"))
        ).select("sheet", "records")
        return with_columns_evaluated_once(
            parsed, labels=_drop_leading_fields(csv_fields(first(F.col("records"))))
        )

    def _lines(self, index: DataFrame) -> DataFrame:
        data_record = F.explode(F.slice("records", 2, F.size("records"))).alias(
            "record"
        )
        records = self._files(index).select("sheet", "labels", data_record)

        def get_leading_value(position: int) -> Column:
            matched_field = first(
                F.filter("fields", lambda field: field["column"] == position)
            )
            return F.coalesce(matched_field["val"], F.lit(""))

        def to_cell(field: Column) -> Column:
            return pair(
                F.get("labels", field["column"] - len(_LEADING_COLUMNS)), field["val"]
            )

        label_fields = F.filter(
            "fields", lambda field: field["column"] >= len(_LEADING_COLUMNS)
        )
        return with_columns_evaluated_once(
            records, fields=parse_non_empty_fields(F.col("record"))
        ).select(
            "sheet",
            get_leading_value(1).cast("bigint").alias("line_no"),
            get_leading_value(0).alias("run"),
            "labels",
            F.transform(label_fields, to_cell).alias("cells"),
        )

    def read(self) -> DataFrame:
        """Read each line's ``sheet``, ``line_no``, ``run``, ``labels`` and non-empty ``cells``."""
        return self._lines(self._index.read())

    def _next_version(self) -> int:
        name_parts = (name.partition("=") for name in children(self.spark, self.path))
        return (
            max(
                (int(value) for key, _, value in name_parts if key == "version"),
                default=0,
            )
            + 1
        )

    def _write(
        self, lines: DataFrame, index_updates: DataFrame, output_path: str
    ) -> None:
        partition_key = ["sheet", "part"]
        part_size = self.lines_per_file
        parts = F.expr(
            f"explode(sequence(first_line DIV {part_size}, (n_lines - 1) DIV {part_size}))"
        )
        files = index_updates.withColumn(
            "dictionary", build_label_dictionary(F.col("labels"))
        ).select("sheet", "first_line", "labels", "dictionary", parts.alias("part"))
        is_first_in_file = F.col("line_no") == F.greatest(
            "first_line", F.col("part") * part_size
        )
        leading_values = F.array("run", F.col("line_no").cast("string"))
        record = build_csv_line(leading_values, F.col("cells"), F.col("dictionary"))
        header = F.when(
            is_first_in_file,
            format_csv_record(F.concat(F.lit(_LEADING_COLUMNS), "labels")),
        )
        (
            lines.withColumn("part", F.expr(f"line_no DIV {part_size}"))
            .repartition(*partition_key)
            .join(disable_broadcast(files), partition_key)
            .select(
                F.concat_ws("\n", header, record).alias("value"),
                *partition_key,
                "line_no",
            )
            .sortWithinPartitions(*partition_key, "line_no")
            .drop("line_no")
            .write.partitionBy(*partition_key)
            .text(output_path)
        )

    def append(
        self, df: DataFrame, sheet: str, run: str = "run", order: str = "seq"
    ) -> int:
        """Append the runs that are not stored yet and return the number of lines added.

        ``df`` must have ``cells`` and the three named columns, which together form a unique key: an
        integer sheet ID, a run name that sorts chronologically, and a position within the run. New
        lines are written as a new segment without reading stored lines. A sheet is rewritten only
        when new labels add columns on the right, so that all its files keep the same header.
        """
        incoming = df.select(
            F.col(sheet).cast("bigint"), run, F.col(order).cast("bigint"), "cells"
        )
        incoming = incoming.toDF("sheet", "age", "seq", "cells").withColumn(
            "run", F.expr("string(age)")
        )
        incoming_runs = materialize(incoming.select("sheet", "run").distinct(), "runs")
        index = self._index.read(incoming_runs)
        new_runs = (
            incoming_runs.join(disable_broadcast(index), "sheet", "left")
            .filter("array_contains(runs, run) IS NOT TRUE")
            .select("sheet", "run", F.zeroifnull("n_lines").alias("n_stored"))
        )
        new_rows = broadcast_join_if_small(
            incoming, new_runs, ["sheet", "run"], ["seq"]
        )
        numbered = with_row_number(
            materialize(new_rows, "lines"), ["sheet"], ["age", "seq"], "nth"
        )
        numbered = numbered.selectExpr(
            "sheet", "n_stored + nth AS line_no", "run", "cells"
        )
        new_lines, n_new = materialize_and_count(numbered, "lines")
        if not n_new:
            return 0

        version = self._next_version()
        index_updates = materialize(
            _build_index_updates(index, new_lines, version), "sheets"
        )
        sheets_to_rewrite = index.join(
            index_updates.filter("first_line = 0").select("sheet"), "sheet", "left_semi"
        )
        lines_to_write = new_lines.unionByName(
            self._lines(sheets_to_rewrite).drop("labels")
        )
        self._write(lines_to_write, index_updates, f"{self.path}/version={version}")
        self._index.put(index_updates.drop("first_line"))
        log.info("%d lines appended to the sheets in %s", n_new, self.path)
        return n_new


def _assign_runs(marker_log: DataFrame) -> DataFrame:
    """Deduplicate rows and add each one's ``run`` and its sheet's ``last_run``; year rows start runs."""
    row_key = ["log_id", "seq"]
    is_year = F.col("kind").eqNullSafe("year").cast("int")
    year_flags = marker_log.select(*row_key, is_year.alias("is_year")).distinct()
    year_counts = with_running_aggregates(
        year_flags, ["log_id"], ["seq"], years=running_sum(F.col("is_year"))
    )
    aggregates = {
        "top": (F.min, F.struct("seq", "is_year")),
        "all_years": (F.max, F.col("years")),
    }
    runs = with_group_totals(year_counts, ["log_id"], ["seq"], **aggregates).selectExpr(
        *row_key, "years - top.is_year AS run", "all_years - top.is_year AS last_run"
    )
    cells = marker_log.select(*row_key, "cells").dropDuplicates(row_key)
    return materialize(runs.join(disable_broadcast(cells), row_key), "runs")


def sheet_runs_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the legacy sheets to ``sheets_csv``, appending each one's last run to its earlier runs.

    Returns the lines read back from the export, with their non-empty cells.
    """
    sheet_files = SheetFiles(
        spark, f"{output_dir or create_scratch_folder(spark, 'sheets')}/sheets_csv"
    )
    rows = _assign_runs(read_table(spark, data_dir, "marker_log"))
    for run_filter in ("run < last_run", "run = last_run"):
        sheet_files.append(rows.filter(run_filter), "log_id")
    return sheet_files.read().selectExpr(
        "sheet AS log_id",
        "line_no",
        "int(run) AS run_no",
        "size(labels) AS n_columns",
        "cells",
    )


def legacy_runs_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``legacy_catalog_sheet`` and append all its runs so far to one spreadsheet per site.

    Writes ``site_sheets_csv``. Returns the number of runs, lines and label columns per site.
    """
    output_dir = output_dir or create_scratch_folder(spark, "sheet")
    legacy_catalog_sheet(spark, data_dir, output_dir)
    legacy_rows = spark.read.parquet(f"{output_dir}/sheet").withColumn(
        "cells", spreadsheet_cells()
    )
    sheet_files = SheetFiles(spark, f"{output_dir}/site_sheets_csv")
    sheet_files.append(legacy_rows, "site_id")
    return (
        sheet_files.read()
        .groupBy(F.col("sheet").alias("site_id"))
        .agg(
            F.count_distinct("run").alias("n_runs"),
            F.count("*").alias("n_lines"),
            F.max(F.size("labels")).alias("n_columns"),
        )
    )
