"""Jobs that import legacy course CSV files and export teaching lines as CSV."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.fields import FIELD_HEADINGS
from aulario.functions.arrays import first, let
from aulario.functions.csv_text import csv_fields, csv_records, has_unclosed_quote
from aulario.jobs.merge import split_into_run_batches
from aulario.operators.project import with_columns_evaluated_once
from aulario.plans.exports import read_teaching_lines
from aulario.plans.teachings import TEACHING_COLUMNS
from aulario.sources.folders import create_scratch_folder, materialize
from aulario.sources.outputs import Table
from aulario.sources.tables import ensure_min_partitions, read_table

log = logging.getLogger(__name__)

_RECORD_KEY = ("file_id", "record_no")
_FIXED_COLUMNS = (
    "id_corso",
    "titolo_corso",
    "anno_immatricolazione",
    "dipartimento",
    "programma_disponibile",
    "corso_descrizione",
)


def _get_cell(name: str) -> Column:
    """Return the value of the first CSV column with this name, or null if empty or missing."""
    value = F.get("fields", (F.array_position("header", name) - 1).cast("int"))
    return F.when(value != "", value)


def read_course_csv(files: DataFrame) -> DataFrame:
    """Parse each ``csv_text`` into one row per record, using that file's own header.

    ``status`` is ``ok`` or the reason the record is invalid. Invalid records have null course
    columns, so their content is only available in ``raw_text``.
    """
    split_files = with_columns_evaluated_once(
        files, records=csv_records(F.col("csv_text"))
    )
    header = let(
        csv_fields(first(F.col("records"))), lambda h: F.when(h[0] == "id_corso", h)
    )
    records = (
        with_columns_evaluated_once(split_files, header=header)
        .select("file_id", "header", F.posexplode("records").alias("line", "raw_text"))
        .withColumn(
            "record_no", F.col("line") - F.col("header").isNotNull().cast("int")
        )
        .filter("record_no >= 0")
    )
    status = (
        F.when(has_unclosed_quote(F.col("raw_text")), "cut")
        .when(F.col("header").isNull(), "no_header")
        .when(F.size("fields") != F.size("header"), "wrong_width")
        .when(_get_cell("programma_disponibile").isin("True", "False"), "ok")
        .otherwise("shifted")
    )
    attributes = F.filter(
        "fields", lambda v, i: (v != "") & ~F.get("header", i).isin(*_FIXED_COLUMNS)
    )
    columns = {name: _get_cell(name) for name in _FIXED_COLUMNS} | {
        "n_attrs": F.size(attributes)
    }
    columns["programma_disponibile"] = _get_cell("programma_disponibile") == "True"
    is_ok = F.col("status") == "ok"
    validated_columns = (
        F.when(is_ok, value).alias(name) for name, value in columns.items()
    )
    return (
        with_columns_evaluated_once(records, fields=csv_fields(F.col("raw_text")))
        .withColumn("status", status)
        .select(*_RECORD_KEY, "status", *validated_columns, "raw_text")
    )


def course_csv_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import legacy course CSV files into ``imported_courses``; return each record with its status.

    Records misaligned or truncated by later appends go to ``csv_quarantine`` with their raw text.
    """
    output_dir = output_dir or create_scratch_folder(spark, "csv-import")
    files = ensure_min_partitions(read_table(spark, data_dir, "course_csv_files"))
    records = materialize(read_course_csv(files), "csv-records")
    valid = records.filter("status = 'ok'").drop("status", "raw_text")
    invalid = records.filter("status != 'ok'").selectExpr(
        *_RECORD_KEY, "status AS reason", "raw_text"
    )
    n_imported = Table.like(valid, f"{output_dir}/imported_courses").append_new(
        valid, _RECORD_KEY
    )
    n_quarantined = Table.like(invalid, f"{output_dir}/csv_quarantine").append_new(
        invalid, _RECORD_KEY
    )
    log.info("%d course records imported, %d quarantined", n_imported, n_quarantined)
    return records.drop("raw_text")


def teaching_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Append all teaching lines to ``teaching_lines_csv`` in batches and read them back.

    The round trip is lossless, except that empty strings are read back as null. Lines written by
    an earlier attempt are skipped.
    """
    output_dir = output_dir or create_scratch_folder(spark, "teaching-csv")
    lines = read_teaching_lines(spark, data_dir)
    columns = ("row_id", *TEACHING_COLUMNS)
    path = f"{output_dir}/teaching_lines_csv"
    table = Table.like(
        lines.select(*columns), path, file_format="csv", headings=FIELD_HEADINGS
    )
    for batch in split_into_run_batches(table.lacking(lines, ["row_id"]), batches):
        n_lines = table.append(batch.select(*columns))
        log.info("%d lines appended to %s", n_lines, path)
    return table.read()
