"""Jobs that deduplicate and upsert the lines exported by earlier runs."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aulario.functions.arrays import deduplicate_keep_last, pair
from aulario.operators.dedupe import get_earliest_records
from aulario.plans.exports import (
    COURSE_KEY,
    RUN_KEY,
    TEACHING_KEY,
    WRITE_ORDER,
    read_course_lines,
    read_teaching_lines,
)
from aulario.plans.teachings import TEACHING_COLUMNS
from aulario.sources.folders import create_scratch_folder
from aulario.sources.outputs import BucketedTable, KeyedTable, Table, publish

log = logging.getLogger(__name__)

_LEADING_COURSE_COLUMNS = ("written_at", "titolo_corso", "anno_immatricolazione")
_TRAILING_COURSE_COLUMNS = ("programma_disponibile", "corso_descrizione")


def teaching_export_dedupe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``teaching_lines``: the earliest line per teaching and run, with its number of copies."""
    output_dir = output_dir or create_scratch_folder(spark, "teaching-lines")
    lines = read_teaching_lines(spark, data_dir).drop("flush_no", "written_at")
    deduplicated = get_earliest_records(
        lines, [*TEACHING_KEY, "run_id"], ["row_id"], F.count("*").alias("n_copies")
    )
    observation = Observation()
    metrics = (F.sum("n_copies").alias("read"), F.count("*").alias("kept"))
    rows = deduplicated.select(
        *RUN_KEY, "row_id", "n_copies", *TEACHING_COLUMNS
    ).observe(observation, *metrics)
    published = publish(rows, f"{output_dir}/teaching_lines")
    log.info(
        "%d rows read, %d kept", observation.get["read"] or 0, observation.get["kept"]
    )
    return published


def split_into_run_batches(lines: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split lines into batches by hash of the run key, so that no run spans two batches."""
    for batch_index in range(batches):
        yield lines.filter(F.pmod(F.xxhash64(*RUN_KEY), F.lit(batches)) == batch_index)


def merge_teachings(lines: DataFrame, output_dir: str) -> KeyedTable:
    """Upsert a batch of lines into ``current_teachings``; error rows go to ``teaching_errors``."""
    errors = lines.filter("error IS NOT NULL").select(
        *TEACHING_KEY, "run_id", *WRITE_ORDER, "id_insegnamento", "error"
    )
    error_table = BucketedTable.like(
        errors, f"{output_dir}/teaching_errors", key=["row_id"]
    )
    n_errors = error_table.append_new(errors)
    valid_lines = (
        lines.filter("error IS NULL")
        .select(*RUN_KEY, *WRITE_ORDER, *TEACHING_COLUMNS)
        .drop("error")
    )
    base_table = Table.like(valid_lines, f"{output_dir}/current_teachings")
    table = KeyedTable(base_table, TEACHING_KEY, WRITE_ORDER)
    n_changed = table.upsert(valid_lines)
    log.info("%d teachings inserted or updated, %d errors noted", n_changed, n_errors)
    return table


def teaching_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert all runs into the current teaching table; an error row never overwrites a record."""
    output_dir = output_dir or create_scratch_folder(spark, "teachings")
    for batch in split_into_run_batches(read_teaching_lines(spark, data_dir), batches):
        table = merge_teachings(batch, output_dir)
    return table.compact().drop("row_id")


def merge_courses(lines: DataFrame, output_dir: str) -> KeyedTable:
    """Upsert a batch of lines into ``current_courses``; read it with ``assemble_courses``.

    A course is stored as one row per attribute, plus one row with a null label for its fixed
    columns. Each row is versioned independently, so a late-arriving older run can add a label but
    cannot overwrite a newer value.
    """
    common_columns = *COURSE_KEY, *WRITE_ORDER
    fixed_rows = lines.select(
        *common_columns,
        F.struct(*_LEADING_COURSE_COLUMNS, *_TRAILING_COURSE_COLUMNS).alias("fixed"),
    )
    attribute_rows = lines.select(
        *common_columns, F.inline(deduplicate_keep_last(F.col("attrs")))
    ).dropna(subset="label")
    course_rows = fixed_rows.unionByName(attribute_rows, allowMissingColumns=True)
    base_table = Table.like(course_rows, f"{output_dir}/current_courses")
    table = KeyedTable(base_table, [*COURSE_KEY, "label"], WRITE_ORDER)
    n_changed = table.upsert(course_rows)
    log.info("%d courses and attributes inserted or updated", n_changed)
    return table


def assemble_courses(course_rows: DataFrame) -> DataFrame:
    """Aggregate the long-format rows stored by ``merge_courses`` into one row per course."""
    attribute = F.when(F.col("label").isNotNull(), pair(F.col("label"), F.col("val")))
    courses = course_rows.groupBy(*COURSE_KEY).agg(
        F.first("fixed", ignorenulls=True).alias("fixed"),
        F.sort_array(F.collect_list(attribute)).alias("attrs"),
    )
    return courses.select("*", "fixed.*").select(
        *COURSE_KEY, *_LEADING_COURSE_COLUMNS, "attrs", *_TRAILING_COURSE_COLUMNS
    )


def course_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert all runs into the current course table, keeping the latest value of each attribute."""
    output_dir = output_dir or create_scratch_folder(spark, "courses")
    for batch in split_into_run_batches(read_course_lines(spark, data_dir), batches):
        table = merge_courses(batch, output_dir)
    return assemble_courses(table.compact())
