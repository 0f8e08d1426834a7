"""Jobs that extract one enrolment year's courses and teachings from current-layout catalogues."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.extract.facts import build_page_index, limit_page_batch_size
from aulario.fields import FIELD_HEADINGS
from aulario.functions.text import format_boolean
from aulario.operators.dedupe import latest
from aulario.operators.joins import apply_bloom_filter
from aulario.operators.wide import deduplicate_headings, map_columns_to_labels, spread
from aulario.plans import catalog, walk
from aulario.plans.catalog import DEFAULT_YEAR_POSITION
from aulario.plans.exports import (
    COURSE_KEY,
    TEACHING_KEY,
    WRITE_ORDER,
    read_teaching_lines,
)
from aulario.plans.teachings import TEACHING_COLUMNS
from aulario.sources.captures import CaptureFiles
from aulario.sources.folders import create_scratch_folder, materialize
from aulario.sources.outputs import (
    BucketedTable,
    Table,
    VersionedTable,
    publish,
    quarantine,
)
from aulario.sources.tables import read_crawl

log = logging.getLogger(__name__)


def _export_course_csv(courses: DataFrame, path: str) -> None:
    """Publish the course table as CSV, unless the last export already has all its rows.

    New courses can introduce new labels, so the export is rewritten in full: appending under an
    older header would shift values into the wrong columns.
    """
    rows = courses.select(
        "id_corso",
        "titolo_corso",
        "anno_immatricolazione",
        "dipartimento",
        "attrs",
        format_boolean(F.col("programma_disponibile")).alias("programma_disponibile"),
        "corso_descrizione",
        "site_id",
    )
    row_count_marker = f"ROWS-{courses.count()}"
    if VersionedTable(Table.like(rows, path)).current().is_marked(row_count_marker):
        return
    labels = map_columns_to_labels(rows, "attrs")
    wide = spread(rows, "attrs", labels)
    headings = deduplicate_headings(labels, rows.columns)
    export = VersionedTable(
        Table.like(wide, path, file_format="csv", headings=headings)
    ).upcoming()
    export.append(wide)
    export.mark(row_count_marker)


def catalog_courses_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year_position: int = DEFAULT_YEAR_POSITION,
) -> DataFrame:
    """Store the courses of one enrolment year, and export them with one CSV column per label.

    Writes ``courses``, ``courses_csv`` and, for links that lead to no usable page,
    ``link_quarantine``. Existing courses are left unchanged.
    """
    output_dir = output_dir or create_scratch_folder(spark, "courses")
    sites, captures = read_crawl(spark, data_dir)
    pages = build_page_index(captures, *catalog.COURSE_TABLE_FACTS)
    departments = materialize(
        catalog.get_department_links(sites, pages, [year_position]), "departments"
    )
    courses = materialize(
        walk.walk_courses(departments, pages, *catalog.COURSE_DETAILS), "courses"
    )
    quarantine(
        walk.find_broken_links(departments, courses), f"{output_dir}/link_quarantine"
    )

    records = catalog.build_course_table(courses)
    table = BucketedTable.like(records, f"{output_dir}/courses", key=COURSE_KEY)
    n_written = table.append_new(records)
    log.info("%d courses written to %s", n_written, table.path)
    stored_courses = table.read()
    _export_course_csv(stored_courses, f"{output_dir}/courses_csv")
    return stored_courses


def catalog_teachings_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year_position: int = DEFAULT_YEAR_POSITION,
) -> DataFrame:
    """Export the teachings and modules of one enrolment year as CSV, including error rows.

    Appends new rows to ``teachings_csv``, which is partitioned by year, and publishes a new version
    of ``course_counts`` with the link, record and error counts per course. Links are traversed
    first, so that only reachable teaching pages are re-read and flattened.
    """
    output_dir = output_dir or create_scratch_folder(spark, "teachings")
    sites, captures = read_crawl(spark, data_dir)
    pages = build_page_index(captures, *catalog.TEACHING_LINK_FACTS)
    links = catalog.get_teaching_links_for_year(sites, pages, year_position)
    capture_files = CaptureFiles.of_crawl(spark, data_dir)
    records = materialize(catalog.get_linked_records(links, capture_files), "records")
    table_options = {
        "file_format": "csv",
        "headings": FIELD_HEADINGS,
        "partition_by": ["year"],
    }
    teachings = catalog.build_teaching_table(links, records, "year")
    table = Table.like(teachings, f"{output_dir}/teachings_csv", **table_options)
    n_written = table.append_new(teachings, TEACHING_KEY)
    log.info("%d teachings written to %s", n_written, table.path)

    counts = catalog.count_per_course(links, records.filter("record.title IS NOT NULL"))
    publish(counts, f"{output_dir}/course_counts")
    return table.read().drop("year")


def _archive_exported_lines(lines: DataFrame, path: str) -> tuple[BucketedTable, int]:
    """Append the latest line of each unarchived teaching; return the table and the rows added."""
    columns = "site_id", *TEACHING_COLUMNS, F.lit("stored").alias("origin")
    table = BucketedTable.like(lines.select(*columns), path, key=TEACHING_KEY)
    if (
        table.exists()
    ):  # Prefilter by key to avoid reshuffling the text of archived courses
        new_keys = table.lacking(lines.select(*TEACHING_KEY).distinct())
        lines = apply_bloom_filter(lines, materialize(new_keys, "unseen"), "id_corso")
    latest_lines = latest(lines, TEACHING_KEY, WRITE_ORDER).select(*columns)
    return table, table.append_new(latest_lines)


def catalog_incremental_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year_position: int = DEFAULT_YEAR_POSITION,
) -> DataFrame:
    """Append a new crawl's teachings to those of earlier runs, without updating existing rows.

    ``teaching_archive`` is seeded with the latest line that those runs exported for each teaching.
    Only the pages of teachings missing from it are flattened. The archive is bucketed by key, so
    only the crawl side of the join is shuffled.
    """
    output_dir = output_dir or create_scratch_folder(spark, "archive")
    lines = read_teaching_lines(spark, data_dir)
    table, n_seeded = _archive_exported_lines(lines, f"{output_dir}/teaching_archive")

    sites, captures = read_crawl(spark, data_dir)
    pages = build_page_index(captures, *catalog.TEACHING_LINK_FACTS)
    links = catalog.get_teaching_links_for_year(sites, pages, year_position)
    new_links = materialize(table.lacking(links), "teaching-links")
    with limit_page_batch_size(spark):
        records = catalog.get_linked_records(
            new_links, CaptureFiles.of_crawl(spark, data_dir)
        )
        new_teachings = catalog.build_teaching_table(new_links, records)
        n_new = table.append(new_teachings.withColumn("origin", F.lit("new")))
    log.info(
        "%d exported and %d new teachings added to %s", n_seeded, n_new, table.path
    )
    is_error = F.col("error").isNotNull().alias("is_error")
    return table.read().select(
        *TEACHING_KEY, "origin", "id_insegnamento", "title", "cfu", is_error
    )
