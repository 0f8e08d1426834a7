"""Resumable, batched backfill of all enrolment years."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.extract.facts import current_pages
from aulario.plans import catalog, walk
from aulario.plans.exports import COURSE, COURSE_KEY, TEACHING_KEY
from aulario.sources.folders import create_scratch_folder, materialize
from aulario.sources.outputs import BucketedTable, Table, VersionedTable
from aulario.sources.tables import read_crawl, read_table

log = logging.getLogger(__name__)


def _input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Hash the sites and capture metadata to detect input changes, without reading the HTML."""
    site_hashes = read_table(spark, data_dir, "catalog_sites").select(F.xxhash64("*"))
    capture_hashes = (
        read_table(spark, data_dir, "catalog_pages")
        .drop("html")
        .select(F.xxhash64("*"))
    )
    hashes = site_hashes.union(capture_hashes).toDF("row")
    return (
        f"INPUT-{hashes.agg(F.sum(F.col('row').cast('decimal(28)'))).first()[0] or 0}"
    )


def _load_or_build_page_index(
    captures: DataFrame, path: str, fingerprint: str
) -> DataFrame:
    """Return the page index for this input, stored so that restarts skip parsing, the costliest step."""
    pages = current_pages(
        captures, *catalog.COURSE_TABLE_FACTS, *catalog.TEACHING_TABLE_FACTS
    )
    versioned_table = VersionedTable(Table.like(pages, path))
    if not (index := versioned_table.current()).is_marked(fingerprint):
        index = versioned_table.upcoming()
        index.append(pages)
        index.mark(fingerprint)
    return index.read()


def _backfill_years(
    sites: DataFrame, pages: DataFrame, years: list[int], output_dir: str
) -> None:
    departments = catalog.get_department_links(sites, pages, years)
    links = materialize(
        walk.walk_courses(departments, pages, *catalog.COURSE_DETAILS), "courses"
    )
    courses = catalog.build_course_table(links)
    teachings = catalog.build_teaching_table(
        catalog.teaching_links(links, pages), pages
    )
    outputs = ("courses", courses, COURSE_KEY), ("teachings", teachings, TEACHING_KEY)
    for name, df, key in outputs:
        table = BucketedTable.like(df, f"{output_dir}/{name}", key=key)
        log.info(
            "years %s: %d %s added",
            years,
            table.append_new(materialize(df, name)),
            name,
        )


def load_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    year_positions: Sequence[int] | None = None,
    stop_after: int | None = None,
    years_per_step: int = 5,
) -> list[int]:
    """Load the pending year positions (default: all) and return the ones loaded.

    Writes ``courses`` and ``teachings``. Each batch of years is checkpointed in
    ``backfill/finished`` after its rows are written, and writes are idempotent by key, so the job
    can be killed at any point and repeats at most one batch. ``stop_after`` stops it cleanly after
    that many years.

    A checkpoint is valid for one input fingerprint only. When sites or captures change, the year is
    reprocessed and its missing rows are appended. Existing rows are never updated.
    """
    sites, captures = read_crawl(spark, data_dir)
    fingerprint = _input_fingerprint(spark, data_dir)
    pages = _load_or_build_page_index(
        captures, f"{output_dir}/backfill/pages", fingerprint
    )
    years = walk.walk_years(sites.filter("layout = 'cards'"), pages).select("year_pos")
    if year_positions is not None:
        years = years.filter(F.col("year_pos").isin(*year_positions))
    years = years.withColumn("source", F.lit(fingerprint))
    checkpoint_table = Table.like(years, f"{output_dir}/backfill/finished")
    years = checkpoint_table.lacking(years, years.columns)
    # Safe to collect: the positions are bounded by the longest year drop-down on any home page.
    pending = sorted(row.year_pos for row in years.distinct().collect())[:stop_after]
    if not pending and not checkpoint_table.exists():
        _backfill_years(
            sites, pages, [], output_dir
        )  # Readers expect the tables, even if empty

    for start in range(0, len(pending), years_per_step):
        batch = pending[start : start + years_per_step]
        _backfill_years(sites, pages, batch, output_dir)
        completed = spark.sql(
            "SELECT explode(:step) AS year_pos", {"step": F.lit(batch)}
        )
        checkpoint_table.append(completed.withColumn("source", F.lit(fingerprint)))
    return pending


def stored_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count stored courses, teachings and error rows per site, enrolment year and department."""
    course_counts = (
        spark.read.parquet(f"{output_dir}/teachings")
        .groupBy(*COURSE)
        .agg(
            F.count_if(F.isnull("error")).alias("good"),
            F.count("error").alias("failed"),
        )
    )
    return (
        spark.read.parquet(f"{output_dir}/courses")
        .join(course_counts, list(COURSE), "left")
        .groupBy("site_id", "anno_immatricolazione", "dipartimento")
        .agg(
            F.count("*").alias("n_courses"),
            F.sum("good").alias("n_teachings"),
            F.sum("failed").alias("n_errors"),
        )
        .fillna(0)
    )


def catalog_backfill_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year_positions: Sequence[int] | None = None,
) -> DataFrame:
    """Backfill one enrolment year as a pilot, then resume with the rest in a second run.

    The two runs share state only through the output directory. Returns the stored totals.
    """
    output_dir = output_dir or create_scratch_folder(spark, "backfill")
    load_years(spark, data_dir, output_dir, year_positions, stop_after=1)
    load_years(spark, data_dir, output_dir, year_positions)
    return stored_totals(spark, output_dir)
