"""Build the course and teaching tables by traversing the current-layout catalogues."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.extract import course, teaching
from aulario.extract.facts import current_pages, build_page_index
from aulario.functions.arrays import pair, pairs_or_empty
from aulario.functions.urls import address
from aulario.operators.dedupe import get_earliest_records
from aulario.plans import walk
from aulario.plans.exports import COURSE, COURSE_KEY
from aulario.plans.teachings import TEACHING_COLUMNS, look_up_records
from aulario.sources.captures import CaptureFiles
from aulario.sources.folders import materialize
from aulario.sources.tables import read_crawl

DEFAULT_YEAR_POSITION = 2

# Facts that the page index must include to build each table.
COURSE_DETAILS = (course.general_info, course.programme)
COURSE_TABLE_FACTS = (*walk.COURSE_FACTS, *COURSE_DETAILS)
TEACHING_LINK_FACTS = (*walk.COURSE_FACTS, *walk.CARD_FACTS)
TEACHING_TABLE_FACTS = (*TEACHING_LINK_FACTS, teaching.record)


def get_department_links(
    sites: DataFrame, pages: DataFrame, year_positions: Sequence[int] | None = None
) -> DataFrame:
    """Return the department links of current-layout sites for the given years (default: all)."""
    years = walk.walk_years(sites.filter("layout = 'cards'"), pages)
    if year_positions is not None:
        years = years.filter(F.col("year_pos").isin(*year_positions))
    return walk.walk_departments(years, pages)


def build_course_table(courses: DataFrame) -> DataFrame:
    """Build one record per site, course and department, using the first link to it."""
    attrs = F.transform(
        "general_info",
        lambda item: pair(F.concat(F.lit("corso_"), item["label"]), item["val"]),
    )
    path_cols = walk.COURSE_PATH[1:]
    records = courses.filter("status = 'ok'").select(
        *COURSE_KEY,
        *path_cols,
        "titolo_corso",
        "anno_immatricolazione",
        pairs_or_empty(attrs).alias("attrs"),
        "programme.*",
    )
    return get_earliest_records(records, COURSE_KEY, path_cols).drop(*path_cols)


def teaching_links(courses: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each course's distinct teaching URLs, with the number of link paths to each.

    Duplicate links to a course are aggregated before the join to avoid fanning out its teachings.
    ``year`` is the first four-digit number in the course's enrolment year, or 0. It is parsed from
    the same text that is hashed into the course id, so each id has exactly one year.
    """
    year_label = F.substring_index("anno_immatricolazione", "|", -1)
    year = F.coalesce(
        F.regexp_substr(year_label, F.lit("[0-9]{4}")).cast("int"), F.lit(0)
    )
    list_counts = (
        courses.filter("status = 'ok'")
        .groupBy(*COURSE, year.alias("year"), "list_url")
        .count()
    )
    links = (
        walk.join_linked_pages(
            list_counts, "list_url", walk.get_card_teachings(pages), "inner"
        )
        .groupBy(*COURSE, F.col("teaching_url").alias("source_url"))
        .agg(F.sum("count").alias("n_links"), F.min("year").alias("year"))
    )
    return materialize(links, "teaching-links")


def get_teaching_links_for_year(
    sites: DataFrame, pages: DataFrame, year_position: int
) -> DataFrame:
    """Return ``teaching_links`` for all courses in one enrolment year."""
    departments = get_department_links(sites, pages, [year_position])
    return teaching_links(walk.walk_courses(departments, pages), pages)


def get_linked_records(links: DataFrame, captures: CaptureFiles) -> DataFrame:
    """Return the current linked pages with their teaching records, skipping unrelated files."""
    linked_urls = links.select(address(F.col("source_url")).alias("url"))
    return current_pages(captures.with_current(linked_urls), teaching.record)


def build_teaching_table(
    links: DataFrame, pages: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build one flat record or error row per site, course and teaching URL, plus ``extra_cols``."""
    return look_up_records(links, pages, COURSE).select(
        "site_id", *TEACHING_COLUMNS, *extra_cols
    )


def count_per_course(links: DataFrame, usable_pages: DataFrame) -> DataFrame:
    """Count each course's teaching links and the records and error rows they resolve to."""
    return (
        walk.join_linked_pages(
            links, "source_url", usable_pages.select("url", "page_id"), spread_by=COURSE
        )
        .groupBy(*COURSE)
        .agg(
            F.sum("n_links").alias("n_links"),
            F.count("page_id").alias("n_records"),
            F.count_if(F.col("page_id").isNull()).alias("n_errors"),
        )
    )


def course_teaching_counts(
    spark: SparkSession, data_dir: str, year_position: int = DEFAULT_YEAR_POSITION
) -> DataFrame:
    """Count one year's links, records and errors per course to size an export without running it."""
    sites, captures = read_crawl(spark, data_dir)
    pages = build_page_index(captures, *TEACHING_LINK_FACTS, teaching.is_usable)
    links = get_teaching_links_for_year(sites, pages, year_position)
    return count_per_course(links, pages.filter("is_usable"))
