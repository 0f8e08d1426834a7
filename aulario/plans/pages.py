"""Queries that process each captured page independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.extract import course, document, legacy, teaching
from aulario.extract.facts import (
    extract_capture_facts,
    filter_captures_with_fact,
    current_pages,
    extract_facts,
)
from aulario.functions.arrays import first
from aulario.functions.ids import teaching_id
from aulario.functions.text import course_title, heading_code, teaching_title
from aulario.functions.urls import resolve
from aulario.sources.tables import (
    CAPTURE_ORDER,
    ensure_min_partitions,
    read_captures,
    read_table,
)


def page_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest capture with non-null HTML for each URL, as used by catalogue traversal."""
    candidate = F.when(F.col("html").isNotNull(), F.struct(*CAPTURE_ORDER))
    return (
        read_table(spark, data_dir, "catalog_pages")
        .groupBy("url")
        .agg(
            F.max(candidate).alias("current"),
            F.count_distinct("page_id").alias("n_captures"),
        )
        .filter(F.col("current").isNotNull())
        .select("url", "current.page_id", "current.captured_at", "n_captures")
    )


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture's links with their document position, raw href and absolute URL."""
    return (
        extract_capture_facts(read_captures(spark, data_dir), document.hrefs)
        .select("page_id", "url", F.posexplode("hrefs").alias("link_pos", "href"))
        .withColumn("target_url", resolve(F.col("url"), F.col("href")))
        .drop("url")
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the body text of each capture."""
    texts = extract_capture_facts(read_captures(spark, data_dir), document.body_text)
    return texts.select("page_id", "body_text")


def web_page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the title, id and links of arbitrary web pages, for profiling a new site."""
    pages = ensure_min_partitions(read_table(spark, data_dir, "pages"))
    return extract_facts(pages, document.headline, document.link_urls).select(
        "page_id",
        teaching_id(F.col("headline")).alias("title_id"),
        F.col("headline").alias("title"),
        F.coalesce(F.array_size("link_urls"), F.lit(0)).cast("bigint").alias("n_links"),
        first(F.col("link_urls")).alias("first_link"),
    )


def teaching_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture's title, the selector that matched it, and the derived teaching id."""
    return (
        extract_capture_facts(read_captures(spark, data_dir), teaching.title_match)
        .select("page_id", "title_match.*")
        .withColumn("id_insegnamento", teaching_id(F.col("title")))
    )


def _read_sections_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        filter_captures_with_fact(read_captures(spark, data_dir), teaching.sections)
        .select("page_id", F.posexplode("sections").alias("section_pos", "section"))
        .select("page_id", "section_pos", "section.*")
    )


def page_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sections of teaching pages with their header, entry count and free-text body."""
    n_entries = F.coalesce(F.array_size("entries"), F.lit(0)).alias("n_entries")
    sections = _read_sections_with_position(spark, data_dir)
    return sections.select("page_id", "section_pos", "header", n_entries, "body")


def section_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per label-value pair in the sections of teaching pages."""
    return (
        _read_sections_with_position(spark, data_dir)
        .select("*", F.posexplode("entries").alias("entry_pos", "entry"))
        .select("page_id", "section_pos", "entry_pos", "header", "entry.*")
    )


def positional_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each accordion's labels and values by position, as the legacy layout is parsed."""
    return (
        filter_captures_with_fact(
            read_captures(spark, data_dir), legacy.accordion_pairs
        )
        .select(
            "page_id", F.posexplode("accordion_pairs").alias("accordion_pos", "pairs")
        )
        .select(
            "page_id", "accordion_pos", F.posexplode("pairs").alias("pair_pos", "pair")
        )
        .select("page_id", "accordion_pos", "pair_pos", "pair.*")
    )


def pairing_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values on current pages that positional pairing assigns to the wrong label."""
    pages = current_pages(read_captures(spark, data_dir), legacy.mispaired)
    return pages.select("page_id", F.inline("mispaired"))


def heading_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse code and title from the first (course) and last (teaching) bracketed headings."""
    course_heading = F.element_at("headings", 1)
    teaching_heading = F.element_at("headings", -1)
    return filter_captures_with_fact(
        read_captures(spark, data_dir), legacy.headings
    ).select(
        "page_id",
        heading_code(course_heading).alias("course_code"),
        course_title(course_heading).alias("course_title"),
        heading_code(teaching_heading).alias("teaching_code"),
        teaching_title(teaching_heading).alias("teaching_title"),
    )


def course_general_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the general information of course pages as label-value pairs with their links."""
    return (
        filter_captures_with_fact(read_captures(spark, data_dir), course.general_info)
        .select("page_id", F.posexplode("general_info").alias("attr_pos", "attribute"))
        .select("page_id", "attr_pos", "attribute.*")
    )


def course_programme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course page's programme text or a default, with a flag marking which was used."""
    courses = filter_captures_with_fact(
        read_captures(spark, data_dir), course.programme
    )
    return courses.select("page_id", "programme.*")


def prototype_course_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract course cells by first and last position, for pages with unknown labels."""
    return (
        filter_captures_with_fact(
            read_captures(spark, data_dir), course.positional_cells
        )
        .select("page_id", F.posexplode("positional_cells").alias("cell_pos", "cell"))
        .select("page_id", "cell_pos", "cell.*")
    )
