"""Traverse a catalogue's links from year to department, course, teaching and module.

Captures are parsed once into a narrow index of current pages (``build_page_index``), and each
level of the traversal is one join against a few of its columns. Both sides of those joins come
straight from a shuffle, which lets adaptive query execution split skewed partitions. Teaching
pages, which thousands of courses may share, are looked up with a salted join instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.extract import course, navigation
from aulario.extract.facts import Fact, current_pages, build_page_index
from aulario.functions.ids import course_id
from aulario.functions.urls import address
from aulario.operators.joins import disable_broadcast, salted_join
from aulario.sources.folders import materialize
from aulario.sources.tables import read_captures, read_crawl

# The facts that the page index needs for a traversal down to each level.
DEPARTMENT_FACTS = (
    navigation.years,
    navigation.department_urls,
    navigation.department_name,
)
COURSE_FACTS = (*DEPARTMENT_FACTS, navigation.course_urls, course.course_page)
CARD_FACTS = (navigation.cards, navigation.modules)
LIST_FACTS = (navigation.listed_urls, navigation.modules)

COURSE_PATH = ("site_id", "year_pos", "dept_pos", "course_pos")


def join_linked_pages(
    links: DataFrame,
    url_col: str,
    pages: DataFrame,
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join each link to the row of ``pages`` that its ``url_col`` points to.

    Pass ``spread_by`` columns to salt the join when many links may point to the same page.
    """
    links = links.withColumn("_address", address(F.col(url_col)))
    pages = pages.withColumnRenamed("url", "_address")
    if spread_by:
        return salted_join(links, pages, ["_address"], spread_by, how).drop("_address")
    if any("array<" in dtype for _, dtype in (*links.dtypes, *pages.dtypes)):
        pages = disable_broadcast(pages)
    return links.join(pages, "_address", how).drop("_address")


def _select_pages_with_fact(pages: DataFrame, fact: str) -> DataFrame:
    return pages.filter(F.col(fact).isNotNull()).select("url", fact)


def year_view_url(home_url: Column, year_pos: Column) -> Column:
    """Build the URL of one year's department list on a current-layout site."""
    return F.concat(home_url, F.lit("?anno="), year_pos)


def walk_years(sites: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per site and enrolment year, with the URL of that year's department list."""
    preselected = F.greatest(
        F.array_position(F.col("years.marked"), True) - 1, F.lit(0)
    )
    is_selected = F.col("year_pos") == F.col("preselected")
    view_url = F.when(
        F.col("layout") == "cards", year_view_url(F.col("home_url"), F.col("year_pos"))
    ).when((F.col("layout") == "plain") & is_selected, F.col("home_url"))
    return (
        join_linked_pages(
            sites, "home_url", _select_pages_with_fact(pages, "years"), "inner"
        )
        .withColumn("preselected", preselected)
        .select(
            "*", F.posexplode("years.label").alias("year_pos", "anno_immatricolazione")
        )
        .withColumns({"is_selected": is_selected, "view_url": view_url})
        .select(
            "site_id",
            "layout",
            "year_pos",
            "anno_immatricolazione",
            "is_selected",
            "view_url",
        )
    )


def walk_departments(years: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per year-to-department link; ``dipartimento`` is null unless its status is ok."""
    links = join_linked_pages(
        years, "view_url", _select_pages_with_fact(pages, "department_urls"), "inner"
    ).select(
        "site_id",
        "layout",
        "year_pos",
        "anno_immatricolazione",
        F.posexplode("department_urls").alias("dept_pos", "dept_url"),
    )
    department_names = pages.select(
        "url", "page_id", F.col("department_name").alias("dipartimento")
    )
    status = (
        F.when(F.col("page_id").isNull(), "missing")
        .when(F.col("dipartimento").isNull(), "no_heading")
        .otherwise("ok")
    )
    return (
        join_linked_pages(links, "dept_url", department_names)
        .withColumn("status", status)
        .drop("page_id")
    )


def walk_courses(departments: DataFrame, pages: DataFrame, *facts: Fact) -> DataFrame:
    """Return one row per department-to-course link, with its status and any extra ``facts``."""
    valid_departments = departments.filter(F.col("dipartimento").isNotNull()).drop(
        "status"
    )
    links = (
        join_linked_pages(
            valid_departments,
            "dept_url",
            _select_pages_with_fact(pages, "course_urls"),
            "inner",
        )
        .select("*", F.posexplode("course_urls").alias("course_pos", "course_url"))
        .drop("dept_url", "course_urls")
    )
    page = F.col("course_page")
    status = (
        F.when(F.col("page_id").isNull(), "missing")
        .when(page.isNull(), "no_heading")
        .when(~page["has_accordion"], "no_accordion")
        .otherwise("ok")
    )
    heading = F.when(page["has_accordion"], page["heading"])
    derived_columns = {
        "status": status,
        "titolo_corso": heading,
        "id_corso": course_id(heading, F.col("anno_immatricolazione")),
        "list_url": F.when(page["has_accordion"], page["list_url"]),
    }
    target_pages = pages.select(
        "url", "page_id", "course_page", *(fact.name for fact in facts)
    )
    return (
        join_linked_pages(links, "course_url", target_pages)
        .withColumns(derived_columns)
        .drop("course_page")
    )


def count_rejected_links(links: DataFrame, level: str, url_col: str) -> DataFrame:
    """Count the links whose ``status`` is not ok by site, year, target URL and status."""
    return (
        links.filter("status != 'ok'")
        .groupBy("site_id", "year_pos", F.lit(level), url_col, "status")
        .count()
        .toDF("site_id", "year_pos", "level", "url", "reason", "n_links")
    )


def find_broken_links(departments: DataFrame, courses: DataFrame) -> DataFrame:
    """Return the department and course links whose page is missing or lacks a required element."""
    broken_department_links = count_rejected_links(
        departments, "department", "dept_url"
    )
    return broken_department_links.union(
        count_rejected_links(courses, "course", "course_url")
    )


def _walk_all_courses(sites: DataFrame, pages: DataFrame) -> DataFrame:
    return walk_courses(walk_departments(walk_years(sites, pages), pages), pages)


def explode_cards(pages: DataFrame) -> DataFrame:
    """Return one row per card; ``url`` is the URL of the teaching list that contains it."""
    cards = pages.select("url", F.posexplode("cards").alias("card_pos", "card"))
    return cards.select("url", "card_pos", "card.*")


def _expand_split_teachings(
    links: DataFrame, pages: DataFrame, position_col: str, condition: Column
) -> DataFrame:
    """Replace each ``link`` to a split teaching with its module URLs where ``condition`` is true."""
    joined = join_linked_pages(
        links, "link", _select_pages_with_fact(pages, "modules"), spread_by=["url"]
    )
    is_module = F.col("modules").isNotNull() & condition
    target_urls = F.when(is_module, F.col("modules.urls")).otherwise(F.array("link"))
    return joined.select(
        "url",
        position_col,
        F.posexplode(target_urls).alias("module_pos", "teaching_url"),
        is_module.alias("is_module"),
    )


def get_card_teachings(pages: DataFrame) -> DataFrame:
    """Return the URLs to extract per card, expanding modules only if it passes the credit check."""
    links = (
        explode_cards(pages)
        .withColumnRenamed("card_url", "link")
        .filter("link IS NOT NULL")
    )
    return _expand_split_teachings(links, pages, "card_pos", F.col("gated"))


def get_listed_teachings(pages: DataFrame) -> DataFrame:
    """Return the URLs to extract per legacy list link, expanding every split teaching."""
    links = pages.select("url", F.posexplode("listed_urls").alias("link_pos", "link"))
    return _expand_split_teachings(links, pages, "link_pos", F.col("modules.verbatim"))


def year_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue's enrolment years with their URLs, flagging the preselected year."""
    sites, captures = read_crawl(spark, data_dir)
    return walk_years(sites, current_pages(captures, navigation.years)).drop("layout")


def department_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departments per catalogue and year, with names taken from the department pages."""
    sites, captures = read_crawl(spark, data_dir)
    pages = build_page_index(captures, *DEPARTMENT_FACTS)
    return walk_departments(walk_years(sites, pages), pages).select(
        "site_id",
        "year_pos",
        "dept_pos",
        "anno_immatricolazione",
        "dept_url",
        "dipartimento",
    )


def course_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's courses with their validation status, id and teaching list URL."""
    sites, captures = read_crawl(spark, data_dir)
    return _walk_all_courses(sites, build_page_index(captures, *COURSE_FACTS)).select(
        *COURSE_PATH,
        "anno_immatricolazione",
        "dipartimento",
        "course_url",
        "page_id",
        "status",
        "titolo_corso",
        "id_corso",
        "list_url",
    )


def catalog_dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department and course pages that stop a traversal and need a refetch, with reasons."""
    sites, captures = read_crawl(spark, data_dir)
    pages = build_page_index(captures, *COURSE_FACTS)
    departments = walk_departments(walk_years(sites, pages), pages)
    return find_broken_links(departments, walk_courses(departments, pages))


def teaching_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards of every teaching list, flagging those whose credits require a module check."""
    pages = current_pages(read_captures(spark, data_dir), navigation.cards)
    return explode_cards(pages).withColumnRenamed("url", "list_url")


def module_expand_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs to extract per card, expanding modules if the card shows 9 or 12 credits."""
    pages = build_page_index(read_captures(spark, data_dir), *CARD_FACTS)
    return get_card_teachings(pages).withColumnRenamed("url", "list_url")


def module_expand_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs to extract per legacy list link, expanding all split teachings into modules."""
    pages = build_page_index(read_captures(spark, data_dir), *LIST_FACTS)
    return get_listed_teachings(pages).withColumnRenamed("url", "list_url")


def catalog_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every path from year to department, course, teaching and module, for both layouts."""
    sites, captures = read_crawl(spark, data_dir)
    pages = build_page_index(
        captures, *COURSE_FACTS, *CARD_FACTS, navigation.listed_urls
    )
    courses = _walk_all_courses(sites, pages).filter("status = 'ok'")

    def explode_teaching_urls(urls: Column, from_cards: bool) -> DataFrame:
        links = F.posexplode(urls).alias("teaching_pos", "teaching_url")
        return pages.select("url", F.lit(from_cards).alias("carded"), links)

    card_teachings = explode_teaching_urls(F.array_compact("cards.card_url"), True)
    teachings = card_teachings.union(explode_teaching_urls(F.col("listed_urls"), False))
    teaching_modules = (
        join_linked_pages(
            teachings,
            "teaching_url",
            _select_pages_with_fact(pages, "modules"),
            spread_by=["url"],
        )
        .select(
            "*", F.posexplode_outer("modules.urls").alias("module_pos", "module_url")
        )
        .fillna({"module_pos": 0})
    )
    return (
        join_linked_pages(courses, "list_url", teaching_modules, "inner")
        .filter(F.col("carded") == (F.col("layout") == "cards"))
        .select(
            *COURSE_PATH,
            "teaching_pos",
            "module_pos",
            "anno_immatricolazione",
            "dipartimento",
            "id_corso",
            "teaching_url",
            "module_url",
        )
    )


def courses_without_teachings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the courses of current-layout sites that have no reachable teaching, with the reason."""
    sites, captures = read_crawl(spark, data_dir)
    pages = build_page_index(captures, *COURSE_FACTS, *CARD_FACTS)
    courses = _walk_all_courses(sites.filter("layout = 'cards'"), pages).filter(
        "status = 'ok'"
    )
    list_pages = pages.select(
        "url", (F.array_size("cards") > 0).eqNullSafe(True).alias("has_cards")
    )
    reason = (
        F.when(F.col("has_cards").isNull(), "list_missing")
        .when(~F.col("has_cards"), "no_cards")
        .otherwise("no_links")
    )
    columns = *COURSE_PATH, "id_corso", "titolo_corso"
    # Exclude courses without a list URL from the joins to avoid skew on the null join key.
    courses = materialize(courses.select(*columns, "list_url"), "courses")
    with_list = courses.filter("list_url IS NOT NULL")
    unmatched = join_linked_pages(
        with_list, "list_url", get_card_teachings(pages).select("url"), "left_anti"
    )
    with_reason = join_linked_pages(unmatched, "list_url", list_pages).select(
        *columns, reason.alias("reason")
    )
    return with_reason.union(
        courses.filter("list_url IS NULL").select(*columns, F.lit("no_tab"))
    )
