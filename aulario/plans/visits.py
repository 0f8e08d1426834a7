"""Single-step traversal of current-layout sites, used to process changes incrementally.

A visit is a ``url`` that a site's traversal reaches at some ``level``. Its ``context`` is the
enrolment year down to the course page, and the course id below it. ``n_paths`` counts the link
paths that lead to the visit. Steps are linear in that count, so a delta is a multiset of visits,
with negative counts for removed paths, and is traversed like any other set of visits.
"""

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.extract import course, navigation
from aulario.functions.ids import course_id
from aulario.plans.walk import year_view_url

Level = IntEnum("Level", "HOME YEAR DEPARTMENT COURSE LIST GATED_CARD TEACHING")

VISIT_KEY = ("site_id", "level", "context", "url")
# The page facts that the traversal needs at each non-terminal level.
STEP_FACTS = {
    Level.HOME: [navigation.years],
    Level.YEAR: [navigation.department_urls],
    Level.DEPARTMENT: [navigation.department_name, navigation.course_urls],
    Level.COURSE: [course.course_page],
    Level.LIST: [navigation.cards],
    Level.GATED_CARD: [navigation.modules],
}


def get_seed_visits(sites: DataFrame) -> DataFrame:
    """Return the initial home page visit for each current-layout site."""
    seed_exprs = (
        f"{Level.HOME} AS level",
        "'' AS context",
        "home_url AS url",
        "1L AS n_paths",
    )
    return sites.filter("layout = 'cards'").selectExpr("site_id", *seed_exprs)


def filter_by_level(visits: DataFrame, level: Level) -> DataFrame:
    """Return the visits at the given level."""
    return visits.filter(F.col("level") == level.value)


def _visit_struct(level: int, url: Column, context: Column | None = None) -> Column:
    context = F.col("context") if context is None else context
    return F.struct(
        F.lit(int(level)).alias("level"), context.alias("context"), url.alias("url")
    )


def next_visits(level: Level, page: Column) -> Column:
    """Return an array of a visit's successors, given its page facts (null if the page is missing)."""

    def child_visits(urls: Column) -> Column:
        return F.transform(urls, lambda url: _visit_struct(level + 1, url))

    def year_visit(option: Column, position: Column) -> Column:
        return _visit_struct(
            Level.YEAR, year_view_url(F.col("url"), position), option["label"]
        )

    def card_visit(card: Column) -> Column:
        gated, direct = (
            _visit_struct(target, card["card_url"])
            for target in (Level.GATED_CARD, Level.TEACHING)
        )
        return F.when(card["gated"], gated).otherwise(direct)

    match level:
        case Level.HOME:
            return F.transform(page["years"], year_visit)
        case Level.YEAR:
            return child_visits(page["department_urls"])
        case Level.DEPARTMENT:
            return F.when(
                page["department_name"].isNotNull(), child_visits(page["course_urls"])
            )
        case Level.COURSE:
            course_page = page["course_page"]
            course_context = course_id(course_page["heading"], F.col("context"))
            list_visits = F.array(
                _visit_struct(Level.LIST, course_page["list_url"], course_context)
            )
            return F.when(course_page["has_accordion"], list_visits)
        case Level.LIST:
            return F.transform(page["cards"], card_visit)
        case Level.GATED_CARD:
            return child_visits(F.coalesce(page["modules"]["urls"], F.array("url")))
    raise ValueError(f"the walk ends at {level.name}")


def next_visits_for_any_level(page: Column) -> Column:
    """Apply ``next_visits`` according to each row's ``level`` column."""
    cases = (
        F.when(F.col("level") == level.value, next_visits(level, page))
        for level in STEP_FACTS
    )
    return F.coalesce(*cases)


def explode_pages_by_level(pages: DataFrame) -> DataFrame:
    """Return one row per page and ``level`` where ``next_visits`` may differ from a missing page's."""
    level_conditions = {
        Level.HOME: F.size("years") > 0,
        Level.YEAR: F.size("department_urls") > 0,
        Level.DEPARTMENT: F.isnotnull("department_name"),
        Level.COURSE: F.isnotnull("course_page"),
        Level.LIST: F.size("cards") > 0,
        Level.GATED_CARD: F.isnotnull("modules"),
    }
    levels = F.array(
        *(F.when(level_conditions[level], level.value) for level in STEP_FACTS)
    )
    return pages.withColumn("level", F.explode(levels)).filter("level IS NOT NULL")


def step(visits: DataFrame, successors: Column, sign: int | Column = 1) -> DataFrame:
    """Explode each visit into its ``successors``, multiplying ``n_paths`` by ``sign``."""
    signed_paths = (sign * F.col("n_paths")).alias("n_paths")
    return visits.select("site_id", F.inline(successors), signed_paths).filter(
        "url IS NOT NULL"
    )


def consolidate_visits(visits: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum ``n_paths`` by visit key and ``extra_keys``, dropping visits whose total is zero."""
    totals = visits.groupBy(*VISIT_KEY, *extra_keys).agg(
        F.sum("n_paths").alias("n_paths")
    )
    return totals.filter("n_paths != 0")
