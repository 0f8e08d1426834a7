"""Reports over the course and teaching rows that earlier runs appended to their exports.

Those runs wrote all accumulated results after each department, so most rows are duplicates.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.fields import FIELDS
from aulario.functions.arrays import constant_array
from aulario.functions.text import exported_credits, is_filled, normalize
from aulario.operators.dedupe import latest
from aulario.operators.graph import group_by_shared_item
from aulario.operators.joins import salted_join
from aulario.operators.ordered import running_sum, with_running_aggregates
from aulario.sources.folders import materialize
from aulario.sources.tables import read_table

COURSE = ("site_id", "id_corso")
COURSE_KEY = (*COURSE, "dipartimento")
TEACHING_KEY = (*COURSE, "source_url")
RUN_KEY = ("site_id", "run_id")
WRITE_ORDER = ("written_at", "row_id")


def read_course_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported course rows."""
    return read_table(spark, data_dir, "course_exports")


def read_teaching_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported teaching rows, converting credits back to integers."""
    lines = read_table(spark, data_dir, "teaching_exports")
    return lines.withColumn("cfu", exported_credits(F.col("cfu")))


def _get_latest_lines(
    lines: DataFrame, key: Sequence[str], *columns: str | Column
) -> DataFrame:
    return latest(lines.select(*key, *WRITE_ORDER, *columns), key, WRITE_ORDER).drop(
        *WRITE_ORDER
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]


def course_teachings_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join teachings to their course, department and year, keeping courses without teachings."""
    course_cols = "titolo_corso", "anno_immatricolazione"
    teaching_cols = "id_insegnamento", "title", "cfu", "docente_titolare", "error"
    courses = _get_latest_lines(
        read_course_lines(spark, data_dir), COURSE_KEY, *course_cols
    )
    lines = read_teaching_lines(spark, data_dir)
    teachings = _get_latest_lines(lines, TEACHING_KEY, *teaching_cols)
    joined = salted_join(
        teachings, courses, COURSE, ["source_url"], "right", like=lines
    )
    return joined.select(*COURSE_KEY, "source_url", *course_cols, *teaching_cols)


def credits_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up courses, teachings and credits by department, year, site and overall.

    A course listed by two departments counts in both, but only once at the coarser grains.
    """
    is_valid = F.col("error").isNull()
    course_totals = (
        _get_latest_lines(
            read_teaching_lines(spark, data_dir),
            TEACHING_KEY,
            "cfu",
            is_valid.alias("good"),
        )
        .groupBy(*COURSE)
        .agg(
            F.count_if("good").alias("n_teachings"),
            F.count_if(~F.col("good")).alias("n_errors"),
            F.sum(F.when(F.col("good"), F.col("cfu"))).alias("total_cfu"),
        )
    )
    courses = _get_latest_lines(
        read_course_lines(spark, data_dir), COURSE_KEY, "anno_immatricolazione"
    )
    levels = ["site_id", "anno_immatricolazione", "dipartimento"]
    measures = ["n_teachings", "n_errors", "total_cfu"]
    course_cols = ["course", *measures]
    grain = constant_array(["department", "year", "site", "all"])[
        F.bit_count(F.grouping_id())
    ]
    return (
        courses.join(course_totals, list(COURSE), "left")
        .withColumn("course", F.struct(*COURSE))
        .groupingSets(
            [course_cols + levels[:depth] for depth in range(4)], *course_cols, *levels
        )
        .agg(grain.alias("grain"))
        .groupBy("grain", *levels)
        .agg(F.count("*").alias("n_courses"), *_sum_columns(*measures))
    )


def teacher_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate teachings and credits per site, offering year and teacher.

    Each page is counted once, using its latest error-free row, even if several courses share it.
    Its teachers are the distinct text lines of ``docente_titolare``, or null if there are none.
    ``cfu_share`` splits the credits evenly among them.
    """
    valid_lines = read_teaching_lines(spark, data_dir).filter("error IS NULL")
    page_cols = "anno_di_offerta", "docente_titolare", F.zeroifnull("cfu").alias("cfu")
    teacher_names = F.array_remove(
        F.split(normalize(F.col("docente_titolare")), "\n"), ""
    )
    n_teachers = F.greatest(F.array_size("teachers"), F.lit(1))
    return (
        _get_latest_lines(valid_lines, ["site_id", "source_url"], *page_cols)
        .withColumn("teachers", F.array_distinct(teacher_names))
        .withColumn("teacher", F.explode_outer("teachers"))
        .groupBy("site_id", "anno_di_offerta", "teacher")
        .agg(
            F.count("*").alias("n_teachings"),
            F.count_if(n_teachers > 1).alias("n_shared"),
            F.sum("cfu").alias("total_cfu"),
            F.sum(F.col("cfu") / n_teachers).alias("cfu_share"),
        )
    )


def flush_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows written by each flush of each run, and how many were new to that run."""
    courses = read_course_lines(spark, data_dir)
    teachings = read_teaching_lines(spark, data_dir)
    flush_key = (*RUN_KEY, "flush_no")

    def get_first_flush(lines: DataFrame, *record_key: str) -> DataFrame:
        return lines.groupBy(*RUN_KEY, *record_key).agg(
            F.min("flush_no").alias("flush_no")
        )

    metric_dfs = {
        "n_courses": courses,
        "new_courses": get_first_flush(courses, "id_corso", "dipartimento"),
        "n_teachings": teachings,
        "new_teachings": get_first_flush(teachings, "id_corso", "source_url"),
        "n_errors": teachings.filter("error IS NOT NULL"),
    }
    tagged_dfs = [
        df.select(*flush_key, F.lit(name).alias("tally"))
        for name, df in metric_dfs.items()
    ]
    counts = (F.count_if(F.col("tally") == name).alias(name) for name in metric_dfs)
    return reduce(DataFrame.union, tagged_dfs).groupBy(*flush_key).agg(*counts)


def course_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the teachings collected for each course in a run, with a running total per run."""
    run_course_key = [*RUN_KEY, "id_corso"]
    teaching_counts = (
        read_teaching_lines(spark, data_dir)
        .groupBy(*run_course_key, "source_url")
        .agg(F.bool_and(F.col("error").isNotNull()).alias("failed"))
        .groupBy(*run_course_key)
        .agg(F.count("*").alias("n_teachings"), F.count_if("failed").alias("n_failed"))
    )
    courses = (
        read_course_lines(spark, data_dir)
        .groupBy(*run_course_key)
        .agg(F.min("row_id").alias("row_id"))
        .join(teaching_counts, run_course_key, "left")
        .fillna(0, ["n_teachings", "n_failed"])
    )
    totals = with_running_aggregates(
        courses,
        RUN_KEY,
        ["row_id"],
        course_no=running_sum(F.lit(1)),
        running_total=running_sum(F.col("n_teachings")),
    )
    course_no = F.col("course_no").cast("int")
    return totals.select(
        *run_course_key, course_no, "n_teachings", "n_failed", "running_total"
    )


def teaching_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title-derived teaching ids that map to multiple pages and so cannot be used as keys."""
    return (
        read_teaching_lines(spark, data_dir)
        .filter("error IS NULL")
        .groupBy("id_insegnamento")
        .agg(
            F.min("title").alias("title"),
            F.count_distinct("source_url").alias("n_urls"),
            F.count_distinct(*COURSE).alias("n_courses"),
            F.count_distinct("site_id").alias("n_sites"),
            F.count_distinct("contenuti").alias("n_contents"),
        )
        .filter("n_urls > 1")
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's fill rate per site. A low rate suggests an unrecognized label."""
    valid_lines = read_teaching_lines(spark, data_dir).filter("error IS NULL")
    filled_flags = F.transform(F.array(*FIELDS), is_filled).alias("filled")
    counts = (
        F.expr(f"struct('{field}' AS field, count_if(filled[{position}]) AS n_filled)")
        for position, field in enumerate(FIELDS)
    )
    return (
        _get_latest_lines(valid_lines, TEACHING_KEY, filled_flags)
        .groupBy("site_id")
        .agg(F.count("*").alias("n_teachings"), F.array(*counts).alias("counts"))
        .select("*", F.inline("counts"))
        .select("site_id", "field", "n_teachings", "n_filled")
        .withColumn("fill_rate", F.col("n_filled") / F.col("n_teachings"))
    )


def course_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group courses into connected components linked by shared teaching pages."""
    course_pages = read_teaching_lines(spark, data_dir).select(
        F.struct(*COURSE).alias("node"), F.col("source_url").alias("item")
    )
    members = materialize(group_by_shared_item(course_pages), "groups")
    group_sizes = members.groupBy("root").agg(F.count("*").alias("group_size"))
    return salted_join(members, group_sizes, ["root"], ["node"]).select(
        "node.*",
        F.col("root.site_id").alias("group_site_id"),
        F.col("root.id_corso").alias("group_id_corso"),
        "group_size",
    )
