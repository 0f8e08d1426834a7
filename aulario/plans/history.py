"""Change history of teachings across runs and of course offerings across years."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulario.fields import FIELDS
from aulario.functions.arrays import constant_array
from aulario.functions.text import heading_code, strip
from aulario.operators.dedupe import latest
from aulario.operators.joins import disable_broadcast, apply_bloom_filter, salted_join
from aulario.operators.ordered import (
    running_sum,
    with_running_aggregates,
    previous_non_null_value,
)
from aulario.plans.exports import (
    COURSE,
    TEACHING_KEY,
    WRITE_ORDER,
    read_course_lines,
    read_teaching_lines,
)
from aulario.sources.folders import materialize

_TRACKED_COLUMNS = sorted(["title", *FIELDS])


def _versions(lines: DataFrame) -> DataFrame:
    """Return each version's first line, numbered, with the previous ``row_id`` in ``replaces``."""
    digests = lines.withColumn("digest", F.unhex(F.sha2(F.to_json("vals"), 256))).drop(
        "vals"
    )
    deduplicated = latest(digests, [*TEACHING_KEY, "written_at"], ["row_id"])
    version_starts = (
        with_running_aggregates(
            deduplicated,
            TEACHING_KEY,
            ["written_at"],
            before=previous_non_null_value(F.col("digest")),
        )
        .filter("NOT digest <=> before")
        .select(*TEACHING_KEY, "row_id", F.col("written_at").alias("valid_from"))
    )
    running_aggs = {
        "version_no": running_sum(F.lit(1)),
        "replaces": previous_non_null_value(F.col("row_id")),
    }
    return with_running_aggregates(
        version_starts, TEACHING_KEY, ["valid_from"], **running_aggs
    )


def _find_changed_columns(successors: DataFrame, lines: DataFrame) -> DataFrame:
    compared_rows = successors.select(
        F.col("row_id").alias("successor"),
        F.posexplode(F.array("replaces", "row_id")).alias("side", "row_id"),
    )
    changed_columns = F.filter(
        constant_array(_TRACKED_COLUMNS),
        lambda _, i: ~F.get("old", i).eqNullSafe(F.get("new", i)),
    )
    return (
        compared_rows.join(
            disable_broadcast(apply_bloom_filter(lines, compared_rows, "row_id")),
            "row_id",
        )
        .groupBy("successor")
        .agg(
            F.min_by("vals", "side").alias("old"), F.max_by("vals", "side").alias("new")
        )
        .select(F.col("successor").alias("row_id"), changed_columns.alias("changed"))
    )


def teaching_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each teaching's versions with validity intervals and changed columns (SCD Type 2).

    Changes are detected on SHA-256 digests, which keeps long text columns out of the ordered scans.
    The full values are joined back only to compare consecutive versions.
    """
    lines = read_teaching_lines(spark, data_dir).filter("error IS NULL")
    lines = lines.select(
        *TEACHING_KEY, *WRITE_ORDER, F.array(*_TRACKED_COLUMNS).alias("vals")
    )
    versions = materialize(_versions(lines), "versions")
    successors = versions.filter("replaces IS NOT NULL")
    version_ends = successors.select("replaces", "valid_from").toDF(
        "row_id", "valid_to"
    )
    return (
        versions.join(_find_changed_columns(successors, lines), "row_id", "left")
        .join(version_ends, "row_id", "left")
        .select(
            *TEACHING_KEY,
            F.col("version_no").cast("int"),
            "row_id",
            "valid_from",
            "valid_to",
            F.coalesce("changed", F.array()).alias("changed"),
        )
    )


def offer_year_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the teachings each course added, dropped and kept since its previous enrolment year.

    Course ids change every year, so courses are matched across years by the code in their title.
    """
    course_key = ["site_id", "code"]
    year_col = "anno_immatricolazione"
    course_ids = (
        read_course_lines(spark, data_dir)
        .dropna(subset=["titolo_corso", year_col])
        .select(
            *COURSE, strip(heading_code(F.col("titolo_corso"))).alias("code"), year_col
        )
        .distinct()
    )
    # Each window partition has one row per year label, regardless of the course's line count.
    year_window = Window.partitionBy(*course_key).orderBy(year_col)
    editions = (
        course_ids.select(*course_key, year_col)
        .distinct()
        .withColumn("previous_year", F.lag(year_col).over(year_window))
        .withColumn("next_year", F.lead(year_col).over(year_window))
    )
    teachings = read_teaching_lines(spark, data_dir).filter("error IS NULL")
    offerings = salted_join(
        teachings.select(*COURSE, "id_insegnamento").distinct(),
        course_ids.join(editions, [*course_key, year_col]),
        COURSE,
        ["id_insegnamento"],
        "inner",
        like=teachings,
    )
    # Emit each teaching twice: for its own year, and as the comparison baseline for the next year.
    year_entries = F.array(
        F.struct(F.col(year_col), F.lit(True).alias("own")),
        F.struct(F.col("next_year").alias(year_col), F.lit(False).alias("own")),
    )
    counts = (
        offerings.select(*course_key, "id_insegnamento", F.inline(year_entries))
        .groupBy(*course_key, year_col, "id_insegnamento")
        .agg(F.bool_or("own").alias("now"), F.bool_or(~F.col("own")).alias("before"))
        .groupBy(*course_key, year_col)
        .agg(
            F.count_if(~F.col("before")).alias("n_added"),
            F.count_if(~F.col("now")).alias("n_dropped"),
            F.count_if(F.col("now") & F.col("before")).alias("n_kept"),
        )
    )
    later_editions = editions.filter("previous_year IS NOT NULL").drop("next_year")
    return later_editions.join(counts, [*course_key, year_col], "left").fillna(0)
