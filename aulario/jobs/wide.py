"""Build the wide course table, with one column per distinct attribute label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.functions.arrays import constant_array
from aulario.operators.dedupe import latest
from aulario.operators.wide import (
    unpivot_non_empty_cells,
    map_columns_to_labels,
    spread,
)
from aulario.plans.exports import COURSE_KEY, WRITE_ORDER, read_course_lines
from aulario.sources.folders import create_scratch_folder, materialize
from aulario.sources.outputs import publish


def pivot_courses(courses: DataFrame) -> DataFrame:
    """Pivot ``attrs`` into columns after the fixed ones, storing each exact label as metadata."""
    labels = map_columns_to_labels(courses, "attrs")
    label_columns = (
        F.col(name).alias(name, metadata={"label": label})
        for name, label in labels.items()
    )
    return spread(courses, "attrs", labels).select(
        *courses.drop("attrs").columns, *label_columns
    )


def describe_attributes(wide_df: DataFrame) -> DataFrame:
    """Profile each attribute column: its label and its non-empty, distinct and total counts."""
    labels = {
        f.name: f.metadata["label"] for f in wide_df.schema if "label" in f.metadata
    }
    value_counts = (
        unpivot_non_empty_cells(wide_df, labels)
        .groupBy("label")
        .agg(F.count("*").alias("n_filled"), F.count_distinct("val").alias("n_values"))
    )
    row_counts = wide_df.agg(F.count("*").alias("n_rows")).withColumn(
        "label", F.explode(constant_array(labels.values()))
    )
    profile = row_counts.join(value_counts, "label", "left").fillna(0)
    return profile.select("label", "n_filled", "n_values", "n_rows")


def course_wide_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest record of each course to ``courses_wide`` and profile its label columns."""
    output_dir = output_dir or create_scratch_folder(spark, "courses-wide")
    lines = read_course_lines(spark, data_dir).drop("run_id", "flush_no")
    courses = materialize(
        latest(lines, COURSE_KEY, WRITE_ORDER).drop(*WRITE_ORDER), "courses"
    )
    return describe_attributes(
        publish(pivot_courses(courses), f"{output_dir}/courses_wide")
    )
