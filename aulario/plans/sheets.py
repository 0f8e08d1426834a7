"""Queries over legacy sheets, where parent-child relationships are implied only by row order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.fields import FIELDS, UNKNOWN_ERROR
from aulario.functions.arrays import get_last_value, deduplicate_keep_last
from aulario.functions.sections import expand_field_columns, best_field_values
from aulario.operators.joins import disable_broadcast
from aulario.operators.ordered import (
    last_non_null_value,
    running_sum,
    with_running_aggregates,
)
from aulario.operators.project import with_columns_evaluated_once
from aulario.sources.tables import read_table

# Column to forward-fill -> kind of the marker row that supplies its value.
MARKERS = {
    "anno_immatricolazione": "year",
    "dipartimento": "department",
    "id_corso": "course",
}


def forward_fill_markers(
    marker_log: DataFrame, markers: Mapping[str, str] = MARKERS
) -> DataFrame:
    """Deduplicate rows and forward-fill the ``val`` of each marker kind, from the marker row on."""
    # Wrap val in a struct so that a marker with a null val still overrides earlier markers.
    last_markers = {
        column: last_non_null_value(F.when(F.col("kind") == kind, F.struct("val")))
        for column, kind in markers.items()
    }
    filled = with_running_aggregates(
        marker_log.dropDuplicates(["log_id", "seq"]),
        ["log_id"],
        ["seq"],
        **last_markers,
    )
    return filled.withColumns({column: F.col(column)["val"] for column in markers})


def marker_fill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return course and teaching rows with their year, department and course forward-filled."""
    marker_log = read_table(spark, data_dir, "marker_log").drop("cells")
    return forward_fill_markers(marker_log).filter(
        F.col("kind").isin("course", "teaching", "no_data")
    )


def sheet_column_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's columns with their first-seen position and non-null row count."""
    columns = (
        read_table(spark, data_dir, "marker_log")
        .select("log_id", "seq", "kind", F.posexplode("cells").alias("pos", "cell"))
        .filter("cell.label IS NOT NULL")
        .groupBy("log_id", F.col("cell.label").alias("label"))
        .agg(
            F.min(F.struct("seq", "pos", F.col("kind").alias("first_kind"))).alias(
                "first"
            ),
            F.count_distinct(F.when(F.isnotnull("cell.val"), F.col("seq"))).alias(
                "n_filled"
            ),
        )
        .select("log_id", "label", "first.*", "n_filled")
    )
    numbered = with_running_aggregates(
        columns, ["log_id"], ["seq", "pos"], nth=running_sum(F.lit(1))
    )
    column_pos = (F.col("nth") - 1).cast("int").alias("column_pos")
    return numbered.select("log_id", "label", column_pos, "first_kind", "n_filled")


def teachings_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the teaching and error records from the current exports and the legacy sheets."""
    current = read_table(spark, data_dir, "teaching_exports").select(
        F.lit("current").alias("origin"),
        F.col("run_id").alias("source_id"),
        F.col("row_id").alias("line_no"),
        *("id_insegnamento", "id_corso", "title", "source_url", *FIELDS, "error"),
    )
    marker_log = read_table(spark, data_dir, "marker_log")
    row_key = ["log_id", "seq"]
    is_record = F.col("kind").isin("teaching", "no_data")
    # Drop cells before the ordered scan so that they are shuffled only once.
    courses = forward_fill_markers(
        marker_log.drop("cells"), {"id_corso": "course"}
    ).select(*row_key, "id_corso")
    records = disable_broadcast(
        marker_log.filter(is_record).dropDuplicates(row_key)
    ).join(courses, row_key)
    is_error = F.col("kind") == "no_data"
    cells = F.col("cells")
    legacy = with_columns_evaluated_once(
        records,
        fields=F.when(~is_error, best_field_values(deduplicate_keep_last(cells))),
    ).select(
        F.lit("legacy").alias("origin"),
        F.col("log_id").alias("source_id"),
        F.col("seq").alias("line_no"),
        F.when(~is_error, F.col("val")).alias("id_insegnamento"),
        "id_corso",
        F.when(~is_error, get_last_value(cells, "titolo_insegnamento")).alias("title"),
        F.when(is_error, F.col("val")).alias("source_url"),
        *expand_field_columns("fields"),
        F.when(
            is_error, F.coalesce(get_last_value(cells, "motivo"), F.lit(UNKNOWN_ERROR))
        ).alias("error"),
    )
    return current.unionByName(legacy)
