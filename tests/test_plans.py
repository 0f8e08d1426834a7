"""Test the physical plan properties that determine how the queries scale."""

import re

import pytest
from pyspark.sql import functions as F

from aulario.extract import teaching
from aulario.extract.facts import filter_captures_with_fact, current_pages
from aulario.operators.joins import salted_join
from aulario.plans import exports, history, sections, walk
from aulario.plans.catalog import TEACHING_TABLE_FACTS
from aulario.queries import QUERIES
from aulario.session import overridden
from aulario.sources.folders import materialize
from aulario.sources.tables import ensure_min_partitions, read_table
from tests.support import assert_same_rows, get_executed_plan, count_shuffles


def test_html_is_parsed_once_in_the_scan_stage(spark, awkward_dir):
    captures_df = read_table(spark, awkward_dir, "catalog_pages")
    for df in (
        current_pages(captures_df, *TEACHING_TABLE_FACTS),
        filter_captures_with_fact(captures_df, teaching.record),
    ):
        plan = get_executed_plan(df)
        operators = re.findall(r"\b(Exchange|\w+EvalPython|FileScan) ", plan)
        assert operators == [
            "Exchange",
            "ArrowEvalPython",
            "ArrowEvalPython",
            "FileScan",
        ]
        assert re.findall(r"EvalPython \[(\w+)", plan) == ["nest_pages", "is_latest"]
        assert not re.search("EvalPython .*html#", plan)
        assert (
            plan.count("(?i:CFU)") == plan.count("<!(?=--)") == 1
            and "from_json" not in plan
        )


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_min_partitions(df) is df


def test_flatten_sections_uses_no_shuffle_or_python_udf(spark, awkward_dir):
    plan = get_executed_plan(
        sections.flatten_sections(read_table(spark, awkward_dir, "section_sets"))
    )
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [exports.flush_report, exports.credits_rollup, exports.course_teachings_join],
)
def test_reports_prune_long_text_columns(spark, awkward_dir, query):
    assert "contenuti" not in get_executed_plan(query(spark, awkward_dir))


def test_long_text_columns_are_not_auto_broadcast(spark, awkward_dir):
    plan = get_executed_plan(history.teaching_history(spark, awkward_dir))
    assert re.findall(r"(\w+Join) .*, Inner", plan) == ["SortMergeJoin"]
    small_df = spark.range(10).withColumn("key", F.col("id") % 2)
    plan = get_executed_plan(
        salted_join(small_df, small_df.select("key"), ["key"], ["id"], "inner")
    )
    assert re.findall(r"(\w+Join) .*, Inner", plan) == ["SortMergeJoin"]


def test_aqe_splits_skewed_partition_for_heavily_linked_page(spark):
    url = F.when(F.col("id") % 2 == 0, "7").otherwise(F.col("id").cast("string"))
    links_df = spark.range(200_000, numPartitions=8).withColumn("link", url)
    pages_df = materialize(
        spark.range(1000).selectExpr("string(id) AS url", "id AS page_id"), "test"
    )
    large_table_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with overridden(spark, large_table_settings):
        joined_df = walk.join_linked_pages(links_df, "link", pages_df)
        joined_df.toArrow()
        assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    "name", ["marker_fill_down", "module_closure", "course_sharing_groups"]
)
def test_results_survive_executor_loss(spark, awkward_dir, name):
    df = QUERIES[name](spark, awkward_dir)
    expected = df.collect()
    context = spark.sparkContext._jsc
    assert context.getPersistentRDDs().isEmpty()
    for executor in context.sc().env().blockManager().master().getStorageStatus():
        executor_id = executor.blockManagerId().executorId()
        context.sc().env().mapOutputTracker().removeOutputsOnExecutor(executor_id)
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("attempt_resolve", 3),
        ("course_teachings_join", 4),
    ],
)
def test_salted_lookups_detect_hot_keys_without_extra_shuffles(
    spark, sample_dir, name, most
):
    assert (
        count_shuffles(spark, lambda: QUERIES[name](spark, sample_dir).toArrow())
        <= most
    )


@pytest.mark.parametrize(("query_name", "wide"), [("legacy_catalog_sheet", "cells")])
def test_running_aggregates_exclude_wide_columns(result, wide):
    (partition_id_line,) = (
        line for line in result.plan.splitlines() if "SPARK_PARTITION_ID()" in line
    )
    assert f"{wide}#" not in partition_id_line


@pytest.mark.parametrize("query_name", ["courses_without_teachings"])
def test_courses_with_null_list_url_bypass_joins(result):
    join_plan, null_plan = result.plan.rsplit("Union", 1)[1].split("no_tab", 1)
    assert (
        "IsNotNull(list_url)" in join_plan
        and "IsNull(list_url)" in null_plan
        and "Join" not in null_plan
    )


@pytest.mark.parametrize("query_name", QUERIES)
def test_no_cross_joins_or_row_at_a_time_python_udfs(result):
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", result.plan)


@pytest.mark.parametrize("query_name", QUERIES)
def test_hot_key_sampling_reads_only_materialized_data(result):
    assert not [plan for plan in result.sampled if "Exchange" in plan]
