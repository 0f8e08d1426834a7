"""Test the generic operators against brute-force results, with a hot key in every input."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from aulario.functions.cells import (
    constant_label_dictionary,
    build_label_dictionary,
    pivot_values,
)
from aulario.operators import joins
from aulario.operators.dedupe import get_earliest_records, latest, null_if_superseded
from aulario.operators.graph import breadth_first_search, connected_components
from aulario.operators.joins import (
    broadcast_join_if_small,
    apply_bloom_filter,
    salted_join,
    split_by_bloom_filter,
    with_group_totals,
)
from aulario.operators.ordered import (
    last_non_null_value,
    running_sum,
    with_running_aggregates,
    previous_non_null_value,
)
from aulario.operators.wide import deduplicate_headings, map_columns_to_labels
from aulario.session import overridden
from aulario.sources.folders import materialize
from tests.model.crawl import bfs_distances, grouped
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture
def unmerged(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate large tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings):
        yield


def get_max_partition_fraction(df):
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_latest_and_earliest_keep_whole_rows(spark):
    rows = [(None, 1, 1, "a"), (None, 1, 2, None), ("k", 0, 3, "c")]
    df = spark.createDataFrame(rows, "key string, at int, id int, val string")
    latest_df = latest(df, ["key"], ["at", "id"], F.count("*").alias("n"))
    assert_same_rows(latest_df, [(*rows[1], 2), (*rows[2], 1)])
    assert_same_rows(
        get_earliest_records(df, ["key"], ["at", "id"]), [rows[0], rows[2]]
    )


def test_only_rows_superseded_within_their_batch_are_nulled(spark):
    rows = [
        ("a", 2, 1, "tie"),
        ("a", 2, 2, "won"),
        ("a", 1, 3, "old"),
        (None, 0, 4, "alone"),
    ]
    rows += [("b", 1, 5, "replaced"), ("b", 2, 6, None)]
    df = spark.createDataFrame(
        rows, "key string, at int, id int, text string"
    ).coalesce(1)
    actual = df.select(
        "id", null_if_superseded(F.col("text"), "key", ["at", "id"]).alias("text")
    )
    assert_same_rows(actual.filter("text IS NOT NULL"), [(2, "won"), (4, "alone")])


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
@pytest.mark.parametrize("how", ["left", "inner", "right"])
def test_salted_join_matches_unsalted_join(spark, unmerged, how, hot_key):
    fact_df = spark.range(300).selectExpr(
        "id", f"IF(id < 200, {hot_key}, nullif(id % 7, 3)) AS key"
    )
    dim_df = spark.createDataFrame(
        zip([0, 0, 1, 99, None], "abcde"), "key int, v string"
    )
    expected = fact_df.join(dim_df, "key", how)
    assert_same_rows(salted_join(fact_df, dim_df, ["key"], ["id"], how), expected)


def test_unused_salt_adds_no_unmatched_rows(spark):
    fact_df = spark.range(20).selectExpr("id % 2 AS id", "0 AS key")
    dim_df = spark.range(2).toDF("key")
    expected = [(0, 0), (0, 1)] * 10 + [(1, None)]
    assert_same_rows(salted_join(fact_df, dim_df, ["key"], ["id"], "right"), expected)


def test_hot_key_detection_samples_files_across_the_table(spark, tmp_path, monkeypatch):
    keys_df = spark.range(0, 36_000, 1, 18).selectExpr("IF(id < 24000, id, -1) AS key")
    keys_df.write.parquet(folder := str(tmp_path / "a table"))
    for index, path in enumerate(sorted(tmp_path.rglob("*.parquet"))):
        if index % 3:
            path.write_bytes(b"never opened")
    monkeypatch.setattr(joins, "SAMPLE_FILES", 6)
    df = (
        spark.read.schema(keys_df.schema)
        .parquet(folder)
        .selectExpr("explode(array(key)) AS key")
    )
    assert joins.hot_keys(df, F.col("key")) == {8: [-1]}


def test_salted_join_spreads_hot_key_across_partitions(spark, unmerged):
    fact_df = spark.range(20_000).selectExpr("id", "id DIV 20000 AS key")
    dim_df = spark.range(3).toDF("key")
    assert get_max_partition_fraction(fact_df.join(dim_df, "key")) == 1
    assert (
        get_max_partition_fraction(
            salted_join(fact_df, dim_df, ["key"], ["id"], "inner")
        )
        < 0.4
    )


def test_salted_join_shuffles_each_side_once(spark):
    fact_df = spark.range(100).selectExpr("id", "id % 10 AS key")
    dim_df = spark.range(10).selectExpr("id AS key", "repeat('x', 1000) AS text")
    plan = get_executed_plan(salted_join(fact_df, dim_df, ["key"], ["id"]))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert shuffle_keys.count("key") == 2


def test_group_totals_avoid_partition_skew_on_hot_key(spark, unmerged):
    df = spark.range(3000).selectExpr("id", "IF(id < 2990, 0, id % 2 + 1) AS key")
    aggregates = {"n": (F.sum, F.lit(1)), "least": (F.min, F.col("id"))}
    actual = with_group_totals(df, ["key"], ["id"], **aggregates)
    expected = {0: (2990, 0), 1: (5, 2990), 2: (5, 2991)}
    assert_same_rows(actual, [(*row, *expected[row.key]) for row in df.collect()])
    assert get_max_partition_fraction(actual) < 0.5


@pytest.mark.parametrize(
    ("max_bytes", "is_broadcast"), [(10_000, True), (1_000, False)]
)
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, max_bytes, is_broadcast
):
    fact_df = spark.range(50).selectExpr("id", "id % 4 AS key")
    dim_df = spark.range(3).selectExpr("id AS key", "repeat('x', 1000) AS text")
    joined_df = broadcast_join_if_small(fact_df, dim_df, ["key"], ["id"], max_bytes)
    assert ("BroadcastHashJoin [key" in get_executed_plan(joined_df)) == is_broadcast
    assert_same_rows(joined_df, fact_df.join(dim_df, "key"))


def test_bloom_filter_keeps_matching_rows(spark):
    df = spark.range(100)
    keys_df = spark.range(5).union(spark.range(5))
    assert_same_rows(
        apply_bloom_filter(df, keys_df.selectExpr("int(id)"), "id"), spark.range(5)
    )


def test_undersized_bloom_filter_prunes_rows_without_false_negatives(spark):
    candidate_df, pruned_df = split_by_bloom_filter(
        spark.range(5000), spark.range(200), "id", bits=256
    )
    assert_same_rows(candidate_df.union(pruned_df), spark.range(5000))
    assert pruned_df.filter("id < 200").isEmpty() and pruned_df.count() > 1500


def test_running_aggregates_carry_state_across_range_partitions(spark, unmerged):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([5, 5, 5, rng.randrange(10)]),
            ts,
            ts if rng.random() < 0.01 else None,
        )
        for ts in rng.sample(range(10**9), 800)
    ]
    expected = []
    for group in grouped(sorted(rows), lambda row: row[0]).values():
        last_mark = None
        for row_number, (key, ts, mark) in enumerate(group, start=1):
            previous_mark = last_mark
            last_mark = last_mark if mark is None else mark
            expected.append((key, ts, mark, row_number, last_mark, previous_mark))
    mark = F.col("mark")
    aggregates = {
        "nth": running_sum(F.lit(1)),
        "seen": last_non_null_value(mark),
        "before": previous_non_null_value(mark),
    }
    df = spark.createDataFrame(rows, "key int, at int, mark int")
    actual = with_running_aggregates(df, ["key"], ["at"], **aggregates)
    assert_same_rows(actual, expected)
    assert get_max_partition_fraction(actual.filter("key = 5")) < 0.5


def test_bfs_finds_shortest_paths_in_cyclic_graph(spark):
    edges = [(0, 1), (1, 2), (2, 3), (3, 0), (0, 2), (2, 2), (3, 4), (8, 9), (0, 1)]
    start_df = spark.createDataFrame([(0, 0), (3, 3), (7, 7)], ["origin", "node"])
    actual = breadth_first_search(
        start_df, spark.createDataFrame(edges, ["src", "dst"]), ["origin"]
    )
    expected = [
        (origin, *node_distance)
        for origin in (0, 3, 7)
        for node_distance in bfs_distances(
            [origin], lambda n: (b for a, b in edges if a == n)
        ).items()
    ]
    assert_same_rows(actual, expected)


def test_bfs_traverses_paginated_lists(spark):
    """Each page links to the next, previous and first pages; a few also link further ahead."""
    links = {n: [n + 1, max(n - 1, 0), 0, n + 5 * (n % 37 == 6)] for n in range(300)}
    edges_df = spark.createDataFrame(
        [(a, b) for a in links for b in links[a]], ["src", "dst"]
    )
    actual = breadth_first_search(
        spark.range(1).toDF("node"), materialize(edges_df, "test"), patience=3
    )
    assert_same_rows(
        actual, bfs_distances([0], lambda node: links.get(node, [])).items()
    )
    assert len({file.rpartition("/")[0] for file in actual.inputFiles()}) < 15


def test_bfs_skips_shortcut_edges_that_cost_more_than_the_search(spark):
    chain_df = spark.range(6).selectExpr("id AS src", "id + 1 AS dst")
    hub_df = spark.range(100, 400).selectExpr("id", "99")
    edges_df = chain_df.union(hub_df).union(hub_df.selectExpr("99", "id"))
    actual = breadth_first_search(spark.range(1).toDF("node"), edges_df, patience=1)
    assert_same_rows(actual, [(n, n) for n in range(7)])
    assert len({file.rpartition("/")[0] for file in actual.inputFiles()}) == 8


def test_bfs_tracks_each_origin_independently_on_a_ring(spark):
    ring_df = spark.range(40).selectExpr("id AS src", "(id + 1) % 40 AS dst")
    start_df = ring_df.selectExpr("src AS origin", "src AS node")
    actual = breadth_first_search(start_df, ring_df, ["origin"], patience=1)
    assert_same_rows(
        actual, [(a, b, (b - a) % 40) for a in range(40) for b in range(40)]
    )


def test_connected_components_of_long_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((1500, leaf) for leaf in range(1000, 2000))]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    adjacency = grouped([*edges, *(edge[::-1] for edge in edges)], lambda edge: edge[0])
    roots = {}
    for node in sorted(adjacency):
        if node not in roots:
            roots |= dict.fromkeys(
                bfs_distances([node], lambda n: (b for _, b in adjacency[n])), node
            )
    actual = connected_components(spark.createDataFrame(edges, ["src", "dst"]))
    assert_same_rows(actual, [pair for pair in roots.items() if pair[0] != pair[1]])


def test_each_distinct_label_maps_to_one_column(spark):
    rows = [
        ([(label, "v") for label in "cbAa"],),
        ([("d", None), (None, "v")],),
        (None,),
    ]
    df = spark.createDataFrame(rows, "attrs array<struct<label:string,val:string>>")
    expected = {"a0_a": "A", "a1_a": "a", "a2_b": "b", "a3_c": "c", "a4_d": "d"}
    assert map_columns_to_labels(df, "attrs") == expected
    assert map_columns_to_labels(df.filter("attrs IS NULL"), "attrs") == {}


def test_pivot_aligns_values_to_labels_and_keeps_last_duplicate(spark):
    rng = random.Random(3)
    all_labels = [
        "",
        "a",
        "A",
        "ab",
        "\uffee",
        "\N{GRINNING FACE}",
        *map(str, range(30)),
    ]
    cell_lists = [
        [
            (rng.choice([*all_labels, None, "zz"]), rng.choice([None, str(k)]))
            for k in range(n)
        ]
        for n in range(74)
    ]
    rows = [
        (rng.sample(all_labels, n % 37), cells)
        for n, cells in enumerate([*cell_lists, None, None])
    ]
    schema = "labels array<string>, cells array<struct<label:string,val:string>>"
    dictionaries = build_label_dictionary(F.col("labels")), constant_label_dictionary(
        all_labels
    )
    actual = spark.createDataFrame(rows, schema).select(
        *(
            pivot_values(F.col("cells"), dictionary).alias(f"by{n}")
            for n, dictionary in enumerate(dictionaries)
        )
    )
    expected = [
        [
            list(map(dict(cells or ()).get, labels))
            for labels in (row_labels, all_labels)
        ]
        for row_labels, cells in rows
    ]
    assert_same_rows(actual, expected)


def test_pivot_scales_linearly_with_labels_and_cells(spark):
    def time_pivot(n_labels):
        labels = constant_label_dictionary(map(str, range(n_labels)))
        cell_sql = (
            f"n -> struct(string((n + id) % {n_labels}) AS label, string(n) AS val)"
        )
        cells = F.expr(f"transform(sequence(1, {n_labels}), {cell_sql})")
        non_null_count = F.sum(F.size(F.array_compact(pivot_values(cells, labels))))
        start_time = time.monotonic()
        assert (
            spark.range(400_000 // n_labels).agg(non_null_count).first()[0] == 400_000
        )
        return time.monotonic() - start_time

    baseline = time_pivot(100)
    assert (
        time_pivot(10_000) < 8 * baseline
    )  # Same cell count; O(labels * cells) would be 100x


def test_label_headings_do_not_collide_with_fixed_columns():
    labels = {"a": "seq", "b": "seq (2)", "c": "Seq"}
    assert deduplicate_headings(labels, ["seq"]) == labels | {"a": "seq (3)"}
