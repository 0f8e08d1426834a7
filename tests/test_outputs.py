"""Test output tables and scratch storage."""

import csv
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from aulario.session import overridden
from aulario.sources.folders import create_scratch_folder, materialize, workspace
from aulario.sources.outputs import (
    BucketedTable,
    KeyedTable,
    Table,
    VersionedTable,
    publish,
)
from tests.awkward import VALUES
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    shuffles_bucketed_scan,
    count_shuffles,
)


def test_append_matches_columns_by_name(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", "b")], "id int, x string, y string")
    table = Table.like(
        df, str(tmp_path / "t"), file_format="csv", headings={"x": "The X"}
    )
    assert table.read().isEmpty()
    table.append(df)
    table.append(spark.createDataFrame([("d", 2)], "y string, id int"))
    assert_same_rows(table.read(), [(1, "a", "b"), (2, None, "d")])
    with pytest.raises(ValueError, match="no columns"):
        table.append(df.withColumnRenamed("y", "z"))


def test_append_new_uses_null_safe_key_matching(spark, tmp_path):
    old_df = spark.createDataFrame([(None, 1), ("a", 1)], "key string, val int")
    new_df = spark.createDataFrame([(None, 2), ("", 2)], old_df.schema)
    table = Table.like(old_df, str(tmp_path / "t"))
    assert [table.append_new(df, ["key"]) for df in (old_df, new_df, new_df)] == [
        2,
        1,
        0,
    ]
    assert_same_rows(table.read(), [(None, 1), ("a", 1), ("", 2)])


def test_append_prunes_partitions_when_checking_existing_keys(spark, tmp_path):
    df = spark.createDataFrame(
        [("a", 2023), ("b", 2024), ("c", 2024)], "key string, year int"
    )
    table = Table.like(
        df, str(tmp_path / "t"), file_format="csv", partition_by=["year"]
    )
    table.append(df.filter("key != 'c'"))
    missing_df = table.lacking(df.filter("year = 2024"), ["key"])
    assert re.search(
        r"PartitionFilters: \[[^]]*year#\d+ = 2024", get_executed_plan(missing_df)
    )
    assert_same_rows(missing_df, [("c", 2024)])


def test_stored_keys_are_semi_joined_before_shuffle(spark, tmp_path):
    stored_df = spark.createDataFrame(
        [("a", 1), ("b", 1), (None, 1)], "course string, n int"
    )
    batch_df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 1), ("c", 1)], stored_df.schema
    )
    table = Table.like(stored_df, str(tmp_path / "t"))
    table.append(stored_df)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        missing_df = table.lacking(batch_df, ["course", "n"])
        semi_join_pattern = (
            r"Exchange hashpart.*\n(.*Project.*\n)?.*BroadcastHashJoin.*LeftSemi"
        )
        assert re.search(semi_join_pattern, get_executed_plan(missing_df))
        assert_same_rows(missing_df, [("a", 2), ("c", 1)])


def test_bucketed_table_avoids_shuffle_and_prunes_buckets(spark, tmp_path):
    def make_df(start, stop):
        return spark.range(start, stop).selectExpr(
            "nullif(id, 2000) AS key", "id AS val"
        )

    table = BucketedTable.like(
        make_df(0, 0), str(tmp_path / "it's a table"), key=["key"]
    )
    assert table.append_new(make_df(0, 3000)) == 3000
    with overridden(spark, {"spark.sql.shuffle.partitions": "13"}):
        missing_df = table.lacking(make_df(1500, 3002))
        matched_df = table.matching(make_df(1500, 3002))
        assert not shuffles_bucketed_scan(missing_df) and not shuffles_bucketed_scan(
            matched_df
        )
        assert_same_rows(missing_df, make_df(3000, 3002))
        assert_same_rows(matched_df.select("key", "val"), make_df(1500, 3000))
        assert table.append_new(make_df(2998, 3002)) == 2
    lookup_df = table.matching(make_df(3001, 3002).selectExpr("int(key)"))
    assert (
        "SelectedBucketsCount: 1 out of 8" in get_executed_plan(lookup_df)
        and lookup_df.count() == 1
    )
    assert not spark.catalog.listTables()


def test_upsert_shuffles_once_and_compaction_does_not_shuffle(spark, tmp_path):
    def make_batch(timestamp):
        return spark.range(2000).selectExpr(
            "id AS key", f"{timestamp} * (id % 2) AS at"
        )

    table = KeyedTable(Table.like(make_batch(0), str(tmp_path)), ["key"], ["at"])
    table.upsert(make_batch(0))
    assert count_shuffles(spark, lambda: table.upsert(make_batch(1))) == 1
    assert count_shuffles(spark, table.compact) == 0
    assert_same_rows(table.read(), make_batch(1))


def test_compaction_buckets_an_unbucketed_table(spark, tmp_path):
    df = spark.range(4).selectExpr("id AS key", "id AS at")
    publish(df.filter("key < 3"), str(tmp_path))
    table = KeyedTable(Table.like(df, str(tmp_path)), ["key"], ["at"])
    assert table.upsert(df) == 1
    assert_same_rows(table.compact(), df)
    assert not shuffles_bucketed_scan(table.read())


def test_csv_files_are_readable_by_other_tools(spark, tmp_path):
    texts = [
        *VALUES,
        "\r",
        "\r\n",
        "a\r",
        "\x00",
        "\N{BOM}",
        '""',
        "\\N",
        "x" * 100_000,
    ]
    df = spark.createDataFrame([(text, text) for text in texts], "a string, b string")
    table = Table.like(df, str(tmp_path), file_format="csv")
    table.append(df.coalesce(1))
    assert_same_rows(table.read(), [(text or None, text or None) for text in texts])
    with next(tmp_path.glob("*.csv")).open(encoding="utf-8", newline="") as file:
        assert list(csv.reader(file, strict=True)) == [
            ["a", "b"],
            *([t, t] for t in texts),
        ]


def test_readers_ignore_uncommitted_versions(spark, tmp_path):
    table = VersionedTable(Table.like(spark.range(0), str(tmp_path)))
    publish(spark.range(1), str(tmp_path))
    publish(spark.range(2), str(tmp_path))
    (tmp_path / "v2" / "_SUCCESS").unlink()
    assert table.current().read().count() == 1
    with overridden(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        publish(spark.range(3), str(tmp_path))
    assert table.current().read().count() == 3


def test_keyed_table_keeps_latest_row_across_compaction(spark, tmp_path):
    def make_batch(*rows):
        return spark.createDataFrame(list(rows), "key string, at int, val string")

    base_table = Table.like(make_batch(), str(tmp_path / "t"))
    table = KeyedTable(base_table, ["key"], ["at"])
    assert table.upsert(make_batch(("a", 2, "x"), ("a", 1, "old"), (None, 1, "y"))) == 2
    assert (
        table.upsert(make_batch(("a", 2, "x"), ("a", 0, "late"), (None, 3, None))) == 1
    )
    assert (
        table.compact().count()
        == VersionedTable(base_table).current().read().count()
        == 2
    )
    table.put(make_batch(("a", 1, "late"), ("b", 1, "z")))
    assert_same_rows(table.read(), [("a", 2, "x"), (None, 3, None), ("b", 1, "z")])


def test_materialize_writes_files_to_shared_storage(spark):
    shared_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.conf.get("spark.sql.warehouse.dir")
    )
    assert create_scratch_folder(spark, "test").startswith(f"{shared_dir}/")
    files = materialize(spark.range(9), "test").inputFiles()
    assert files and all(urlparse(shared_dir).path in file for file in files)


def test_workspace_cleans_up_only_its_own_tables(spark):
    external_df = materialize(spark.range(9), "test")
    with workspace(spark, "test") as materialize_temp:
        files = materialize_temp(spark.range(9)).inputFiles()
    assert files and not any(Path(urlparse(file).path).exists() for file in files)
    assert external_df.count() == 9


def test_scratch_folder_raises_on_cluster_without_shared_storage():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_overridden_settings_are_restored_after_error(spark):
    settings = {"spark.sql.caseSensitive": "true", "spark.sql.shuffle.partitions": "3"}
    original_values = [spark.conf.get(key) for key in settings]
    with pytest.raises(KeyError), overridden(spark, settings):
        raise KeyError
    assert [spark.conf.get(key) for key in settings] == original_values
