"""Test append-only spreadsheets that retain the rows from every run."""

import csv
import time
from functools import partial

import pytest
from pyspark.sql import functions as F

from aulario.jobs.runs import SheetFiles, legacy_runs_export
from aulario.sources.outputs import Table
from tests.model.crawl import Crawl
from tests.support import assert_same_rows, read_rows

SCHEMA = "book int, run int, seq int, cells array<struct<label:string,val:string>>"
INITIAL_ROWS = [
    (1, 9, 5, [("b", "lost"), ("b", 'x,"y"\r\nz')]),
    (1, 9, 7, None),
    (1, 10, 0, [("", " padded "), ("never", None)]),
    (2, 0, 0, [("other", "sheet")]),
]
INCREMENTAL_ROWS = [(1, 11, 0, [("B", "new"), ("b", "old")])]


def read_csv_files(folder):
    for path in sorted(folder.glob("part=*/part-*")):
        with path.open(encoding="utf-8", newline="") as file:
            yield list(csv.reader(file))


def test_run_appends_rows_and_adds_new_labels_as_trailing_columns(
    spark, tmp_path, monkeypatch
):
    sheets = SheetFiles(spark, str(tmp_path), lines_per_file=3)
    assert sheets.append(spark.createDataFrame(INITIAL_ROWS, SCHEMA), "book") == 4
    all_runs_df = spark.createDataFrame(INITIAL_ROWS + INCREMENTAL_ROWS, SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Table, "append", lambda *_: 1 / 0
        )  # Fail before the index is written
        sheets.append(all_runs_df, "book")
    assert sheets.read().count() == 4
    assert [sheets.append(all_runs_df, "book") for _ in range(2)] == [1, 0]

    header = ["_run", "_line", "b", "", "never", "B"]
    lines = [
        ["9", "0", 'x,"y"\r\nz', "", "", ""],
        ["9", "1", "", "", "", ""],
        ["10", "2", "", " padded ", "", ""],
        ["11", "3", "old", "", "", "new"],
    ]
    csv_files = list(read_csv_files(tmp_path / "version=3/sheet=1"))
    assert csv_files == [[header, *lines[:3]], [header, lines[3]]]
    assert not (tmp_path / "version=3/sheet=2").exists()
    unchanged_df = sheets.read().filter("sheet = 2")
    assert_same_rows(unchanged_df, [(2, 0, "0", ["other"], [("other", "sheet")])])


def test_run_without_new_labels_writes_only_new_rows(spark, tmp_path):
    sheets = SheetFiles(spark, str(tmp_path), lines_per_file=2)
    sheets.append(spark.createDataFrame(INITIAL_ROWS, SCHEMA), "book")
    originals = {
        path: path.read_bytes() for path in tmp_path.glob("version=1/sheet=1/*/part-*")
    }
    for path, content in originals.items():
        path.write_bytes(
            content[::-1]
        )  # Corrupt the file so that any read fails its checksum
    new_rows = [(1, 11, n, [("never", str(n))]) for n in range(3)] + [
        (2, 1, 0, [("wider", "!")])
    ]
    assert sheets.append(spark.createDataFrame(new_rows, SCHEMA), "book") == 4
    for path, content in originals.items():
        path.write_bytes(content)

    header = ["_run", "_line", "b", "", "never"]
    lines = [["11", str(3 + n), "", "", str(n)] for n in range(3)]
    csv_files = list(read_csv_files(tmp_path / "version=2/sheet=1"))
    assert csv_files == [[header, lines[0]], [header, *lines[1:]]]
    expected = [(1, n, header[2:]) for n in range(6)] + [
        (2, n, ["other", "wider"]) for n in (0, 1)
    ]
    assert_same_rows(sheets.read().select("sheet", "line_no", "labels"), expected)


def test_sparse_columns_add_little_overhead(spark, tmp_path):
    def time_round_trip(n_labels):
        cell = F.expr(
            f"array(struct(string(id % {n_labels}) AS label, 'v' AS val))"
        ).alias("cells")
        df = spark.range(5_000).select(
            F.lit(1).alias("book"), F.lit(0).alias("run"), "id", cell
        )
        sheets = SheetFiles(spark, str(tmp_path / str(n_labels)))
        start_time = time.monotonic()
        sheets.append(df, "book", order="id")
        assert sheets.read().agg(F.sum(F.size("cells"))).first()[0] == 5_000
        return time.monotonic() - start_time

    baseline = time_round_trip(5)
    assert (
        time_round_trip(5_000) < 3 * baseline
    )  # 1000x the columns, same non-empty cell count


def test_sheet_export_includes_all_runs(spark, awkward_dir, tmp_path):
    for _ in range(2):
        totals_df = legacy_runs_export(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        totals_df, Crawl(partial(read_rows, awkward_dir)).legacy_runs_export(runs=2)
    )
