"""Tests for writing wide, sparse CSV tables with one column per label."""

import csv
import time

from pyspark.sql import functions as F

from aulario.operators.wide import map_columns_to_labels
from aulario.sources import wide_csv
from tests.support import assert_same_rows

SCHEMA = "book int, seq bigint, cells array<struct<label:string,val:string>>"
KEY_COLUMNS = ["book", "seq"]


def publish(df, path):
    labels = map_columns_to_labels(df, "cells", KEY_COLUMNS)
    return wide_csv.publish_wide_csv(df, KEY_COLUMNS, "cells", labels, str(path))


def read_csv_files(directory):
    for path in sorted(directory.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            yield list(csv.reader(file))


def test_every_file_has_header_and_complete_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wide_csv, "LINES_PER_FILE", 2)
    special_chars = ',,"x"\r\n,'
    rows = [
        (2, 0, [("last", "z"), ("seq", "lost"), ("seq", None)]),
        (1, 0, [("seq", "lost"), ("a,b", special_chars), ("seq", " s ")]),
        (1, 1, None),
        (1, 2, [("", "e"), ("a,b", ""), (None, "unlabelled")]),
    ]
    cells_df = publish(spark.createDataFrame(rows, SCHEMA), tmp_path)
    expected = [
        (1, 0, "seq", " s "),
        (1, 0, "a,b", special_chars),
        (1, 2, "", "e"),
        (2, 0, "last", "z"),
    ]
    assert_same_rows(cells_df, expected)
    files = list(read_csv_files(tmp_path / "v1"))
    assert {tuple(file[0]) for file in files} == {
        (*KEY_COLUMNS, "seq (2)", "a,b", "", "last")
    }
    assert max(map(len, files)) <= 3 and (tmp_path / "v1/_SUCCESS").exists()
    assert [row for file in files for row in file[1:]] == [
        ["1", "0", " s ", special_chars, "", ""],
        ["1", "1", "", "", "", ""],
        ["1", "2", "", "", "e", ""],
        ["2", "0", "", "", "", "z"],
    ]


def test_empty_input_writes_only_header(spark, tmp_path):
    assert publish(spark.createDataFrame([], SCHEMA), tmp_path).count() == 0
    assert list(read_csv_files(tmp_path / "v1")) == [[KEY_COLUMNS]]


def test_sparse_columns_add_little_overhead(spark, tmp_path):
    def time_publish(n_labels):
        cells_col = F.expr(
            f"array(struct(string(id % {n_labels}) AS label, 'v' AS val))"
        )
        df = (
            spark.range(10_000)
            .select(F.lit(1), "id", cells_col)
            .toDF(*KEY_COLUMNS, "cells")
        )
        start_time = time.monotonic()
        assert publish(df, tmp_path).count() == 10_000
        return time.monotonic() - start_time

    baseline_seconds = time_publish(5)
    assert (
        time_publish(5_000) < 5 * baseline_seconds
    )  # 1000x the columns, same number of non-empty cells
