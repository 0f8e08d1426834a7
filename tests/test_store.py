"""Tests for state persisted across jobs: cached page facts and the capture file index."""

import logging
import os
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aulario import CaptureFiles
from aulario.extract.facts import current_pages, fact
from aulario.functions import dom
from aulario.session import overridden
from aulario.sources.folders import STORE_SETTING
from aulario.sources.outputs import Table
from aulario.sources.tables import SCHEMAS, read_captures
from tests.sites import build_teaching_page
from tests.support import assert_same_rows, write_rows


@pytest.fixture
def parsed(spark, tmp_path, caplog):
    """Enable the store and yield a callable that lists the number of pages parsed per use."""
    caplog.set_level(logging.INFO, "aulario.extract.store")
    with overridden(spark, {STORE_SETTING: str(tmp_path / "store")}):
        yield lambda: [record.args[0] for record in caplog.records]


def make_capture_row(page_id, url, html):
    return (
        page_id,
        f"https://u.example/{url}",
        "h",
        datetime(2025, 9, 1, tzinfo=UTC),
        html,
    )


def test_reparses_only_for_new_content_or_changed_rules(spark, parsed):
    def extract_links(tag, rows):
        @fact()
        def target():
            return dom.link(dom.find(dom.match(tag)))

        pages_df = current_pages(
            spark.createDataFrame(rows, SCHEMAS["catalog_pages"]), target
        )
        return {row.target and row.target[-4:] for row in pages_df.collect()}

    html = "<a href=x></a><area href=y>"
    rows = [make_capture_row(1, "a/", html), make_capture_row(2, "b/", html)]
    assert extract_links("a", rows) == {"/a/x", "/b/x"}
    assert extract_links(
        "a", [*rows, make_capture_row(3, "a/", html), make_capture_row(4, "b/", "")]
    ) == {"/a/x", None}
    assert extract_links("area", rows) == {"/a/y", "/b/y"}
    assert parsed() == [2, 1, 2]


@pytest.fixture
def archive(tmp_path):
    """Write six files, each with fifty teaching pages plus a capture of ``t0``."""
    for file_index in range(6):
        urls = [*(f"t{50 * file_index + n}" for n in range(1, 51)), "t0"]
        rows = [
            make_capture_row(100 * file_index + n, url, build_teaching_page(file_index))
            for n, url in enumerate(urls)
        ]
        write_rows(tmp_path / f"in put/{file_index} +%.parquet", "catalog_pages", rows)
    return sorted((tmp_path / "in put").iterdir())


def corrupt_files(paths):
    for path in paths:
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@fact()
def heading():
    return dom.text(dom.find(dom.match("h1")))


def headings(captures_df):
    return {
        row.url[-1]: row.heading
        for row in current_pages(captures_df, heading).collect()
    }


def write_batch(data_dir, name, *rows):
    path = data_dir / "catalog_pages.parquet" / f"{name}.parquet"
    write_rows(path, "catalog_pages", [make_capture_row(*row) for row in rows])
    return path


def corrupt_html_column(path):
    """Zero out the ``html`` column chunk, preserving other columns, file size and mtime."""
    data = bytearray(path.read_bytes())
    original_stat = path.stat()
    row_group = pq.read_metadata(path).row_group(0)
    html_chunk = row_group.column(pq.read_schema(path).names.index("html"))
    start = html_chunk.dictionary_page_offset
    size = html_chunk.total_compressed_size
    data[start : start + size] = bytes(size)
    path.write_bytes(data)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_incremental_run_reads_html_only_from_new_and_modified_files(
    spark, tmp_path, parsed
):
    old_path = write_batch(
        tmp_path, "old", (1, "a", "<h1>A"), (2, "b", "<h1>B"), (3, "b", None)
    )
    write_batch(tmp_path, "rewritten", (4, "c", "<h1>C"))
    assert headings(read_captures(spark, str(tmp_path))) == {
        "a": "A",
        "b": "B",
        "c": "C",
    }
    corrupt_html_column(old_path)
    write_batch(tmp_path, "rewritten", (4, "c", "<h1>C2"))
    write_batch(
        tmp_path, "new", (5, "b", "<h1>B"), (6, "d", "<h1>D"), (6, "d", "<h1>D")
    )
    expected = {"a": "A", "b": "B", "c": "C2", "d": "D"}
    assert headings(read_captures(spark, str(tmp_path))) == expected
    assert parsed() == [3, 2]


def test_modified_joined_or_unioned_captures_do_not_resolve_to_source_files(
    spark, tmp_path
):
    write_batch(tmp_path, "only", (1, "a", "<h1>a"))
    captures_df = read_captures(spark, str(tmp_path))
    assert CaptureFiles.behind(
        captures_df.filter("page_id > 0").withColumn("url", F.upper("url"))
    )
    modified_df = captures_df.withColumn("html", F.upper("html"))
    joined_df = (
        read_captures(spark, str(tmp_path)).select("url").join(captures_df, "url")
    )
    assert not any(
        map(
            CaptureFiles.behind,
            [modified_df, joined_df, captures_df.union(modified_df)],
        )
    )


def test_failure_before_ledger_write_does_not_duplicate_pages(
    spark, tmp_path, parsed, monkeypatch
):
    def fail_on_ledger_append(table, df, original_append=Table.append):
        if table.path.endswith("digested_files"):
            raise InterruptedError
        return original_append(table, df)

    write_batch(tmp_path, "only", (1, "a", "<h1>A"))
    captures_df = read_captures(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_on_ledger_append)
        headings(captures_df)
    assert_same_rows(current_pages(captures_df, heading).select("heading"), [("A",)])
