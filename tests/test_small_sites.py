"""Test the jobs on small synthetic catalogues that change between runs or use edge-case labels."""

import csv
import logging

from aulario.jobs import backfill, crawl, legacy, refresh, wide
from aulario.plans import catalog, modules
from aulario.sources.tables import read_crawl
from tests.sites import (
    build_list_page,
    build_site_pages,
    build_teaching_page,
    write_crawl,
)
from tests.support import assert_same_rows, write_tables

SITE_URL = "https://s1.example"
EDGE_CASE_LABELS = [
    "descrizione",
    "${x}",
    "${item.label}",
    "Sede",
    "sede",
    "",
    "a`b.c",
    'say "hi", ok',
]
LABELS = EDGE_CASE_LABELS + [f"voce {n}" for n in range(1500 - len(EDGE_CASE_LABELS))]


def read_csv_table(folder):
    """Return the header and records of a CSV table, asserting that all files share the header."""
    headers, records = set(), []
    for path in sorted(folder.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *lines = csv.reader(file)
        headers.add(tuple(header))
        records += [dict(zip(header, line, strict=True)) for line in lines]
    (header,) = headers
    assert len(header) == len(set(header))
    return header, records


def test_course_csv_handles_arbitrary_labels_and_reruns(spark, tmp_path):
    data_dir = write_crawl(tmp_path / "in", build_site_pages(1, LABELS))
    output_dir = tmp_path / "out"
    for _ in range(2):
        assert (
            crawl.catalog_courses_export(spark, data_dir, str(output_dir)).count() == 1
        )
    (version_dir,) = (output_dir / "courses_csv").iterdir()
    header, (record,) = read_csv_table(version_dir)
    assert len(header) == 7 + 1500
    assert (record["corso_descrizione"], record["corso_descrizione (2)"]) == (
        "NON TROVATO",
        "0",
    )
    assert [record[f"corso_{label}"] for label in LABELS[1:]] == list(
        map(str, range(1, 1500))
    )


def test_spreadsheet_handles_arbitrary_labels_and_reruns(spark, tmp_path):
    data_dir = write_crawl(tmp_path / "in", build_site_pages(1, LABELS), layout="plain")
    for _ in range(2):
        cells_df = legacy.legacy_sheet_csv(spark, data_dir, str(tmp_path))
    expected = {f"generali_{label}": str(n) for n, label in enumerate(LABELS)}
    assert dict(cells_df.select("label", "val").collect()).items() >= expected.items()
    assert set(read_csv_table(tmp_path / "sheet_csv/v2")[0]) >= set(expected)


def test_wide_table_handles_arbitrary_labels(spark, tmp_path):
    rows = [{"row_id": 1, "attrs": [(label, "v") for label in LABELS]}]
    data_dir = write_tables(tmp_path / "in", course_exports=rows)
    summary_df = wide.course_wide_table(spark, data_dir, str(tmp_path))
    assert_same_rows(summary_df, [(label, 1, 1, 1) for label in LABELS])
    assert (
        len(spark.read.parquet(str(tmp_path / "courses_wide/v1")).columns) == 7 + 1500
    )


def test_export_parses_only_teachings_of_requested_year(spark, tmp_path, monkeypatch):
    parsed_urls = []
    original_current_pages = catalog.current_pages

    def spy_current_pages(captures, *facts):
        parsed_urls.extend(row.url for row in captures.collect())
        return original_current_pages(captures, *facts)

    monkeypatch.setattr(catalog, "current_pages", spy_current_pages)
    data_dir = write_crawl(tmp_path / "in", build_site_pages(1))
    crawl.catalog_teachings_export(spark, data_dir, str(tmp_path), year_position=2)
    stored_df = crawl.catalog_teachings_export(
        spark, data_dir, str(tmp_path), year_position=0
    )
    assert parsed_urls == [f"{SITE_URL}/t2", f"{SITE_URL}/t0"]
    assert_same_rows(
        stored_df.select("title", "cfu"), [("Storia 0", 6), ("Storia 2", 6)]
    )
    assert {path.name for path in tmp_path.glob("teachings_csv/y*")} == {
        "year=2023",
        "year=2025",
    }


def test_backfill_picks_up_site_added_after_first_run(spark, tmp_path):
    data_dir = write_crawl(tmp_path / "in", build_site_pages(1))
    output_dir = str(tmp_path / "out")
    assert backfill.load_years(spark, data_dir, output_dir, [0]) == [0]
    write_crawl(
        tmp_path / "in", build_site_pages(1) | build_site_pages(2), site_ids=(1, 2)
    )
    assert backfill.load_years(spark, data_dir, output_dir, [0, 2]) == [0, 2]
    assert backfill.load_years(spark, data_dir, output_dir, [0, 2]) == []
    years = "2023/2024", "2025/2026"
    expected = [
        (site_id, year, "Arte", 1, 1, 0) for site_id in (1, 2) for year in years
    ]
    assert_same_rows(backfill.stored_totals(spark, output_dir), expected)


def test_refresh_applies_inserts_updates_and_deletes_idempotently(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "aulario")
    updated_pages = {
        f"{SITE_URL}/t0": build_teaching_page("Storia 0", 9),
        f"{SITE_URL}/l1": build_list_page("new"),
    }

    def run_refresh(day, pages):
        tables = read_crawl(spark, write_crawl(tmp_path / str(day), pages, day=day))
        changes_df = refresh.refresh_teachings(*tables, str(tmp_path / "out"))
        return changes_df.select(
            "source_url", "change", "changed_fields", "cfu", "is_error"
        )

    run_refresh(1, build_site_pages(1))
    expected = [
        (f"{SITE_URL}/t0", "changed", ["cfu", "crediti"], 9, False),
        (f"{SITE_URL}/new", "added", [], None, True),
        (f"{SITE_URL}/t2", "same", [], 6, False),
        (f"{SITE_URL}/t1", "removed", [], 6, False),
    ]
    assert_same_rows(run_refresh(2, updated_pages), expected)
    assert_same_rows(
        run_refresh(2, updated_pages),
        [(row[0], "same", [], *row[3:]) for row in expected[:3]],
    )
    assert [record.args for record in caplog.records] == [
        (3, 0, 0),
        (1, 1, 1),
        (0, 0, 0),
    ]


def test_module_closure_of_long_chain_materializes_only_result_rows(spark, tmp_path):
    length = 40
    template = '<div class="insegnamento-links"><p>diviso in moduli</p><li><a href="{}">x</a></div>'
    pages = {f"{SITE_URL}/{n}": template.format(n + 1) for n in range(length)}
    actual = modules.module_closure(spark, write_crawl(tmp_path, pages))
    expected = [
        (f"{SITE_URL}/{n}", f"{SITE_URL}/{length}", length - n, False)
        for n in range(length)
    ]
    assert_same_rows(actual, expected)
    assert spark.read.parquet(*actual.inputFiles()).count() == length
