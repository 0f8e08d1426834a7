"""Test the jobs' persisted output, rerun behavior and failure recovery."""

import csv
import logging
from functools import partial

import pytest
from aulario.fields import FIELD_HEADINGS
from aulario.jobs import backfill, crawl, csv_files, legacy, merge, wide
from aulario.plans.exports import read_course_lines, read_teaching_lines
from aulario.sources.outputs import DIGEST_COLUMN, Table
from tests.model.crawl import Crawl
from tests.support import assert_same_rows, to_multiset, read_rows, write_tables


@pytest.fixture(scope="module")
def model(awkward_dir):
    return Crawl(partial(read_rows, awkward_dir))


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


@pytest.fixture(autouse=True)
def reports(caplog):
    caplog.set_level(logging.INFO, "aulario")


def csv_records(directory):
    records = []
    for path in sorted(directory.rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def test_course_export_is_idempotent_and_adds_new_years(
    spark, awkward_dir, tmp_path, model, stored, caplog
):
    export = partial(crawl.catalog_courses_export, spark, awkward_dir, str(tmp_path))
    courses = list(model.catalog_courses_export(1))
    export(1)
    assert_same_rows(export(1), courses)
    assert (
        f" {len(courses)} courses written" in caplog.text
        and " 0 courses written" in caplog.text
    )

    rows = csv_records(tmp_path / "courses_csv")
    by_key = {
        (int(row["site_id"]), row["id_corso"], row["dipartimento"]): row for row in rows
    }
    assert len(rows) == len(courses) > 0
    for course in courses:
        assert by_key[course[:3]].items() >= {
            *course[5],
            ("programma_disponibile", str(course[6])),
        }

    cards_dead_ends = [
        row
        for row in model.catalog_dead_ends()
        if model.sites[row[0]]["layout"] == "cards"
    ]
    assert_same_rows(
        stored("link_quarantine"), [row for row in cards_dead_ends if row[1] == 1]
    )

    all_keys = {row[:3] for row in [*courses, *model.catalog_courses_export(2)]}
    assert export(2).count() == len(all_keys) > len(courses)
    assert len(csv_records(tmp_path / "courses_csv/v2")) == len(all_keys)


def test_teaching_export_is_idempotent_and_has_fixed_headers(
    spark, awkward_dir, tmp_path, model, stored
):
    export = partial(crawl.catalog_teachings_export, spark, awkward_dir, str(tmp_path))
    export()
    assert_same_rows(export(), model.catalog_teachings_export())
    assert list(csv_records(tmp_path / "teachings_csv")[0])[6:-1] == list(
        FIELD_HEADINGS.values()
    )
    assert_same_rows(stored("course_counts/v2"), model.course_teaching_counts())


def test_incremental_append_is_idempotent(spark, sample_dir, tmp_path, caplog):
    append = partial(crawl.catalog_incremental_append, spark, sample_dir, str(tmp_path))
    assert to_multiset(append()) == to_multiset(append())
    assert caplog.text.count(" 0 new teachings added") == 1


def test_incremental_append_inserts_only_new_keys_from_later_exports(spark, tmp_path):
    def append_batch(batch_name, *teachings):
        rows = [
            {
                "row_id": n,
                "site_id": 1,
                "id_corso": course,
                "source_url": url,
                "title": title,
            }
            for n, (course, url, title) in enumerate(teachings)
        ]
        tables = {"teaching_exports": rows, "catalog_sites": [], "catalog_pages": []}
        data_dir = write_tables(tmp_path / batch_name, **tables)
        archive_df = crawl.catalog_incremental_append(
            spark, data_dir, str(tmp_path / "out")
        )
        return archive_df.select("id_corso", "source_url", "title")

    append_batch("first", ("C-1", "a", "kept"))
    updates = [
        ("C-1", "a", "late"),
        ("C-1", "b", "draft"),
        ("C-1", "b", "last"),
        ("C-2", "a", "x"),
    ]
    assert_same_rows(
        append_batch("second", *updates), [("C-1", "a", "kept"), *updates[2:]]
    )


@pytest.mark.parametrize("killed_before", ["/teachings", "/finished"])
def test_backfill_resumes_after_failure(
    spark, awkward_dir, tmp_path, model, stored, monkeypatch, killed_before
):
    load = partial(backfill.load_years, spark, awkward_dir, str(tmp_path))
    append = Table.append

    def fail_before_append(table, df):
        if table.path.endswith(killed_before):
            raise ConnectionError
        return append(table, df)

    assert load(year_positions=[1]) == [1]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "append", fail_before_append)
        load()
    assert 1 not in load(years_per_step=3)
    assert load() == []
    assert_same_rows(
        stored("teachings").drop(DIGEST_COLUMN), model.catalog_teachings_export(None)
    )
    assert_same_rows(
        backfill.stored_totals(spark, str(tmp_path)), model.catalog_backfill_resume()
    )
    assert [path.name for path in (tmp_path / "backfill/pages").iterdir()] == ["v1"]


def test_legacy_sheet_keeps_earlier_runs(spark, awkward_dir, tmp_path, model, stored):
    run = partial(legacy.legacy_catalog_sheet, spark, awkward_dir, str(tmp_path))
    assert to_multiset(run()) == to_multiset(run())
    assert_same_rows(
        stored("sheet").drop("run"), 2 * list(model.legacy_catalog_sheet())
    )
    levels = {row.level for row in stored("link_quarantine").collect()}
    assert levels == {"department", "course", "teaching"}
    teachings_df = (
        stored("link_quarantine").filter("level = 'teaching'").drop("level", "reason")
    )
    assert_same_rows(teachings_df, model.unreadable_teachings())


def test_overlaid_sheet_is_overwritten_on_rerun(spark, awkward_dir, tmp_path, stored):
    run = partial(legacy.prototype_catalog_sheet, spark, awkward_dir, str(tmp_path))
    assert (
        to_multiset(run())
        == to_multiset(run())
        == to_multiset(stored("overlaid_sheet/v2"))
    )


def test_sheet_csv_has_sorted_rows_and_columns_in_first_seen_order(
    spark, sample_dir, tmp_path
):
    legacy.legacy_sheet_csv(spark, sample_dir, str(tmp_path))
    rows = csv_records(tmp_path / "sheet_csv")
    sort_keys = [(int(row["site_id"]), int(row["seq"])) for row in rows]
    assert sort_keys == sorted(sort_keys)
    leading_columns = [
        "anno_immatricolazione",
        "dipartimento",
        "id_corso",
        "titolo_corso",
    ]
    assert list(rows[0])[2:6] == leading_columns


def test_unparseable_legacy_pages_are_quarantined(
    spark, awkward_dir, tmp_path, model, stored
):
    legacy.legacy_teaching_records(spark, awkward_dir, str(tmp_path))
    expected = [(page.id,) for page in model.pages if page.legacy is None]
    assert_same_rows(stored("page_quarantine").select("page_id"), expected)


def test_merges_handle_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path, stored, caplog
):
    teaching_batches = list(
        merge.split_into_run_batches(read_teaching_lines(spark, awkward_dir), 3)
    )
    course_batches = list(
        merge.split_into_run_batches(read_course_lines(spark, awkward_dir), 3)
    )
    for batch_index in (2, 0, 1, 0):
        caplog.clear()
        teaching_table = merge.merge_teachings(
            teaching_batches[batch_index], str(tmp_path)
        )
        course_table = merge.merge_courses(course_batches[batch_index], str(tmp_path))
    assert [record.args for record in caplog.records] == [(0, 0), (0,)]
    teachings_df = teaching_table.read().drop("row_id")
    assert_same_rows(teachings_df, merge.teaching_upsert(spark, awkward_dir))
    courses_df = merge.assemble_courses(course_table.read())
    assert_same_rows(courses_df, merge.course_upsert(spark, awkward_dir))
    failed_df = read_teaching_lines(spark, awkward_dir).filter("error IS NOT NULL")
    assert_same_rows(
        stored("teaching_errors").select("row_id"), failed_df.select("row_id")
    )


def test_csv_import_loads_or_quarantines_each_record_once(
    spark, awkward_dir, tmp_path, stored
):
    csv_files.course_csv_import(spark, awkward_dir, str(tmp_path))
    records_df = csv_files.course_csv_import(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        stored("imported_courses"), records_df.filter("status = 'ok'").drop("status")
    )
    rejected_df = records_df.filter("status != 'ok'").select(
        "file_id", "record_no", "status"
    )
    assert_same_rows(stored("csv_quarantine").drop("raw_text"), rejected_df)
    texts = {
        row["file_id"]: row["csv_text"]
        for row in read_rows(awkward_dir, "course_csv_files")
    }
    assert all(
        row.raw_text in texts[row.file_id] for row in stored("csv_quarantine").collect()
    )


def test_wide_table_preserves_exact_labels_in_metadata(
    spark, awkward_dir, tmp_path, stored
):
    summary_df = wide.course_wide_table(spark, awkward_dir, str(tmp_path))
    schema = stored("courses_wide/v1").schema
    assert schema.names[:2] == ["site_id", "id_corso"]
    labels = [field.metadata["label"] for field in schema if field.metadata]
    assert sorted(labels) == sorted(row.label for row in summary_df.collect())
    assert {"Sede", "sede"} <= set(labels)


def test_csv_export_retry_does_not_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch
):
    export = partial(
        csv_files.teaching_csv_roundtrip, spark, awkward_dir, str(tmp_path)
    )
    append = Table.append

    def fail_after_append(table, df):
        append(table, df)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "append", fail_after_append)
        export()
    expected_df = read_teaching_lines(spark, awkward_dir).select("row_id")
    assert_same_rows(export(batches=3).select("row_id"), expected_df)
