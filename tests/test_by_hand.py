"""Check queries that have equivalent SQL against hand-computed results on small synthetic data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from aulario.queries import QUERIES, load_equivalent_sql
from tests.model.vocabulary import FIELDS
from tests.support import assert_same_rows, write_tables

T1, T2, T3, T4 = (datetime(2025, 3, 1, hour, tzinfo=UTC) for hour in (1, 2, 3, 4))
Y1, Y2 = "2023/2024", "2024/2025"
COMMON_EXPORT_COLUMNS = "row_id run_id flush_no written_at id_corso"


def table(columns, *rows, **defaults):
    return [defaults | dict(zip(columns.split(), row)) for row in rows]


# Run 1 flushes twice. Run 2 recrawls the same year; run 3 crawls the next year of the same course.
INPUT_TABLES = {
    "course_exports": table(
        f"{COMMON_EXPORT_COLUMNS} dipartimento titolo_corso anno_immatricolazione attrs",
        (1, 1, 0, T1, "A", "Arte", "[X] Uno", Y1, [("Sede", "Bari"), ("Durata", "3")]),
        (2, 1, 1, T2, "A", "Arte", "[X] Uno", Y1, [("Sede", "Bari"), ("Durata", "3")]),
        (3, 1, 1, T2, "A", None, "[X] Uno", Y1, None),
        (4, 1, 1, T2, "B", None, "[Z] Due", Y1, [("sede", "Pisa"), ("Sede", "")]),
        (
            5,
            2,
            0,
            T3,
            "A",
            "Arte",
            "[X] Uno!",
            Y1,
            [("Sede", "Roma"), ("Sede", "Enna")],
        ),
        (6, 3, 0, T4, "C", "Arte", "[X ] Uno", Y2, [("Sede", "Enna")]),
        site_id=1,
    ),
    "teaching_exports": table(
        f"{COMMON_EXPORT_COLUMNS} source_url id_insegnamento title cfu contenuti error",
        (1, 1, 0, T1, "A", "u1", "I-1", "Storia", "6.0", "old"),
        (2, 1, 0, T1, "A", "u2", "I-ERROR-2", None, None, None, "timeout"),
        (3, 1, 1, T2, "A", "u1", "I-1", "Storia", "6.0", "old"),
        (4, 1, 1, T2, "A", "u2", "I-2", "Latino", " 9", " "),
        (5, 2, 0, T3, "A", "u1", "I-1", "Storia", "12", "new"),
        (6, 2, 0, T3, "A", "u2", "I-ERROR-2", None, None, None, "gone"),
        (7, 3, 0, T4, "C", "u3", "I-1", "Storia", "6", 'a,"b"\r\nc'),
        (8, 3, 0, T4, "C", "u4", "I-4", "Greco", "sei", ""),
        site_id=1,
    ),
    "teaching_requests": table(
        "request_id id_corso url",
        *[(1, "A", "a"), (2, "A", "b#x"), (3, "B", "b"), (4, None, "c"), (5, "A", "")],
    ),
    "fetch_log": table(
        "attempt_id request_id url attempt started_at ok elapsed_ms page_id error",
        (1, 1, "a", 0, T1, False, 900, None, "reset"),
        (1, 1, "a", 0, T1, False, 900, None, "reset"),
        (2, 1, "a", 1, T1, True, 100, 7),
        (3, 1, "a", 2, T2, True, 50, 8),
        (4, 2, "b#x", 0, T2, False, 10, None, "slow"),
        (5, 2, "b#x", 1, T2, False, 10, None, "slower"),
        (6, 2, "b#x", 2, T3, False),
        host="h",
    ),
    "catalog_pages": table(
        "page_id url captured_at html",
        *[(1, "a", T2, "x"), (2, "a", T2, ""), (2, "a", T2, ""), (3, "a", T1, "y")],
        *[(4, "a", T3, None), (5, "A", T1, "z"), (6, "b", T1, None)],
    ),
    "marker_log": table(
        "log_id seq kind val cells",
        (1, 1, "year", Y1, [("anno", Y1)]),
        (1, 3, "department", "Arte"),
        (1, 4, "course", "X", [("Sede", None), ("anno", "1"), ("anno", "2")]),
        (1, 7, "department", None),
        *[(1, 9, "teaching", "T", [("sede", "Bari")])] * 2,
        (2, 0, "no_data", "u"),
    ),
}

# Query name -> (columns to compare, or None for all; expected rows).
EXPECTED = {
    "page_snapshot": (None, [("a", 2, T2, 4), ("A", 5, T1, 1)]),
    "attempt_resolve": (
        None,
        [
            (1, 2, "a", True, 7, None, 2, 500),
            (2, 6, "b#x", False, None, "Unknown error", 3, 3000),
        ],
    ),
    "refetch_queue": (None, [("b", 2, 2, 3, T3, None), ("c", 1, 0, 0, None, None)]),
    "stream_request_outcomes": (
        None,
        [
            (1, "done", 3, T1),
            (2, "failed", 3, None),
            *((n, "pending", 0, None) for n in (3, 4)),
        ],
    ),
    "stream_fetch_health": (
        None,
        [("h", T1, 2, 1, 1, 100.0), ("h", T2, 3, 2, 2, 50.0), ("h", T3, 1, 1, 1, None)],
    ),
    "stream_run_progress": (
        None,
        [(1, 1, 4, 2, 0, 1, T2), (1, 2, 2, 2, 1, 0, T3), (1, 3, 2, 2, 0, 0, T4)],
    ),
    "marker_fill_down": (
        None,
        [
            (1, 4, "course", "X", Y1, "Arte", "X"),
            (1, 9, "teaching", "T", Y1, None, "X"),
            (2, 0, "no_data", "u", None, None, None),
        ],
    ),
    "sheet_column_union": (
        None,
        [
            (1, "anno", 0, "year", 2),
            (1, "Sede", 1, "course", 0),
            (1, "sede", 2, "teaching", 1),
        ],
    ),
    "flush_report": (
        None,
        [
            (1, 1, 0, 1, 1, 2, 2, 1),
            (1, 1, 1, 3, 2, 2, 0, 0),
            (1, 2, 0, 1, 1, 2, 2, 1),
            (1, 3, 0, 1, 1, 2, 2, 0),
        ],
    ),
    "course_running_totals": (
        "run_id id_corso course_no n_teachings n_failed running_total",
        [
            (1, "A", 1, 2, 0, 2),
            (1, "B", 2, 0, 0, 2),
            (2, "A", 1, 2, 1, 2),
            (3, "C", 1, 2, 0, 2),
        ],
    ),
    "course_teachings_join": (
        "id_corso dipartimento titolo_corso source_url cfu error",
        [
            ("A", "Arte", "[X] Uno!", "u1", 12, None),
            ("A", "Arte", "[X] Uno!", "u2", None, "gone"),
            ("A", None, "[X] Uno", "u1", 12, None),
            ("A", None, "[X] Uno", "u2", None, "gone"),
            ("B", None, "[Z] Due", None, None, None),
            ("C", "Arte", "[X ] Uno", "u3", 6, None),
            ("C", "Arte", "[X ] Uno", "u4", None, None),
        ],
    ),
    "credits_rollup": (
        None,
        [
            ("department", 1, Y1, "Arte", 1, 1, 1, 12),
            ("department", 1, Y1, None, 2, 1, 1, 12),
            ("department", 1, Y2, "Arte", 1, 2, 0, 6),
            ("year", 1, Y1, None, 2, 1, 1, 12),
            ("year", 1, Y2, None, 1, 2, 0, 6),
            ("site", 1, None, None, 3, 3, 1, 18),
            ("all", None, None, None, 3, 3, 1, 18),
        ],
    ),
    "teaching_id_collisions": (None, [("I-1", "Storia", 2, 2, 1, 3)]),
    "field_completeness": (
        None,
        [
            (1, name, 4, *((2, 0.5) if name == "contenuti" else (0, 0.0)))
            for name in FIELDS
        ],
    ),
    "teaching_history": (
        "source_url version_no row_id valid_from valid_to changed",
        [
            ("u1", 1, 1, T1, T3, []),
            ("u1", 2, 5, T3, None, ["contenuti"]),
            ("u2", 1, 4, T2, None, []),
            ("u3", 1, 7, T4, None, []),
            ("u4", 1, 8, T4, None, []),
        ],
    ),
    "offer_year_changes": (None, [(1, "X", Y2, Y1, 1, 1, 1)]),
    "teaching_export_dedupe": (
        "row_id n_copies cfu",
        [(1, 2, 6), (2, 2, None), (5, 1, 12), (6, 1, None), (7, 1, 6), (8, 1, None)],
    ),
    "teaching_upsert": (
        "source_url run_id written_at title cfu",
        [
            ("u1", 2, T3, "Storia", 12),
            ("u2", 1, T2, "Latino", None),
            ("u3", 3, T4, "Storia", 6),
            ("u4", 3, T4, "Greco", None),
        ],
    ),
    "teaching_csv_roundtrip": (
        "row_id contenuti",
        list(
            enumerate(
                ["old", None, "old", " ", "new", None, 'a,"b"\r\nc', None], start=1
            )
        ),
    ),
    "course_upsert": (
        "id_corso dipartimento written_at attrs",
        [
            ("A", "Arte", T3, [("Durata", "3"), ("Sede", "Enna")]),
            ("A", None, T2, []),
            ("B", None, T2, [("Sede", ""), ("sede", "Pisa")]),
            ("C", "Arte", T4, [("Sede", "Enna")]),
        ],
    ),
    "teacher_workload": (None, [(1, None, None, 4, 0, 18, 18.0)]),
    "course_wide_table": (None, [("Sede", 2, 1, 4), ("sede", 1, 1, 4)]),
}


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("by-hand"), **INPUT_TABLES)

    def run_query(name):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    with ThreadPoolExecutor(8) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if load_equivalent_sql(query)]
)
def test_query_matches_expected_rows(found, name):
    (columns, expected), actual = EXPECTED[name], found[name].result()
    assert_same_rows(actual.select(columns.split()) if columns else actual, expected)


def test_teacher_workload_deduplicates_pages_and_splits_credits(spark, tmp_path):
    rows = table(
        "row_id id_corso source_url cfu docente_titolare error",
        (1, "A", "u1", "6", "Neri"),
        (2, "B", "u1", "9.0", " Rossi\xa0 A \r\n\nROSSI A\nRossi A"),
        (3, "B", "u1", None, None, "gone"),
        (4, "A", "u2", "3", "Rossi A"),
        (5, "A", "u3", "tre", " "),
    )
    workload_df = QUERIES["teacher_workload"](
        spark, write_tables(tmp_path, teaching_exports=rows)
    )
    expected = [
        ("Rossi A", 2, 1, 12, 7.5),
        ("ROSSI A", 1, 1, 9, 4.5),
        (None, 1, 0, 0, 0.0),
    ]
    assert_same_rows(workload_df.drop("site_id", "anno_di_offerta"), expected)
