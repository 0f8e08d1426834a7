"""Tests that streaming output is unaffected by batching, ordering, duplicates and restarts."""

import os
import random
import time
from datetime import UTC, datetime, timedelta

import duckdb
import pytest

from aulario.operators.dedupe import deduplicate_stream
from aulario.queries import load_equivalent_sql
from aulario.sources.outputs import Table
from aulario.streaming import monitors, runner
from tests.support import assert_same_rows, get_executed_plan, read_rows, write_rows


def write_batch(data_dir, inbox, table, batch_index):
    """Write a third of a shuffled table; later batches have older mtimes and duplicates span files."""
    rows = read_rows(data_dir, table)
    random.Random(0).shuffle(rows)
    path = inbox / table / f"{batch_index}.parquet"
    write_rows(path, table, rows[batch_index::3])
    backdated_mtime = path.stat().st_mtime - batch_index * 30 * 86_400
    os.utime(path, (backdated_mtime, backdated_mtime))


@pytest.mark.parametrize(
    ("job", "replayed", "table", "last_write"),
    [
        (monitors.track_hosts, monitors.stream_fetch_health, "fetch_log", 3),
        (monitors.track_runs, monitors.stream_run_progress, "teaching_exports", 2),
    ],
)
def test_batch_retry_after_write_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, job, replayed, table, last_write
):
    """The second batch writes the ledger, the compacted totals and its own delta, in that order."""
    inbox = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    original_append = Table.append
    append_results = []
    monkeypatch.setattr(runner, "COMPACT_EVERY", 2)

    def append_then_fail(target_table, df):
        append_results.append(original_append(target_table, df))
        if len(append_results) == last_write:
            raise ConnectionError

    write_batch(awkward_dir, inbox, table, 0)
    job(spark, str(inbox), output_dir)
    write_batch(awkward_dir, inbox, table, 1)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ConnectionError"
    ):
        patch.setattr(Table, "append", append_then_fail)
        job(spark, str(inbox), output_dir)
    monkeypatch.undo()
    write_batch(awkward_dir, inbox, table, 2)
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{awkward_dir}/{table}.parquet'")
    expected = connection.sql(load_equivalent_sql(replayed)).fetchall()
    assert_same_rows(job(spark, str(inbox), output_dir), expected)


def test_late_duplicates_are_counted_once_after_state_eviction(spark, tmp_path):
    def ingest_attempts(start_times):
        rows = [
            {"attempt_id": attempt_id, "host": "h", "started_at": ts}
            for attempt_id, ts in start_times.items()
        ]
        write_rows(
            tmp_path / f"inbox/fetch_log/{time.time_ns()}.parquet", "fetch_log", rows
        )
        return monitors.track_hosts(spark, str(tmp_path / "inbox"), str(tmp_path), 1e-5)

    now = datetime.now(UTC)
    first_batch = {0: now - timedelta(days=400), 1: now, 2: now + timedelta(days=1)}
    for start_times in (first_batch, {3: now}, {4: now}):
        ingest_attempts(start_times)
    state_df = spark.read.load(str(tmp_path / "fetch_health_progress"), "statestore")
    assert_same_rows(state_df.select("key.attempt_id"), [(3,), (4,)])
    assert [path.name for path in tmp_path.glob("*_progress/state/*")] == ["0"]
    hourly_df = ingest_attempts(first_batch | {5: first_batch[0]})
    assert "Exchange" not in get_executed_plan(hourly_df)
    assert [row.n_attempts for row in hourly_df.sort("hour_start").collect()] == [
        2,
        3,
        1,
    ]


def test_later_success_clears_failure_without_streaming_state(spark, tmp_path):
    def ingest_exports(*records):
        defaults = {"site_id": 1, "id_corso": "C", "flush_no": 0}
        rows = [
            defaults | dict(zip(("run_id", "source_url", "error"), record))
            for record in records
        ]
        path = tmp_path / f"inbox/teaching_exports/{time.time_ns()}.parquet"
        write_rows(path, "teaching_exports", rows)
        runs_df = monitors.track_runs(spark, str(tmp_path / "inbox"), str(tmp_path))
        return runs_df.select("run_id", "n_written", "n_teachings", "n_failed")

    initial_df = ingest_exports(
        (1, "a", "timeout"), (1, "a", "timeout"), (1, "b", None), (2, "a", "timeout")
    )
    assert_same_rows(initial_df, [(1, 3, 2, 1), (2, 1, 1, 1)])
    ingest_exports((1, "a", None), (1, "b", "timeout"))
    assert_same_rows(ingest_exports(), [(1, 5, 2, 0), (2, 1, 1, 1)])
    assert not list(tmp_path.glob("*_progress/state/*"))


def test_live_ingestion_resumes_after_archive_replay(spark, awkward_dir, tmp_path):
    archive_rows = read_rows(awkward_dir, "teaching_exports")
    monitors.stream_run_progress(spark, awkward_dir, str(tmp_path))
    with pytest.raises(FileExistsError):
        monitors.stream_run_progress(spark, awkward_dir, str(tmp_path))
    live_rows = [archive_rows[0] | {"row_id": -1}]
    write_rows(
        tmp_path / "inbox/teaching_exports/live.parquet", "teaching_exports", live_rows
    )
    runs = monitors.track_runs(spark, str(tmp_path / "inbox"), str(tmp_path)).collect()
    assert sum(run.n_written for run in runs) == len(archive_rows) + 1


def test_archive_directory_is_replayed_in_place(spark, awkward_dir, tmp_path):
    archive_dir = tmp_path / "archive/fetch_log.parquet"
    output_dir = tmp_path / "output"
    rows = read_rows(awkward_dir, "fetch_log")
    for file_index in (0, 1):
        write_rows(
            archive_dir / f"day {{{file_index}}}.parquet",
            "fetch_log",
            rows[file_index::3] + rows[:5],
        )
    monitors.stream_fetch_health(spark, str(archive_dir.parent), str(output_dir))
    assert sorted(
        path.name for path in output_dir.glob("*_progress/commits/[0-9]")
    ) == ["0", "1"]
    write_rows(archive_dir / "later.parquet", "fetch_log", rows[2::3])
    result_df = monitors.stream_fetch_health(
        spark, str(archive_dir.parent), str(output_dir)
    )
    assert_same_rows(result_df, monitors.stream_fetch_health(spark, awkward_dir))
    assert not (output_dir / "inbox").exists()


def test_most_duplicates_are_dropped_before_the_stateful_operator(spark, tmp_path):
    rows = [{"attempt_id": n % 3} for n in range(30_000)]
    write_rows(tmp_path / "fetch_log/0.parquet", "fetch_log", rows)
    deduplicated_df = deduplicate_stream(
        runner.read_inbox(spark, str(tmp_path), "fetch_log"), ["attempt_id"]
    )
    writer = deduplicated_df.writeStream.format("noop").trigger(availableNow=True)
    query = writer.option("checkpointLocation", str(tmp_path / "progress")).start()
    query.awaitTermination()
    state_metrics = query.lastProgress.stateOperators[0]
    assert (
        state_metrics.numRowsTotal == 3
        and state_metrics.customMetrics["numDroppedDuplicateRows"] < 30
    )
