"""Streaming monitors for a running crawl: request outcomes, host health and export progress."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aulario.plans.exports import RUN_KEY
from aulario.plans.fetches import MAX_ATTEMPTS
from aulario.streaming.runner import (
    MicroBatch,
    Inbox,
    run_available_now,
    read_inbox,
    replay,
)
from aulario.streaming.totals import (
    AggregateTable,
    claim_new_keys,
    aggregate_exactly_once,
)


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def track_requests(
    spark: SparkSession, inbox: str | Inbox, output_dir: str, memory_hours: float = 6
) -> DataFrame:
    """Update ``request_outcomes`` and return whether each request is done, failed or pending.

    Requests and attempts are unioned into one aggregate rather than joined, so either can arrive
    first without waiting for a match. Ids stay in the deduplication state for ``memory_hours``.
    """
    totals = AggregateTable(
        spark,
        f"{output_dir}/request_outcomes",
        "request_id bigint, requested boolean, n_attempts bigint, done_at timestamp",
        {"requested": F.max, "n_attempts": F.sum, "done_at": F.min},
    )
    requests_df = read_inbox(spark, inbox, "teaching_requests").filter("url != ''")
    request_events_df = requests_df.selectExpr(
        "request_id", "requested_at AS made_at", "true AS requested", "0 AS n_attempts"
    )
    attempt_events_df = read_inbox(spark, inbox, "fetch_log").selectExpr(
        "request_id",
        "attempt_id",
        "started_at AS made_at",
        "1 AS n_attempts",
        "IF(ok, started_at, NULL) AS done_at",
    )
    events_df = request_events_df.unionByName(
        attempt_events_df, allowMissingColumns=True
    )
    key = ["request_id", "attempt_id"]
    totals_df = aggregate_exactly_once(
        events_df, key, "made_at", timedelta(hours=memory_hours), totals
    )
    outcome = (
        F.when(F.col("done_at").isNotNull(), "done")
        .when(F.col("n_attempts") >= MAX_ATTEMPTS, "failed")
        .otherwise("pending")
    )
    requested_df = totals_df.filter("requested")
    return requested_df.select(
        "request_id", outcome.alias("outcome"), "n_attempts", "done_at"
    )


def track_hosts(
    spark: SparkSession, inbox: str | Inbox, output_dir: str, memory_hours: float = 6
) -> DataFrame:
    """Update ``fetch_health``: attempts, failures, retries and load time per host and UTC hour.

    Ids stay in the deduplication state for ``memory_hours``. Hourly windows never close, so
    attempts are counted however late they arrive.
    """
    load_ms = F.when(F.col("ok"), F.col("elapsed_ms"))
    metrics = {
        "n_attempts": F.lit(1),
        "n_failed": _indicator(~F.col("ok")),
        "n_retries": _indicator(F.col("attempt") > 0),
        "n_timed": _indicator(load_ms.isNotNull()),
        "total_ms": load_ms,
    }
    schema_ddl = "host string, hour_start timestamp, " + ", ".join(
        f"{name} bigint" for name in metrics
    )
    totals = AggregateTable(
        spark, f"{output_dir}/fetch_health", schema_ddl, dict.fromkeys(metrics, F.sum)
    )
    attempts_df = read_inbox(spark, inbox, "fetch_log").select(
        "attempt_id",
        "started_at",
        "host",
        F.window("started_at", "1 hour")["start"].alias("hour_start"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    state_ttl = timedelta(hours=memory_hours)
    totals_df = aggregate_exactly_once(
        attempts_df, ["attempt_id"], "started_at", state_ttl, totals
    )
    timing_cols = "total_ms", "n_timed"
    return totals_df.withColumn("mean_ms", F.try_divide(*timing_cols)).drop(
        *timing_cols
    )


def track_runs(spark: SparkSession, inbox: str | Inbox, output_dir: str) -> DataFrame:
    """Update and return ``run_progress``: lines written, distinct teachings and failures per run.

    A teaching increments the failure count when first seen and decrements it when first loaded.
    The stream is stateless: ``seen`` and ``loaded`` marks are deduplicated against those already
    stored for the batch's runs.
    """
    totals = AggregateTable(
        spark,
        f"{output_dir}/run_progress",
        "site_id bigint, run_id bigint, n_written bigint, n_teachings bigint, n_failed bigint, "
        "last_flush_no int, last_written_at timestamp",
        dict.fromkeys(["n_written", "n_teachings", "n_failed"], F.sum)
        | dict.fromkeys(["last_flush_no", "last_written_at"], F.max),
    )
    teaching_key = [*RUN_KEY, "id_corso", "source_url"]
    is_seen = F.col("mark") == "seen"
    marks_if_loaded = F.when(F.bool_or(F.isnull("error")), F.lit(["seen", "loaded"]))

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        teachings_df = batch_df.groupBy(*teaching_key).agg(
            F.count("*").alias("n_written"),
            F.max("flush_no").alias("last_flush_no"),
            F.max("written_at").alias("last_written_at"),
            marks_if_loaded.otherwise(F.lit(["seen"])).alias("marks"),
        )
        observation = Observation()
        run_id_bounds = (F.min("run_id").alias("first"), F.max("run_id").alias("last"))
        teachings_df = batch.keep(teachings_df.observe(observation, *run_id_bounds))
        key_ranges = {"run_id": (observation.get["first"], observation.get["last"])}
        marks_df = teachings_df.select(*teaching_key, F.explode("marks").alias("mark"))
        deltas_df = claim_new_keys(
            marks_df,
            marks_df.columns,
            f"{totals.path}_counted",
            batch,
            spans=key_ranges,
        ).select(
            *RUN_KEY,
            _indicator(is_seen).alias("n_teachings"),
            F.when(is_seen, 1).otherwise(-1).alias("n_failed"),
        )
        totals.add(teachings_df.unionByName(deltas_df, allowMissingColumns=True), batch)

    exports_df = read_inbox(spark, inbox, "teaching_exports")
    run_available_now(
        exports_df.select(*teaching_key, "flush_no", "written_at", "error"),
        totals.path,
        process_batch,
    )
    return totals.read()


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all requests and attempts through ``track_requests``."""
    return replay(
        spark, track_requests, data_dir, output_dir, "teaching_requests", "fetch_log"
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all attempts through ``track_hosts``."""
    return replay(spark, track_hosts, data_dir, output_dir, "fetch_log")


def stream_run_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all exported teaching lines through ``track_runs``."""
    return replay(spark, track_runs, data_dir, output_dir, "teaching_exports")
