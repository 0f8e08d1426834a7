"""Fetch log reports by request, address and host."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.fields import UNKNOWN_ERROR
from aulario.functions.urls import address
from aulario.operators.dedupe import latest
from aulario.operators.joins import salted_join
from aulario.sources.tables import read_table

ATTEMPT_ORDER = ("started_at", "attempt_id")

# The crawler's retry policy: attempts per request, backoff step per failed attempt, page timeout.
MAX_ATTEMPTS = 3
BACKOFF_STEP_MS = 500
TIMEOUT_MS = 20_000


def deduplicate_attempts(log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per attempt with its id and ``columns``, dropping duplicate deliveries.

    Duplicates are identical in every column. Using ``distinct`` lets Spark skip this shuffle when
    the downstream query is insensitive to duplicates.
    """
    return log.select("attempt_id", *columns).distinct()


def _with_address(df: DataFrame) -> DataFrame:
    return df.withColumn("address", address(F.col("url"))).filter("address != ''")


def settle(
    log: DataFrame, successful_attempts: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return each request's first attempt in ``successful_attempts``, or else its last attempt.

    ``log`` supplies the columns to return for that attempt, and ``ok`` is set to whether it
    succeeded. ``n_attempts`` and any extra ``aggregates`` cover the distinct attempts up to and
    including it.
    """
    sort_key = F.struct(*ATTEMPT_ORDER)
    first_success = F.col("success")
    successes = successful_attempts.groupBy("request_id").agg(
        F.min(sort_key).alias("success")
    )
    attempts = (
        salted_join(log.distinct(), successes, ["request_id"], ["attempt_id"], like=log)
        .filter(first_success.isNull() | (sort_key <= first_success))
        .withColumn("ok", sort_key.eqNullSafe(first_success))
        .drop("success")
    )
    return latest(
        attempts,
        ["request_id"],
        ATTEMPT_ORDER,
        F.count("*").alias("n_attempts"),
        *aggregates,
    )


def attempt_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one outcome per request, with the total backoff time of its failed attempts."""
    log = read_table(spark, data_dir, "fetch_log")
    attempts = log.select(
        "request_id", *ATTEMPT_ORDER, "attempt", "url", "page_id", "error"
    )
    backoff = F.when(F.col("ok"), 0).otherwise(
        BACKOFF_STEP_MS * (F.col("attempt").cast("long") + 1)
    )
    error = F.when(~F.col("ok"), F.coalesce("error", F.lit(UNKNOWN_ERROR))).alias(
        "error"
    )
    return settle(
        attempts, log.filter("ok"), F.sum(backoff).alias("backoff_ms")
    ).select(
        "request_id",
        "attempt_id",
        "url",
        "ok",
        "page_id",
        error,
        "n_attempts",
        "backoff_ms",
    )


def get_addresses_to_refetch(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Return the requested addresses that were never attempted or whose last attempt failed."""
    log = _with_address(log)
    sort_key = F.struct(*ATTEMPT_ORDER)
    successes = (
        log.filter("ok").groupBy("address").agg(F.max(sort_key).alias("success"))
    )
    failures = deduplicate_attempts(
        log.filter("NOT ok"), "address", "started_at", "error"
    )
    unresolved = salted_join(
        failures, successes, ["address"], ["attempt_id"], like=log
    ).filter(F.col("success").isNull() | (sort_key > F.col("success")))
    n_failures = F.count("*").alias("n_failures")
    latest_failures = latest(
        unresolved.drop("success"), ["address"], ATTEMPT_ORDER, n_failures
    )
    return (
        _with_address(requests)
        .groupBy("address")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct("id_corso").alias("n_courses"),
        )
        .join(successes, "address", "left")
        .join(latest_failures, "address", "left")
        .filter("n_failures IS NOT NULL OR success IS NULL")
        .select(
            "address",
            "n_requests",
            "n_courses",
            F.coalesce("n_failures", F.lit(0)).alias("n_failures"),
            F.col("started_at").alias("last_tried_at"),
            F.col("error").alias("last_error"),
        )
    )


def approx_site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct URLs attempted and loaded per host, by UTC day and overall.

    The log is scanned once to build daily HyperLogLog sketches (standard error under 1%), which are
    merged for the overall estimate.
    """
    url_hash = F.xxhash64("url")
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds("started_at") / 86_400).cast("int")
    )
    daily_sketches = (
        read_table(spark, data_dir, "fetch_log")
        .groupBy("host", day.cast("string").alias("day"))
        .agg(
            F.hll_sketch_agg(url_hash, 14).alias("urls_tried"),
            F.hll_sketch_agg(F.when(F.col("ok"), url_hash), 14).alias("urls_loaded"),
        )
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("urls_tried", "urls_loaded")
    )
    periods = daily_sketches.withColumn(
        "period", F.explode(F.array("day", F.lit("all")))
    )
    return periods.groupBy("host", "period").agg(*estimates)


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per host (0.1% rank error) for tuning the page timeout."""
    timed_attempts = read_table(spark, data_dir, "fetch_log").filter(
        "ok AND elapsed_ms IS NOT NULL"
    )
    return (
        deduplicate_attempts(timed_attempts, "host", "elapsed_ms")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_timed"),
            F.count_if(F.col("elapsed_ms") > TIMEOUT_MS).alias("n_slow"),
            F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], 1000).alias("at"),
        )
        .selectExpr(
            "host", "n_timed", "n_slow", "at[0] p50_ms", "at[1] p95_ms", "at[2] p99_ms"
        )
    )


def approx_hot_urls(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the heavy hitters: addresses that receive at least ``share`` of all requests.

    Requests are first counted in ``64 / share`` hash buckets. At most ``1 / share`` buckets can
    contain a heavy hitter, and only their addresses are counted, so the long tail is not shuffled.
    """
    requests = _with_address(read_table(spark, data_dir, "teaching_requests")).select(
        "address",
        F.pmod(F.xxhash64("address"), F.lit(math.ceil(64 / share))).alias("bucket"),
    )
    bucket_counts = requests.groupBy("bucket").count()
    is_hot = F.col("count") / bucket_counts.agg(F.sum("count")).scalar() >= share
    return (
        requests.join(F.broadcast(bucket_counts.filter(is_hot)), "bucket", "left_semi")
        .groupBy("address")
        .count()
        .filter(is_hot)
        .withColumnRenamed("count", "est_requests")
    )
