"""Error-rate anomalies: learn each host's normal ERROR rate per time of day, flag outliers.

Lines are counted per (host, calendar day, time-of-day bucket). The baseline for a bucket is
the ERROR rate of the same host and bucket on the *other* days (so a storm does not hide
itself), pooled over those days and shrunk toward the host's overall ERROR rate by
``prior_lines`` pseudo-lines (so a bucket seen on few lines does not get an extreme baseline).
The score is a binomial z-score with one extra unit of variance,
``(errors - lines * rate) / sqrt(lines * rate * (1 - rate) + 1)``, which keeps a handful of
errors among a handful of lines from scoring as high as a real storm. A bucket is flagged when
the score exceeds ``z`` and it holds at least ``min_errors`` errors. A bucket that a host has on
one day only is held against the host's overall rate, so new hosts are scored too. A storm that
recurs at the same time every day is learned as normal for that time of day.

Everything is aggregations and joins on aggregated keys; the per-line work is one partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.manifest import with_log_date
from loglens.operators.structure import check_interval


def error_rate_anomalies(logs: DataFrame, files: DataFrame, interval_s: int = 600, z: float = 4.0, min_errors: int = 3, prior_lines: float = 10.0) -> DataFrame:
    """Flagged (host, day, bucket) rows of log lines, whose dates come from the file manifest."""
    width = check_interval(interval_s)
    per_file = (
        logs.where(F.col("tod_ms").isNotNull())
        .withColumn("bucket_ms", F.col("tod_ms") - F.pmod(F.col("tod_ms"), F.lit(width)))
        .groupBy("host", "file_path", "bucket_ms")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(F.col("level") == F.lit("ERROR"), 1)).alias("n_errors"),
        )
    )
    daily = (
        with_log_date(per_file, files)
        .where(F.col("log_date").isNotNull())
        .groupBy("host", "log_date", "bucket_ms")
        .agg(F.sum("n_lines").alias("n_lines"), F.sum("n_errors").alias("n_errors"))
    )
    return flag_buckets(daily, z, min_errors, prior_lines)


def event_rate_anomalies(events: DataFrame, interval_s: int = 3600, z: float = 4.0, min_errors: int = 3, prior_lines: float = 10.0) -> DataFrame:
    """Flagged (host, day, bucket) rows of events (host, logged_at, level). Events without a time do not count."""
    width = check_interval(interval_s)
    tod_ms = 1000 * (3600 * F.hour("logged_at") + 60 * F.minute("logged_at") + F.second("logged_at")).cast("long")
    daily = (
        events.where(F.col("logged_at").isNotNull())
        .groupBy("host", F.to_date("logged_at").alias("log_date"), (tod_ms - F.pmod(tod_ms, F.lit(width))).alias("bucket_ms"))
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count(F.when(F.col("level") == F.lit("ERROR"), 1)).alias("n_errors"))
    )
    return flag_buckets(daily, z, min_errors, prior_lines)


def flag_buckets(daily: DataFrame, z: float, min_errors: int, prior_lines: float) -> DataFrame:
    """The rows of (host, log_date, bucket_ms, n_lines, n_errors) far above their baseline, with it and their score."""
    per_bucket = daily.groupBy("host", "bucket_ms").agg(
        F.sum("n_lines").alias("bucket_lines"),
        F.sum("n_errors").alias("bucket_errors"),
    )
    per_host = daily.groupBy("host").agg(
        (F.sum("n_errors") / F.sum("n_lines")).alias("host_rate")
    )
    other_lines = F.col("bucket_lines") - F.col("n_lines")
    other_errors = F.col("bucket_errors") - F.col("n_errors")
    rate = (other_errors + F.lit(prior_lines) * F.col("host_rate")) / (other_lines + F.lit(prior_lines))
    expected = F.col("n_lines") * F.col("baseline_rate")
    variance = expected * (F.lit(1.0) - F.col("baseline_rate"))
    scored = (
        daily.join(per_bucket, ["host", "bucket_ms"])
        .join(per_host, "host")
        .withColumn("baseline_rate", rate)
        .withColumn("expected_errors", expected)
        .withColumn("score", (F.col("n_errors") - expected) / F.sqrt(variance + F.lit(1.0)))
    )
    return scored.where((F.col("score") > F.lit(z)) & (F.col("n_errors") >= F.lit(min_errors))).select(
        "host",
        "log_date",
        F.timestamp_add("MILLISECOND", F.col("bucket_ms"), F.col("log_date").cast("timestamp_ntz")).alias(
            "bucket_start"
        ),
        F.col("n_lines").cast("long").alias("n_lines"),
        F.col("n_errors").cast("long").alias("n_errors"),
        (F.col("n_errors") / F.col("n_lines")).alias("error_rate"),
        "baseline_rate",
        "expected_errors",
        "score",
    )
