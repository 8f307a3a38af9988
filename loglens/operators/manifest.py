"""Reports that need the file manifest: calendar dates, services, gaps and delays.

Log lines carry only a time of day; the date comes from the manifest (``log_files.log_date``) or,
for files the manifest does not list, from the ``app.YYYY-MM-DD`` part of the file name.

Joins with the manifest are plain equi-joins on ``file_path``: Spark broadcasts the manifest
while its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a
sort-merge join (with adaptive skew splitting) beyond it, so nothing is broadcast unchecked.
Where the report is an aggregate, lines are pre-aggregated per file before the join, so the
join sees one row per file and key instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.structure import check_interval, with_body

# The date in a log file name such as ``app.2026-03-02.0.log.gz``.
FILE_NAME_DATE_REGEX = r"app\.([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$"


def date_from_file_name(file_path: str = "file_path"):
    """The ``YYYY-MM-DD`` date after ``app.`` in the file name; null when absent or invalid."""
    text = F.regexp_extract(F.col(file_path), FILE_NAME_DATE_REGEX, 1)
    return F.when(text != F.lit(""), text.try_cast("date"))


def event_time_col(log_date: str = "log_date", tod_ms: str = "tod_ms"):
    """Midnight of ``log_date`` plus ``tod_ms`` milliseconds, as a timestamp without time zone."""
    return F.timestamp_add("MILLISECOND", F.col(tod_ms), F.col(log_date).cast("timestamp_ntz"))


def with_log_date(rows: DataFrame, files: DataFrame, *columns: str) -> DataFrame:
    """Add ``log_date``: the manifest's date for listed files, else the date in the file name.

    Further manifest ``columns`` come from the same join and are null for files it does not list.
    """
    dates = files.select("file_path", F.col("log_date").alias("_listed_date"), *columns)
    return (
        rows.join(dates, "file_path", "left")
        .withColumn("log_date", F.coalesce("_listed_date", date_from_file_name("file_path")))
        .drop("_listed_date")
    )


def event_dates_from_file_names(logs: DataFrame, files: DataFrame, *columns: str) -> DataFrame:
    """Every timed row with its ``log_date``, calendar ``event_time`` and manifest ``columns``."""
    timed = logs.where(F.col("tod_ms").isNotNull())
    return with_log_date(timed, files, *columns).withColumn("event_time", event_time_col())


def level_counts_by_host_day(logs: DataFrame, files: DataFrame) -> DataFrame:
    """Lines per (host, log date, level); rows without a level are not counted."""
    per_file = (
        logs.where(F.col("level").isNotNull())
        .groupBy("host", "file_path", "level")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        with_log_date(per_file, files)
        .groupBy("host", "log_date", "level")
        .agg(F.sum("n").cast("long").alias("n"))
    )


def level_counts_by_service(logs: DataFrame, files: DataFrame) -> DataFrame:
    """Lines per (service, level); files missing from the manifest form the null service."""
    per_file = (
        logs.where(F.col("level").isNotNull())
        .groupBy("file_path", "level")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    services = files.select("file_path", "service")
    return (
        per_file.join(services, "file_path", "left")
        .groupBy("service", "level")
        .agg(F.sum("n").cast("long").alias("n"))
    )


def error_share_by_service_day(logs: DataFrame, files: DataFrame) -> DataFrame:
    """Per (service, log date): lines with a level, ERROR lines and their share.

    Lines are counted per file first, so the manifest join sees one row per file; files the
    manifest does not list form the null service and take their date from the file name.
    """
    per_file = (
        logs.where(F.col("level").isNotNull())
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(F.col("level") == F.lit("ERROR"), 1)).alias("n_errors"),
        )
    )
    return (
        with_log_date(per_file, files, "service")
        .groupBy("service", "log_date")
        .agg(F.sum("n_lines").cast("long").alias("n_lines"), F.sum("n_errors").cast("long").alias("n_errors"))
        .withColumn("error_share", F.col("n_errors").cast("double") / F.col("n_lines"))
    )


def manifest_gaps(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Listed files without lines (``no_lines``) and line files missing from the manifest."""
    per_file = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_rows"))
    listed = files.select("file_path", F.lit(True).alias("_listed")).distinct()
    joined = per_file.join(listed, "file_path", "full")
    return joined.where(F.col("_listed").isNull() | F.col("n_rows").isNull()).select(
        "file_path",
        F.when(F.col("n_rows").isNull(), F.lit("no_lines")).otherwise(F.lit("not_listed")).alias("kind"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )


def late_arrivals(logs: DataFrame, files: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per host: timed rows, rows received more than ``late_after_s`` after they were written,
    and the largest delay in whole seconds (rounded down, may be negative)."""
    timed = event_dates_from_file_names(logs, files)
    delay_us = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at"))
    return (
        timed.withColumn("_delay_us", delay_us)
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("n_timed"),
            F.count(F.when(F.col("_delay_us") > F.lit(late_after_s * 1_000_000), 1)).alias("n_late"),
            F.max("_delay_us").alias("_max_us"),
        )
        .select(
            "host",
            "n_timed",
            "n_late",
            F.floor(F.col("_max_us") / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
        )
    )


def error_counts_by_day_bucket(logs: DataFrame, files: DataFrame, interval_s: int = 600) -> DataFrame:
    """ERROR lines per calendar day and bucket anchored at midnight, so days no longer merge."""
    width = check_interval(interval_s)
    per_file = (
        logs.where((F.col("level") == F.lit("ERROR")) & F.col("tod_ms").isNotNull())
        .withColumn("_bucket_ms", F.col("tod_ms") - F.pmod(F.col("tod_ms"), F.lit(width)))
        .groupBy("file_path", "_bucket_ms")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        with_log_date(per_file, files)
        .groupBy("log_date", "_bucket_ms")
        .agg(F.sum("n").cast("long").alias("n"))
        .select("log_date", event_time_col("log_date", "_bucket_ms").alias("bucket_start"), "n")
    )


def error_kind_col(body: str = "body"):
    """The message with each blank-separated part that holds an ASCII digit replaced by ``<*>``.

    The pattern starts only at the beginning of a part and never steps back, so it takes linear time.
    """
    return F.regexp_replace(F.col(body), r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", "<*>")


def error_kind_history(logs: DataFrame, files: DataFrame, level: str = "ERROR") -> DataFrame:
    """Each kind of ERROR message on each day: rows, hosts, and days since it was last seen.

    A kind is the message without what varies (see :func:`error_kind_col`). ``days_since_seen`` is null
    on a kind's first day. Lines are counted per file first, so the manifest join and the second
    aggregation see one row for each file and kind; the last step orders the days of one kind.
    """
    errors = with_body(logs.where(F.col("level") == F.lit(level))).where(F.col("body").isNotNull())
    per_file = errors.groupBy("file_path", "host", error_kind_col().alias("kind")).agg(F.count(F.lit(1)).alias("n"))
    daily = with_log_date(per_file, files).groupBy("kind", "log_date").agg(F.sum("n").cast("long").alias("n"), F.countDistinct("host").alias("n_hosts"))
    seen = F.lag("log_date").over(Window.partitionBy("kind").orderBy("log_date"))
    return daily.withColumn("days_since_seen", F.datediff("log_date", seen))


def delivery_delay_quantiles_by_service(
    logs: DataFrame, files: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Per service: timed lines and approximate 50th, 90th and 99th percentile of the delivery
    delay (``received_at`` minus the line's calendar time) in whole seconds, rounded down.

    The manifest supplies dates and services (files it does not list form the null service);
    quantiles come from ``percentile_approx`` summaries, so memory per service is bounded and
    each value's rank is within ``n / accuracy`` of the requested rank.
    """
    timed = event_dates_from_file_names(logs, files, "service").where(F.col("event_time").isNotNull())
    delay_s = F.floor(
        F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at")) / F.lit(1_000_000)
    )
    q = F.percentile_approx("_delay_s", [0.5, 0.9, 0.99], accuracy)
    return (
        timed.select("service", delay_s.cast("long").alias("_delay_s"))
        .groupBy("service")
        .agg(F.count(F.lit(1)).alias("n_timed"), q.alias("_q"))
        .select(
            "service",
            "n_timed",
            F.col("_q")[0].alias("p50_delay_s"),
            F.col("_q")[1].alias("p90_delay_s"),
            F.col("_q")[2].alias("p99_delay_s"),
        )
    )
