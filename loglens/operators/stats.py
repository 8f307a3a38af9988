"""Descriptive reports: length statistics, top-k lists, malformed shares and the noon reading.

Top-k lists use ``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k followed by
one merge of at most k rows per partition; the numbering window then sees only k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.parsing import logger_col, strip_trailing_cr, utf16_length
from loglens.functions.timeofday import fold_noon_col, fold_noon_ms, format_hms, require_time_of_day
from loglens.operators.filters import contains_condition, time_range_condition
from loglens.operators.structure import REQUIRED_FIELDS, with_body


def numbered_top_k(counts: DataFrame, order: list, k: int, pos_type: str = "int") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k (fewer when fewer rows exist)."""
    if k <= 0:
        raise ValueError("k must be positive")
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast(pos_type))


def message_length_stats_by_level(logs: DataFrame) -> DataFrame:
    """Per level: messages and their min, max, total and mean length (UTF-16 code units)."""
    df = logs.where(F.col("level").isNotNull() & F.col("message").isNotNull()).withColumn(
        "_len", utf16_length("message")
    )
    return df.groupBy("level").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_len").alias("min_chars"),
        F.max("_len").alias("max_chars"),
        F.sum("_len").cast("long").alias("total_chars"),
    ).withColumn("avg_chars", F.col("total_chars").cast("double") / F.col("n"))


def busiest_seconds_top_k(logs: DataFrame, k: int = 20) -> DataFrame:
    """The k seconds of the day holding the most timed lines, across hosts and dates."""
    per_second = (
        logs.where(F.col("tod_ms").isNotNull())
        .groupBy(F.floor(F.col("tod_ms") / F.lit(1000)).alias("_sec"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("second_label", format_hms(F.col("_sec") * F.lit(1000)))
    )
    top = numbered_top_k(per_second, [F.desc("n"), F.asc("second_label")], k)
    return top.select("pos", "second_label", "n")


def top_error_messages(logs: DataFrame, k: int = 50, level: str = "ERROR") -> DataFrame:
    """The k most frequent ERROR message bodies, compared exactly."""
    counts = (
        with_body(logs)
        .where((F.col("level") == F.lit(level)) & F.col("body").isNotNull())
        .groupBy("body")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return numbered_top_k(counts, [F.desc("n"), F.asc("body")], k).select("pos", "body", "n")


def malformed_share_by_host(logs: DataFrame) -> DataFrame:
    """Per (host, reason): lines a report cannot process, all lines of the host, and the share."""
    reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS])
    per_reason = logs.groupBy("host", reason.alias("reason")).agg(F.count(F.lit(1)).alias("n"))
    per_host = Window.partitionBy("host")
    return (
        per_reason.withColumn("n_lines", F.sum("n").over(per_host).cast("long"))
        .where(F.col("reason").isNotNull())
        .select(
            "host",
            "reason",
            F.col("n").alias("n_malformed"),
            "n_lines",
            (F.col("n").cast("double") / F.col("n_lines")).alias("share"),
        )
    )


def noon_fold_differences(
    logs: DataFrame, start: str = "00:30:00.000", end: str = "12:40:00.000", needle: str = ""
) -> DataFrame:
    """Per level: range counts on a 24-hour clock next to the 12-hour lenient reading.

    Under the lenient reading both the rows' times and the two bounds have 12:xx turned into
    00:xx. Both counts come from one pass.
    """
    start_ms = require_time_of_day(start, "start")
    end_ms = require_time_of_day(end, "end")
    base = logs.where(
        F.col("tod_ms").isNotNull()
        & F.col("level").isNotNull()
        & F.col("message").isNotNull()
        & contains_condition(needle)
    ).withColumn("_folded", fold_noon_col("tod_ms"))
    in_24h = time_range_condition(start_ms, end_ms)
    in_folded = time_range_condition(fold_noon_ms(start_ms), fold_noon_ms(end_ms), "_folded")
    return (
        base.groupBy("level")
        .agg(
            F.count(F.when(in_24h, 1)).alias("n_24h"),
            F.count(F.when(in_folded, 1)).alias("n_folded"),
        )
        .where((F.col("n_24h") > 0) | (F.col("n_folded") > 0))
    )


def error_counts_by_logger(lines: DataFrame, level: str = "ERROR") -> DataFrame:
    """Per logger: lines, ERROR lines and their share, so noisy components stand out."""
    parsed = lines.select(
        logger_col(strip_trailing_cr("line")).alias("logger"), F.col("level")
    ).where(F.col("logger").isNotNull())
    return (
        parsed.groupBy("logger")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(F.col("level") == F.lit(level), 1)).alias("n_errors"),
        )
        .withColumn("error_share", F.col("n_errors").cast("double") / F.col("n_lines"))
    )
