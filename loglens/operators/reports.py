"""The four log reports and the steps that order and thin them.

* Lines per level (:func:`level_counts`).
* Lines per level inside a time range whose message holds a text (:func:`level_counts_in_range`).
* Matching ERROR lines per time bucket (:func:`error_counts_by_interval`), then one bucket per
  distinct count, busiest first (:func:`top_error_intervals`).
* Message characters summed per raw timestamp (:func:`char_counts_by_timestamp`).

Every aggregation is a ``groupBy`` on a narrow key, which Spark plans as a partial aggregate
before the shuffle and a final one after it, so a hot key (one level holding a third of all
rows) is combined on the map side and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.timeofday import require_time_of_day
from loglens.operators.filters import (
    contains_condition,
    filter_level,
    regex_condition,
    time_range_condition,
)
from loglens.operators.structure import (
    bucket_start_col,
    check_interval,
    interval_label_col,
    message_lengths,
    with_body,
)


def level_counts(logs: DataFrame) -> DataFrame:
    """Lines per level with no filter; rows without a level are not counted."""
    return (
        logs.where(F.col("level").isNotNull())
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def qualifying_in_range(logs: DataFrame, start: str, end: str, needle: str) -> DataFrame:
    """Rows strictly inside the range whose message contains ``needle``.

    A null time or message fails these tests by itself; a null level is left for the caller,
    whose grouping or level test drops it, so no field is parsed more often than needed.
    """
    start_ms = require_time_of_day(start, "start")
    end_ms = require_time_of_day(end, "end")
    if needle is None:
        raise ValueError("needle must be a string; use '' to match every message")
    return logs.where(time_range_condition(start_ms, end_ms) & contains_condition(needle))


def level_counts_in_range(logs: DataFrame, start: str, end: str, needle: str = "") -> DataFrame:
    """Matching lines per level inside an exclusive time-of-day range."""
    return level_counts(qualifying_in_range(logs, start, end, needle))


def count_by_bucket(rows: DataFrame, start: str, interval_s: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """Count rows per (keys, bucket) and label the buckets after aggregating.

    The grouping key is the numeric bucket start, which is cheaper to hash than a label; the
    label is formatted once per output row.
    """
    start_ms = require_time_of_day(start, "start")
    width_ms = check_interval(interval_s)
    return (
        rows.withColumn("bucket_start_ms", bucket_start_col("tod_ms", start_ms, width_ms))
        .groupBy(*keys, "bucket_start_ms")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("interval_label", interval_label_col("bucket_start_ms", width_ms))
    )


def error_counts_by_interval(
    logs: DataFrame,
    start: str,
    end: str,
    interval_s: int,
    needle: str = "",
    level: str = "ERROR",
) -> DataFrame:
    """Matching ERROR lines per bucket anchored at ``start``; empty buckets give no row."""
    check_interval(interval_s)
    rows = filter_level(qualifying_in_range(logs, start, end, needle), level)
    return count_by_bucket(rows, start, interval_s).select("interval_label", "n")


def one_interval_per_count(counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One bucket per distinct count: the smallest label in binary order.

    ``min`` is deterministic where ``first`` or ``dropDuplicates`` are not.
    """
    return counts.groupBy(*keys, "n").agg(F.min("interval_label").alias("interval_label"))


def top_error_intervals(
    logs: DataFrame, start: str, end: str, interval_s: int, needle: str = ""
) -> DataFrame:
    """Buckets of matching ERROR lines, busiest first, one bucket per distinct count.

    The bucket counts (at most one row per bucket of the day) are range-partitioned by count
    once; that partitioning already clusters equal counts for the per-count minimum and orders
    the partitions, so a sort inside each partition finishes the global order without another
    exchange.
    """
    counts = error_counts_by_interval(logs, start, end, interval_s, needle)
    by_count = counts.repartitionByRange(F.desc("n"))
    return (
        one_interval_per_count(by_count)
        .sortWithinPartitions(F.desc("n"))
        .select("n", "interval_label")
    )


def sort_by_count_desc(counts: DataFrame) -> DataFrame:
    """Swap ``label,count`` to ``count,label``, numbered by count descending then label.

    The input is a bucket report: at most one row per bucket of the day (86,400 rows for
    one-second buckets), so numbering it in one ordered window is bounded.
    """
    w = Window.orderBy(F.desc("n"), F.asc("interval_label"))
    return counts.select(
        F.row_number().over(w).cast("long").alias("pos"), "n", "interval_label"
    )


def rank_intervals(counts: DataFrame) -> DataFrame:
    """Dense rank of bucket counts, busiest first; ties share a rank (bucket report input)."""
    w = Window.orderBy(F.desc("n"))
    return counts.select(F.dense_rank().over(w).alias("rank"), "n", "interval_label")


def rank_error_intervals(
    logs: DataFrame, start: str, end: str, interval_s: int, regex: str, level: str = "ERROR"
) -> DataFrame:
    """Every bucket with ERROR lines whose body matches ``regex``, ranked busiest first."""
    start_ms = require_time_of_day(start, "start")
    end_ms = require_time_of_day(end, "end")
    check_interval(interval_s)
    rows = with_body(logs).where(
        (F.col("level") == F.lit(level))
        & time_range_condition(start_ms, end_ms)
        & regex_condition(regex)
    )
    return rank_intervals(count_by_bucket(rows, start, interval_s))


def cumulative_counts(counts_with_start: DataFrame) -> DataFrame:
    """Running total of ``n`` over buckets in time order (bucket report input, bounded)."""
    w = Window.orderBy("bucket_start_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts_with_start.select(
        "interval_label", "n", F.sum("n").over(w).cast("long").alias("cum_n")
    )


def cumulative_error_counts(
    logs: DataFrame, start: str, end: str, interval_s: int, needle: str = ""
) -> DataFrame:
    """Running total of matching ERROR lines over the range's buckets, in time order."""
    rows = filter_level(qualifying_in_range(logs, start, end, needle), "ERROR")
    return cumulative_counts(count_by_bucket(rows, start, interval_s))


def char_counts_by_timestamp(logs: DataFrame, needle: str = "", keys: tuple[str, ...] = ()) -> DataFrame:
    """Message characters (UTF-16 units) summed per raw ``time_text``; no time filter.

    Lines that share a timestamp -- repeats, other files, other days -- add up, in 64 bits.
    """
    return (
        message_lengths(logs, needle)
        .groupBy(*keys, "time_text")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("n_chars").cast("long").alias("n_chars"))
    )


def level_distribution_by_interval(
    logs: DataFrame, start: str, end: str, interval_s: int, regex: str
) -> DataFrame:
    """Lines per (bucket, level) inside the range whose message body matches ``regex``."""
    start_ms = require_time_of_day(start, "start")
    end_ms = require_time_of_day(end, "end")
    check_interval(interval_s)
    rows = with_body(logs).where(
        F.col("level").isNotNull()
        & time_range_condition(start_ms, end_ms)
        & regex_condition(regex)
    )
    return count_by_bucket(rows, start, interval_s, keys=("level",)).select(
        "interval_label", "level", "n"
    )
