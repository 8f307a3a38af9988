"""From raw lines to an event table: fields, time of day, buckets, lengths and bad rows.

Each function adds columns to whatever DataFrame it receives and keeps the others, so callers
decide which identifying columns (``file_path``, ``byte_offset``, ``host`` ...) travel along.
Column pruning drops any parsed field a later step does not use, so parsing everything up front
costs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.parsing import (
    body_col,
    level_col,
    message_col,
    strip_trailing_cr,
    time_text_col,
    tod_ms_col,
    utf16_length,
)
from loglens.functions.timeofday import fold_noon_col, format_hms, require_time_of_day

# Fields the reports need, in the order in which a missing one is reported.
REQUIRED_FIELDS = ("tod_ms", "level", "message")


def scan_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines as a text reader yields them: one trailing carriage return removed."""
    return lines.withColumn(line_col, strip_trailing_cr(line_col))


def structure_log_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``time_text``, ``level``, ``message`` and ``tod_ms`` parsed from ``line``.

    The stored line is kept as it is; parsing works on the line without a trailing carriage
    return. Missing fields are null, and an empty or blank-only line is null in all four.
    """
    text = strip_trailing_cr(line_col)
    return lines.withColumns(
        {
            "time_text": time_text_col(text),
            "level": level_col(text),
            "message": message_col(text),
        }
    ).withColumn("tod_ms", tod_ms_col("time_text"))


def with_body(logs: DataFrame) -> DataFrame:
    """Add ``body``: the message without its one leading blank."""
    return logs.withColumn("body", body_col("message"))


def with_time_of_day(lines: DataFrame, fold_noon: bool = False) -> DataFrame:
    """Add ``tod_ms`` from ``time_text``; with ``fold_noon`` hour 12 reads as hour 0.

    The folded reading is how a lenient 12-hour clock field parses ``12:xx``; use it only to
    reproduce reports made that way.
    """
    df = lines if "time_text" in lines.columns else structure_log_lines(lines)
    df = df.withColumn("tod_ms", tod_ms_col("time_text"))
    return df.withColumn("tod_ms", fold_noon_col("tod_ms")) if fold_noon else df


def with_time_of_day_folded(logs: DataFrame) -> DataFrame:
    """Add ``tod_ms_folded``: ``tod_ms`` with 12:xx read as 00:xx (null stays null)."""
    return logs.withColumn("tod_ms_folded", fold_noon_col("tod_ms"))


def malformed_log_lines(logs: DataFrame, required: tuple[str, ...] = REQUIRED_FIELDS) -> DataFrame:
    """Rows a report cannot process, with ``reason``: the first required field that is null."""
    reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return logs.withColumn("reason", reason).where(F.col("reason").isNotNull())


def drop_malformed(logs: DataFrame, required: tuple[str, ...] = REQUIRED_FIELDS) -> DataFrame:
    """Rows with every required field present."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return logs.where(cond)


def check_interval(interval_s: int) -> int:
    """Bucket width in milliseconds; the width must be a positive number of seconds."""
    if interval_s is None or int(interval_s) <= 0:
        raise ValueError(f"interval_s must be a positive number of seconds, got {interval_s!r}")
    return int(interval_s) * 1000


def bucket_start_col(tod_ms: str, start_ms: int, width_ms: int):
    """Start of the tumbling bucket holding ``tod_ms``; buckets are anchored at ``start_ms``.

    ``pmod`` keeps the remainder non-negative, so rows before the anchor get earlier buckets.
    """
    t = F.col(tod_ms)
    return t - F.pmod(t - F.lit(start_ms), F.lit(width_ms))


def interval_label_col(bucket_start_ms: str, width_ms: int):
    """``HH:mm:ss-HH:mm:ss`` label of a bucket; milliseconds dropped, the end not clipped."""
    s = F.col(bucket_start_ms)
    return F.concat(format_hms(s), F.lit("-"), format_hms(s + F.lit(width_ms)))


def with_time_buckets(logs: DataFrame, start: str, interval_s: int) -> DataFrame:
    """Assign each timed row to a fixed-width bucket anchored at ``start`` (ms included).

    Adds ``bucket_start_ms``, ``bucket_end_ms`` and ``interval_label``; rows with a null
    ``tod_ms`` are dropped. Buckets are half-open: ``bucket_start_ms <= tod_ms < bucket_end_ms``.
    """
    start_ms = require_time_of_day(start, "start")
    width_ms = check_interval(interval_s)
    return (
        logs.where(F.col("tod_ms").isNotNull())
        .withColumn("bucket_start_ms", bucket_start_col("tod_ms", start_ms, width_ms))
        .withColumn("bucket_end_ms", F.col("bucket_start_ms") + F.lit(width_ms))
        .withColumn("interval_label", interval_label_col("bucket_start_ms", width_ms))
    )


def message_lengths(logs: DataFrame, needle: str = "") -> DataFrame:
    """Rows whose message contains ``needle`` (ignoring case), with ``n_chars``.

    ``n_chars`` is the message length in UTF-16 code units, leading blank included. Rows need a
    non-null ``time_text`` and ``message``; no time filter applies.
    """
    from loglens.operators.filters import filter_message_contains

    df = filter_message_contains(logs.where(F.col("time_text").isNotNull()), needle)
    return df.withColumn("n_chars", utf16_length("message"))
