"""Row filters over the event table.

Every filter is a plain ``where`` on built-in expressions, so Catalyst can combine them, push
them below projections and evaluate them inside generated code. Null inputs never pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.parsing import body_col
from loglens.functions.timeofday import require_time_of_day


def time_range_condition(start_ms: int, end_ms: int, tod_col: str = "tod_ms"):
    """Strictly between the two bounds; ``start >= end`` selects nothing (no wrap at midnight).

    Written as ``|2t - (start + end)| < end - start``, which for integers is exactly
    ``start < t < end`` and is false when ``start >= end``. It references ``t`` once, so when
    the optimizer pushes the filter down and inlines the time parsing, the parsing appears once
    instead of twice.
    """
    t = F.col(tod_col)
    return F.abs(t * F.lit(2) - F.lit(start_ms + end_ms)) < F.lit(end_ms - start_ms)


def filter_time_range(logs: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose time of day lies strictly between ``start`` and ``end`` (both exclusive)."""
    start_ms = require_time_of_day(start, "start")
    end_ms = require_time_of_day(end, "end")
    return logs.where(time_range_condition(start_ms, end_ms))


def contains_condition(needle: str, message_col: str = "message"):
    """The lower-cased message contains the lower-cased needle as a literal substring.

    Both sides are lower-cased by Spark, so the needle folds exactly like the data. An empty
    needle matches every non-null message.
    """
    return F.lower(F.col(message_col)).contains(F.lower(F.lit(needle)))


def filter_message_contains(logs: DataFrame, needle: str = "") -> DataFrame:
    """Rows whose message contains ``needle``, ignoring case; thread and logger are not searched."""
    if needle is None:
        raise ValueError("needle must be a string; use '' to match every message")
    return logs.where(contains_condition(needle))


def filter_level(logs: DataFrame, level: str = "ERROR") -> DataFrame:
    """Rows whose level equals ``level`` exactly (case-sensitive)."""
    return logs.where(F.col("level") == F.lit(level))


def regex_condition(regex: str, body: str = "body"):
    """``body`` holds at least one match of a Java regular expression anywhere."""
    return F.col(body).rlike(regex)


def filter_message_regex(logs: DataFrame, regex: str) -> DataFrame:
    """Rows whose message body contains a match of ``regex`` (Java syntax, case-sensitive).

    Adds ``body`` (the message without its leading blank) so that ``^`` anchors at the first
    real character. An invalid regex makes the job fail.
    """
    df = logs if "body" in logs.columns else logs.withColumn("body", body_col("message"))
    return df.where(regex_condition(regex))
