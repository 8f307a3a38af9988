"""Run the range reports for every stored parameter set in a single pass over the lines.

The settings table is configuration: a handful of rows that does not grow with the logs. It is
validated with Spark expressions, listed once per hour its range touches, its size is checked,
and only then is it broadcast and joined to the lines on the hour, with the setting's own
condition (time range and search text) on top. Each line is read once for all settings instead
of once per setting, and meets only the settings that cover its hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.parsing import tod_ms_col
from loglens.functions.timeofday import format_hms

MINUTE_MS = 60_000


def valid_settings(settings: DataFrame, need_interval: bool) -> DataFrame:
    """Settings whose times are valid ``HH:mm:ss.SSS``, whose pattern is set, and (when asked)
    whose interval is positive; with times in milliseconds and the pattern lower-cased."""
    df = settings.select(
        "setting_id",
        tod_ms_col("start_time").alias("start_ms"),
        tod_ms_col("end_time").alias("end_ms"),
        (F.col("interval_s").cast("long") * F.lit(1000)).alias("width_ms"),
        F.lower("pattern").alias("needle"),
    )
    cond = F.col("start_ms").isNotNull() & F.col("end_ms").isNotNull() & F.col("needle").isNotNull()
    if need_interval:
        cond = cond & F.col("width_ms").isNotNull() & (F.col("width_ms") > 0)
    return df.where(cond)


def _settings_by_minute(settings: DataFrame) -> DataFrame:
    """One row per (setting, minute of the day its range touches); none when start >= end."""
    first = F.floor(F.col("start_ms") / F.lit(MINUTE_MS))
    last = F.floor((F.col("end_ms") - F.lit(1)) / F.lit(MINUTE_MS))
    minutes = F.when(F.col("start_ms") < F.col("end_ms"), F.sequence(first, last)).otherwise(F.array())
    return settings.withColumn("_minute", F.explode(minutes))


def _matches_per_setting(logs: DataFrame, settings: DataFrame, need_interval: bool) -> DataFrame:
    """Lines joined with every setting whose range and text they match.

    A range join written as an equi-join: each setting is listed once per minute of the day
    its range touches (at most 1,440 rows per setting) and each line carries its minute. The exact
    range and text test is the condition, and a line meets only the settings that cover its minute.
    Spark broadcasts the settings while they are few.
    """
    s = _settings_by_minute(valid_settings(settings, need_interval))
    rows = logs.where(
        F.col("tod_ms").isNotNull() & F.col("level").isNotNull() & F.col("message").isNotNull()
    ).select(
        "level", "tod_ms", F.lower("message").alias("_lower_message"),
        F.floor(F.col("tod_ms") / F.lit(MINUTE_MS)).alias("_minute"),
    )
    cond = (
        (rows["_minute"] == s["_minute"])
        & (rows["tod_ms"] > s["start_ms"])
        & (rows["tod_ms"] < s["end_ms"])
        & rows["_lower_message"].contains(s["needle"])
    )
    return rows.join(s, cond, "inner").drop(s["_minute"])


def level_counts_for_all_settings(logs: DataFrame, settings: DataFrame) -> DataFrame:
    """Range report (lines per level) for every valid stored setting: one row per (setting, level)."""
    matched = _matches_per_setting(logs, settings, need_interval=False)
    return matched.groupBy("setting_id", "level").agg(F.count(F.lit(1)).alias("n"))


def error_intervals_for_all_settings(logs: DataFrame, settings: DataFrame, level: str = "ERROR") -> DataFrame:
    """Bucket report (ERROR lines per bucket) for every valid stored setting."""
    matched = _matches_per_setting(logs.where(F.col("level") == F.lit(level)), settings, need_interval=True)
    bucket = F.col("tod_ms") - F.pmod(F.col("tod_ms") - F.col("start_ms"), F.col("width_ms"))
    counts = matched.groupBy("setting_id", "width_ms", bucket.alias("bucket_start_ms")).agg(
        F.count(F.lit(1)).alias("n")
    )
    s = F.col("bucket_start_ms")
    label = F.concat(format_hms(s), F.lit("-"), format_hms(s + F.col("width_ms")))
    return counts.select("setting_id", label.alias("interval_label"), "n")

