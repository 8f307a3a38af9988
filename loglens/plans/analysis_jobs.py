"""Jobs for the pattern, manifest, per-file, statistics, settings and saved-report reports.

Each job takes ``(spark, tables_dir, **parameters)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import files as file_ops
from loglens.operators import manifest, neighbours, patterns, reports, settings, stats
from loglens.operators.ordering import sort_report_by_key
from loglens.plans.common import DEFAULT_NEEDLE, DEFAULT_REGEX, new_run_dir, parsed_log_lines
from loglens.sources import report_text
from loglens.sources.tables import (
    read_interval_count_lines,
    read_log_files,
    read_log_lines,
    read_report_settings,
)


# Patterns ------------------------------------------------------------------------------------


def extract_pattern_instances_job(spark: SparkSession, tables_dir: str, regex: str = DEFAULT_REGEX) -> DataFrame:
    """Every non-overlapping regex match in message bodies with its ordinal in the line."""
    return patterns.extract_pattern_instances(
        parsed_log_lines(spark, tables_dir), regex, keep=("file_path", "byte_offset", "time_text", "level")
    )


def pattern_instance_counts_job(spark: SparkSession, tables_dir: str, regex: str = DEFAULT_REGEX) -> DataFrame:
    """How often each distinct match text occurs and in how many distinct lines."""
    return patterns.pattern_instance_counts(parsed_log_lines(spark, tables_dir), regex)


def longest_match_by_level_job(spark: SparkSession, tables_dir: str, regex: str = DEFAULT_REGEX) -> DataFrame:
    """Per level: the longest match and the longest message holding a match that long."""
    return patterns.longest_match_by_level(parsed_log_lines(spark, tables_dir), regex)


# Manifest ------------------------------------------------------------------------------------


def event_dates_from_file_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed line with its calendar date and timestamp."""
    return manifest.event_dates_from_file_names(
        parsed_log_lines(spark, tables_dir), read_log_files(spark, tables_dir)
    ).select("file_path", "byte_offset", "log_date", "event_time")


def level_counts_by_host_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per host, log date and level."""
    return manifest.level_counts_by_host_day(
        parsed_log_lines(spark, tables_dir), read_log_files(spark, tables_dir)
    ).select("host", "log_date", "level", "n")


def level_counts_by_service_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per service (from the manifest) and level."""
    return manifest.level_counts_by_service(
        parsed_log_lines(spark, tables_dir), read_log_files(spark, tables_dir)
    ).select("service", "level", "n")


def manifest_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files without lines and line files missing from the manifest."""
    return manifest.manifest_gaps(read_log_lines(spark, tables_dir), read_log_files(spark, tables_dir))


def error_share_by_service_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, ERROR lines and ERROR share per service and calendar day."""
    return manifest.error_share_by_service_day(parsed_log_lines(spark, tables_dir), read_log_files(spark, tables_dir))


def late_arrivals_job(spark: SparkSession, tables_dir: str, late_after_s: int = 3600) -> DataFrame:
    """Per host: timed lines, lines received over an hour after writing, and the worst delay."""
    return manifest.late_arrivals(
        parsed_log_lines(spark, tables_dir), read_log_files(spark, tables_dir), late_after_s
    )


def error_counts_by_day_bucket_job(spark: SparkSession, tables_dir: str, interval_s: int = 600) -> DataFrame:
    """ERROR lines per calendar day and ten-minute bucket."""
    return manifest.error_counts_by_day_bucket(
        parsed_log_lines(spark, tables_dir), read_log_files(spark, tables_dir), interval_s
    )


# Per file ------------------------------------------------------------------------------------


def dedupe_resent_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file position: the earliest received copy."""
    return file_ops.dedupe_resent_lines(read_log_lines(spark, tables_dir))


def file_line_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: rows, positions, unparseable rows, errors and first and last time of day."""
    return file_ops.file_line_summary(parsed_log_lines(spark, tables_dir))


def repeated_timestamps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timestamps shared by several distinct lines of one file."""
    return file_ops.repeated_timestamps(parsed_log_lines(spark, tables_dir))


def error_bursts_job(spark: SparkSession, tables_dir: str, gap_ms: int = 60_000, min_errors: int = 3) -> DataFrame:
    """Per file, runs of three or more errors each within a minute of the previous."""
    return file_ops.error_bursts(parsed_log_lines(spark, tables_dir), gap_ms, min_errors)


def group_multiline_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stack-trace continuation lines attached to the line they follow."""
    return neighbours.group_multiline_errors(read_log_lines(spark, tables_dir))


# Statistics ----------------------------------------------------------------------------------


def message_length_stats_by_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level: message count and min, max, total and mean length."""
    return stats.message_length_stats_by_level(parsed_log_lines(spark, tables_dir))


def busiest_seconds_top_k_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k busiest seconds of the day."""
    return stats.busiest_seconds_top_k(parsed_log_lines(spark, tables_dir), k)


def top_error_messages_job(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The k most frequent ERROR message bodies."""
    return stats.top_error_messages(parsed_log_lines(spark, tables_dir), k)


def malformed_share_by_host_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and reason: unprocessable lines and their share of the host's lines."""
    return stats.malformed_share_by_host(parsed_log_lines(spark, tables_dir))


def noon_fold_differences_job(
    spark: SparkSession,
    tables_dir: str,
    start: str = "00:30:00.000",
    end: str = "12:40:00.000",
    needle: str = "",
) -> DataFrame:
    """Range counts per level on a 24-hour clock and under the 12-hour lenient reading."""
    return stats.noon_fold_differences(parsed_log_lines(spark, tables_dir), start, end, needle)


def error_counts_by_logger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, ERROR lines and ERROR share per logger name."""
    return stats.error_counts_by_logger(parsed_log_lines(spark, tables_dir))


# Stored settings -----------------------------------------------------------------------------


def level_counts_for_all_settings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range report per level for every stored setting, in one pass over the lines."""
    return settings.level_counts_for_all_settings(
        parsed_log_lines(spark, tables_dir), read_report_settings(spark, tables_dir)
    )


def error_intervals_for_all_settings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket report of ERROR lines for every stored setting, in one pass over the lines."""
    return settings.error_intervals_for_all_settings(
        parsed_log_lines(spark, tables_dir), read_report_settings(spark, tables_dir)
    )


# Saved reports and report text ---------------------------------------------------------------


def read_interval_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved ``label,count`` lines as typed rows, non-integer counts skipped."""
    return report_text.read_interval_counts(read_interval_count_lines(spark, tables_dir)).select(
        "report_path", "line_no", "interval_label", "n"
    )


def saved_report_line_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved report: accepted, skipped and count-less lines."""
    return report_text.saved_report_line_check(read_interval_count_lines(spark, tables_dir))


def reorder_saved_interval_counts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Per saved report, one interval per distinct count, busiest first; written as text.

    Each report's rows are written as ``count,label`` lines, count descending, into one folder
    per report under ``output_dir`` (a fresh folder under the shared work folder by default).
    The written lines are read back, so the result shows what was written.
    """
    counts = report_text.read_interval_counts(read_interval_count_lines(spark, tables_dir))
    best = reports.one_interval_per_count(counts, keys=("report_path",))
    out = output_dir or new_run_dir(spark, "reordered-reports")
    (
        best.repartition("report_path")
        .sortWithinPartitions("report_path", F.desc("n"))
        .select("report_path", report_text.report_text_col("n", "interval_label").alias("value"))
        .write.mode("errorifexists")
        .partitionBy("report_path")
        .text(out)
    )
    written = spark.read.schema("value string, report_path string").option("lineSep", "\n").text(out)
    fields = F.split(F.col("value"), ",", 2)
    return (
        written.select(
            "report_path",
            F.get(fields, 0).cast("long").alias("n"),
            F.get(fields, 1).alias("interval_label"),
        )
        .orderBy("report_path", F.desc("n"))
    )


def sort_report_by_key_job(spark: SparkSession, tables_dir: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """The per-timestamp length report numbered in ascending binary order of its key."""
    counts = reports.char_counts_by_timestamp(parsed_log_lines(spark, tables_dir), needle).select(
        "time_text", "n_chars"
    )
    return sort_report_by_key(counts, "time_text").select("pos", "time_text", "n_chars")


def write_report_csv_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The level report written as ordered ``level,count`` lines in one file, then read back.

    Returns ``pos`` (line number in the file) and ``text`` (the line).
    """
    counts = reports.level_counts(parsed_log_lines(spark, tables_dir))
    out = output_dir or new_run_dir(spark, "level-report")
    report_text.write_report_csv(spark, counts, out, "level", "n", single_file=True)
    written = spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("text"))
    # One small file: its lines keep their order in a single partition.
    return written.coalesce(1).withColumn("pos", F.monotonically_increasing_id() + 1).select("pos", "text")
