"""Jobs for the core reports: each reads a folder of tables and returns the report.

Every job takes ``(spark, tables_dir, **parameters)`` and returns a lazy DataFrame; nothing is
computed until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import filters, reports, structure
from loglens.plans.common import (
    DEFAULT_END,
    DEFAULT_INTERVAL_S,
    DEFAULT_NEEDLE,
    DEFAULT_REGEX,
    DEFAULT_START,
    new_run_dir,
    parsed_log_lines,
)
from loglens.sources.report_text import read_report_csv, write_report_csv
from loglens.sources.tables import read_log_lines

EVENT_COLUMNS = ["file_path", "byte_offset", "time_text", "level", "message", "tod_ms"]


def scan_log_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected lines as a text reader yields them (one trailing carriage return removed)."""
    lines = read_log_lines(spark, tables_dir)
    return structure.scan_lines(lines).select("file_path", "byte_offset", "line")


def structure_log_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its parsed fields; missing fields are null."""
    return parsed_log_lines(spark, tables_dir).select(
        "file_path", "byte_offset", "line", "time_text", "level", "message", "tod_ms"
    )


def with_time_of_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's time text and its time of day in milliseconds (null when invalid)."""
    return parsed_log_lines(spark, tables_dir).select("file_path", "byte_offset", "time_text", "tod_ms")


def with_time_of_day_fold_noon_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time of day next to the 12-hour lenient reading in which 12:xx becomes 00:xx."""
    logs = structure.with_time_of_day_folded(parsed_log_lines(spark, tables_dir))
    return logs.select("file_path", "byte_offset", "time_text", "tod_ms", "tod_ms_folded")


def malformed_log_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines lacking a field the range and bucket reports need, with the first missing one."""
    return structure.malformed_log_lines(parsed_log_lines(spark, tables_dir)).select(
        "file_path", "byte_offset", "line", "reason"
    )


def with_time_buckets_job(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_START,
    interval_s: int = DEFAULT_INTERVAL_S,
) -> DataFrame:
    """Every timed line with its bucket, anchored at ``start``, and the bucket's label."""
    logs = structure.with_time_buckets(parsed_log_lines(spark, tables_dir), start, interval_s)
    return logs.select(
        "file_path", "byte_offset", "tod_ms", "bucket_start_ms", "bucket_end_ms", "interval_label"
    )


def message_lengths_job(spark: SparkSession, tables_dir: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Lines whose message holds ``needle``, with the message length in UTF-16 units."""
    return structure.message_lengths(parsed_log_lines(spark, tables_dir), needle).select(
        "file_path", "byte_offset", "time_text", "n_chars"
    )


def filter_time_range_job(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Lines strictly inside a time-of-day range."""
    return filters.filter_time_range(parsed_log_lines(spark, tables_dir), start, end).select(
        *EVENT_COLUMNS
    )


def filter_message_contains_job(
    spark: SparkSession, tables_dir: str, needle: str = DEFAULT_NEEDLE
) -> DataFrame:
    """Lines whose message contains ``needle``, ignoring case."""
    return filters.filter_message_contains(parsed_log_lines(spark, tables_dir), needle).select(
        *EVENT_COLUMNS
    )


def filter_level_job(spark: SparkSession, tables_dir: str, level: str = "ERROR") -> DataFrame:
    """Lines of exactly one level."""
    return filters.filter_level(parsed_log_lines(spark, tables_dir), level).select(*EVENT_COLUMNS)


def filter_message_regex_job(
    spark: SparkSession, tables_dir: str, regex: str = DEFAULT_REGEX
) -> DataFrame:
    """Lines whose message body holds a match of ``regex``."""
    return filters.filter_message_regex(parsed_log_lines(spark, tables_dir), regex).select(
        *EVENT_COLUMNS, "body"
    )


def level_counts_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per level across all hosts, files and dates."""
    return reports.level_counts(parsed_log_lines(spark, tables_dir))


def level_counts_in_range_rows(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    needle: str = DEFAULT_NEEDLE,
) -> DataFrame:
    """Matching lines per level inside an exclusive time-of-day range."""
    return reports.level_counts_in_range(parsed_log_lines(spark, tables_dir), start, end, needle)


def error_counts_by_interval_rows(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    interval_s: int = DEFAULT_INTERVAL_S,
    needle: str = DEFAULT_NEEDLE,
) -> DataFrame:
    """Matching ERROR lines per time bucket."""
    return reports.error_counts_by_interval(
        parsed_log_lines(spark, tables_dir), start, end, interval_s, needle
    )


def one_interval_per_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bucket report thinned to one bucket (the smallest label) per distinct count."""
    counts = error_counts_by_interval_rows(spark, tables_dir)
    return reports.one_interval_per_count(counts).select("n", "interval_label")


def sort_by_count_desc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bucket report as numbered ``count,label`` rows, busiest first."""
    return reports.sort_by_count_desc(error_counts_by_interval_rows(spark, tables_dir))


def top_error_intervals_rows(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    interval_s: int = DEFAULT_INTERVAL_S,
    needle: str = DEFAULT_NEEDLE,
) -> DataFrame:
    """Busiest buckets of matching ERROR lines, one per distinct count, largest count first."""
    return reports.top_error_intervals(
        parsed_log_lines(spark, tables_dir), start, end, interval_s, needle
    )


def cumulative_error_counts_job(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    interval_s: int = DEFAULT_INTERVAL_S,
    needle: str = DEFAULT_NEEDLE,
) -> DataFrame:
    """Running total of matching ERROR lines over the buckets in time order."""
    return reports.cumulative_error_counts(
        parsed_log_lines(spark, tables_dir), start, end, interval_s, needle
    )


def char_counts_by_timestamp_rows(
    spark: SparkSession, tables_dir: str, needle: str = DEFAULT_NEEDLE
) -> DataFrame:
    """Characters of matching messages summed per raw timestamp text."""
    return reports.char_counts_by_timestamp(parsed_log_lines(spark, tables_dir), needle).select(
        "time_text", "n_chars"
    )


def char_counts_by_file_timestamp_job(
    spark: SparkSession, tables_dir: str, needle: str = DEFAULT_NEEDLE
) -> DataFrame:
    """Characters of matching messages summed per timestamp within each file."""
    return reports.char_counts_by_timestamp(
        parsed_log_lines(spark, tables_dir), needle, keys=("file_path",)
    ).select("file_path", "time_text", "n_lines", "n_chars")


def level_distribution_by_interval_job(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    interval_s: int = DEFAULT_INTERVAL_S,
    regex: str = DEFAULT_REGEX,
) -> DataFrame:
    """Lines per bucket and level inside the range whose message body matches ``regex``."""
    return reports.level_distribution_by_interval(
        parsed_log_lines(spark, tables_dir), start, end, interval_s, regex
    )


def rank_error_intervals_job(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    interval_s: int = DEFAULT_INTERVAL_S,
    regex: str = DEFAULT_REGEX,
) -> DataFrame:
    """Every bucket with matching ERROR lines, dense-ranked busiest first, ties kept."""
    return reports.rank_error_intervals(
        parsed_log_lines(spark, tables_dir), start, end, interval_s, regex
    )


def top_error_intervals_by_host_job(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    interval_s: int = DEFAULT_INTERVAL_S,
    needle: str = DEFAULT_NEEDLE,
) -> DataFrame:
    """Per host: matching ERROR buckets, one per distinct count, busiest first."""
    logs = parsed_log_lines(spark, tables_dir)
    rows = filters.filter_level(reports.qualifying_in_range(logs, start, end, needle), "ERROR")
    counts = reports.count_by_bucket(rows, start, interval_s, keys=("host",))
    return (
        reports.one_interval_per_count(counts, keys=("host",))
        .orderBy("host", F.desc("n"))
        .select("host", "n", "interval_label")
    )


# The five report outputs: each job writes its ordered text output to a fresh folder (or to
# ``output_dir``) and returns the rows read back from what it wrote.


def _write_and_read(spark, rows, name, output_dir, key, value, order, single_file=True, count_first=False):
    """Write ``key,value`` lines, then read them back as (key, value) rows.

    The count is the value, except in ``count,label`` reports (``count_first``), where it is
    the key.
    """
    out = output_dir or new_run_dir(spark, name)
    write_report_csv(spark, rows, out, key, value, order, single_file=single_file)
    if count_first:
        read = read_report_csv(spark, out, key=value, value=key, value_first=True)
    else:
        read = read_report_csv(spark, out, key=key, value=value)
    return read.select(key, value)


def level_counts_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lines per level, written as ``level,count`` lines ordered by level (``output3``)."""
    rows = level_counts_rows(spark, tables_dir)
    return _write_and_read(spark, rows, "output3", output_dir, "level", "n", [("level", True)])


def level_counts_in_range_job(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    needle: str = DEFAULT_NEEDLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Matching lines per level in the range, written as ``level,count`` lines (``output1``)."""
    rows = level_counts_in_range_rows(spark, tables_dir, start, end, needle)
    return _write_and_read(spark, rows, "output1", output_dir, "level", "n", [("level", True)])


def error_counts_by_interval_job(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    interval_s: int = DEFAULT_INTERVAL_S,
    needle: str = DEFAULT_NEEDLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Matching ERROR lines per bucket, written as ``label,count`` lines by label (``output2_1``)."""
    rows = error_counts_by_interval_rows(spark, tables_dir, start, end, interval_s, needle)
    return _write_and_read(spark, rows, "output2_1", output_dir, "interval_label", "n", [("interval_label", True)])


def top_error_intervals_job(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    interval_s: int = DEFAULT_INTERVAL_S,
    needle: str = DEFAULT_NEEDLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Busiest buckets, one per distinct count, written as ``count,label`` lines, count
    descending (``output2``); the rows read back keep that order."""
    rows = top_error_intervals_rows(spark, tables_dir, start, end, interval_s, needle)
    return _write_and_read(spark, rows, "output2", output_dir, "n", "interval_label", [("n", False)],
                           count_first=True)


def char_counts_by_timestamp_job(
    spark: SparkSession, tables_dir: str, needle: str = DEFAULT_NEEDLE, output_dir: str | None = None
) -> DataFrame:
    """Characters per timestamp, written as ``time_text,count`` lines ordered by time text, in
    ordered part files (``output4``)."""
    rows = char_counts_by_timestamp_rows(spark, tables_dir, needle)
    return _write_and_read(spark, rows, "output4", output_dir, "time_text", "n_chars", [("time_text", True)],
                           single_file=False)
