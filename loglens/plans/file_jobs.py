"""Jobs that follow log files line by line: merged and redacted logs, context of errors, exceptions, gaps.

Each job takes ``(spark, tables_dir, **parameters)`` and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import neighbours
from loglens.operators.addresses import address_aliases, redact_addresses
from loglens.operators.byte_ranges import missing_byte_ranges
from loglens.operators.manifest import error_kind_history, with_log_date
from loglens.operators.ordering import in_order, with_group_position
from loglens.plans.common import DEFAULT_NEEDLE, join_path, new_run_dir, parsed_log_lines
from loglens.sources.tables import read_log_files, read_log_lines

# The folder name that stands for null in a partitioned table.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def lines_around_errors_job(spark: SparkSession, tables_dir: str, needle: str = DEFAULT_NEEDLE, before: int = 5, after: int = 5) -> DataFrame:
    """ERROR lines whose message holds ``needle``, with the lines around them in their file."""
    return neighbours.lines_around_errors(read_log_lines(spark, tables_dir), needle, before, after)


def exception_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged exceptions per service and root cause, with hosts and the first and last time."""
    return neighbours.exception_report(read_log_lines(spark, tables_dir), read_log_files(spark, tables_dir))


def error_kind_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kind of ERROR message day by day, with the days since it was last seen."""
    return error_kind_history(parsed_log_lines(spark, tables_dir), read_log_files(spark, tables_dir))


def merge_service_logs(lines: DataFrame, files: DataFrame, text_dir: str) -> DataFrame:
    """Merge the logs of all hosts of a service into one log a day, written as text.

    Lines are ordered by time of day, then file, then offset. One without a time (such as a stack
    frame) takes that of the line it follows, so it stays right behind it. Re-sent copies count once.
    The text lies under ``text_dir/service=.../log_date=...``; the files of a day follow each other by
    name. Returns each line with ``pos``, its place in its log, from 1 without gaps.

    Lines are dealt out by ranges of the whole order, so the log of a busy day is written and numbered
    by many tasks.
    """
    dated = with_log_date(neighbours.with_sort_time(lines), files, "service")
    ordered = in_order(dated.select("service", "log_date", "sort_ms", "file_path", "byte_offset", "line"), ["service", "log_date", "sort_ms", "file_path", "byte_offset"])
    text = ordered.select(F.coalesce("service", F.lit(NO_VALUE)).alias("service"), "log_date", "_rid", "line")
    text.sortWithinPartitions("service", "log_date", "_rid").select("service", "log_date", "line").write.partitionBy("service", "log_date").text(text_dir)
    return with_group_position(ordered, ["service", "log_date"]).select("service", "log_date", "pos", "file_path", "byte_offset", "line")


def merge_service_logs_job(spark: SparkSession, tables_dir: str, text_dir: str | None = None) -> DataFrame:
    """One time-ordered log for each service and day, written as text; returns its numbered lines."""
    return merge_service_logs(read_log_lines(spark, tables_dir), read_log_files(spark, tables_dir), text_dir or new_run_dir(spark, "merged-logs"))


def missing_byte_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts of log files that were missing while later parts had arrived, and when they were filled."""
    return missing_byte_ranges(read_log_lines(spark, tables_dir))


def redact_shared_logs(lines: DataFrame, redacted_dir: str, aliases_dir: str) -> DataFrame:
    """Write the lines with aliases in place of IP addresses, and the list of aliases to another folder.

    Only ``redacted_dir`` is meant to be shared: ``aliases_dir`` tells which address an alias stands for.
    Returns the redacted lines.
    """
    spark = lines.sparkSession
    aliases = address_aliases(lines)
    aliases.write.parquet(aliases_dir)
    redacted = redact_addresses(lines.select("file_path", "byte_offset", "received_at", "line"), spark.read.schema(aliases.schema).parquet(aliases_dir))
    redacted.write.parquet(redacted_dir)
    return spark.read.schema(redacted.schema).parquet(redacted_dir)


def redact_shared_logs_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """All log lines with one alias for each IP address, for sharing outside the company."""
    folder = output_dir or new_run_dir(spark, "redacted-logs")
    return redact_shared_logs(read_log_lines(spark, tables_dir), join_path(folder, "lines"), join_path(folder, "aliases"))
