"""The five reports for each log day, kept up to date as further lines arrive.

A refresh rebuilds the reports of the days that its new lines belong to and leaves all others as
they are. Nothing is overwritten: each refresh writes the days it rebuilt to a folder of its own and
then records, as its last step, that these days are now read from there. A refresh that stops
earlier changes nothing for readers, and one that is run again under its name has no effect.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.parsing import tod_ms_col
from loglens.functions.timeofday import require_time_of_day
from loglens.operators.manifest import with_log_date
from loglens.operators.structure import check_interval, malformed_log_lines, structure_log_lines
from loglens.plans.batch_runs import report_summary, reports_from_summary
from loglens.plans.common import DEFAULT_END, DEFAULT_INTERVAL_S, DEFAULT_NEEDLE, DEFAULT_START, join_path, new_run_dir
from loglens.sources.fs import path_exists
from loglens.sources.report_text import report_text_col
from loglens.sources.tables import read_log_files, read_log_lines

_REFRESHES = "name string, seq bigint, folder string, log_date date"


def _recorded(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Which days each finished refresh rebuilt; one that had no lines has a single row without a folder."""
    path = join_path(reports_dir, "refreshes")
    return spark.read.schema(_REFRESHES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _REFRESHES)


def refresh_daily_reports(
    spark: SparkSession,
    name: str,
    new_lines: DataFrame,
    all_lines: DataFrame,
    files: DataFrame,
    reports_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    interval_s: int = DEFAULT_INTERVAL_S,
    needle: str = DEFAULT_NEEDLE,
) -> bool:
    """Rebuild the five reports of every log day that ``new_lines`` belong to.

    ``all_lines`` are all lines received so far, the new ones included; only those of the touched days
    count. Malformed lines among the new ones go to the quarantine with their reason. ``name`` stands
    for this batch of lines: once its refresh is recorded, another one under that name does nothing.
    Returns whether anything was written.
    """
    width_ms, start_ms, end_ms = check_interval(interval_s), require_time_of_day(start, "start"), require_time_of_day(end, "end")
    recorded = _recorded(spark, reports_dir)
    if recorded.where(F.col("name") == name).take(1):
        return False
    seq = (recorded.agg(F.max("seq")).first()[0] or 0) + 1
    folder = f"{seq}-{uuid.uuid4().hex[:12]}"

    # One row for each calendar day, and one for lines without a date.
    touched = with_log_date(new_lines.select("file_path").distinct(), files).select("log_date").distinct().checkpoint(eager=True)
    touched_files = with_log_date(all_lines.select("file_path").distinct(), files).join(
        F.broadcast(touched.withColumnRenamed("log_date", "_day")), F.col("log_date").eqNullSafe(F.col("_day"))
    ).select("file_path", "log_date")
    logs = structure_log_lines(all_lines.select("file_path", "line").join(touched_files, "file_path"))
    summary = report_summary(logs, needle, ("log_date",)).withColumn("tod_ms", tod_ms_col("time_text")).checkpoint(eager=True)

    texts = None
    for report, (rows, key, value, order, _) in reports_from_summary(summary, start_ms, end_ms, width_ms, ("log_date",)).items():
        (column, ascending), = order
        by_number = F.lit(None).cast("long") if ascending else -F.col(column)
        by_text = F.col(column) if ascending else F.lit(None).cast("string")
        text = rows.select("log_date", F.lit(report).alias("report"), by_number.alias("_n"), by_text.alias("_t"), report_text_col(key, value).alias("text"))
        texts = text if texts is None else texts.unionByName(text)
    keys = ["log_date", "report", "_n", "_t"]
    ordered = texts.repartitionByRange(*keys).sortWithinPartitions(*keys).select("log_date", "report", "text")
    ordered.write.partitionBy("log_date", "report").text(join_path(reports_dir, "reports", folder))
    malformed_log_lines(structure_log_lines(new_lines)).select("file_path", "byte_offset", "line", "reason").write.parquet(
        join_path(reports_dir, "quarantine", folder)
    )
    done = touched.select(F.lit(name).alias("name"), F.lit(seq).cast("long").alias("seq"), F.lit(folder).alias("folder"), "log_date")
    if not touched.take(1):
        done = spark.createDataFrame([(name, seq, None, None)], _REFRESHES)
    done.coalesce(1).write.mode("append").parquet(join_path(reports_dir, "refreshes"))
    return True


def read_daily_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """The current text lines of all daily reports: ``log_date``, ``report`` and ``text``.

    The folders of a day's report hold its lines in order, as their files follow each other by name.
    """
    current = _recorded(spark, reports_dir).where(F.col("folder").isNotNull()).groupBy("log_date").agg(F.max_by("folder", "seq").alias("folder"))
    result = spark.createDataFrame([], "log_date date, report string, text string")
    folders = [r["folder"] for r in current.select("folder").distinct().collect()]  # at most one for each day
    for folder in sorted(folders):
        path = join_path(reports_dir, "reports", folder)
        lines = spark.read.schema("text string, log_date date, report string").option("lineSep", "\n").text(path)
        days = current.where(F.col("folder") == folder).select(F.col("log_date").alias("_day"))
        result = result.unionByName(lines.join(F.broadcast(days), F.col("log_date").eqNullSafe(F.col("_day")), "left_semi").select("log_date", "report", "text"))
    return result


def refresh_daily_reports_job(spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-12 00:00:00") -> DataFrame:
    """Daily reports of the lines received before ``cutoff``, then refreshed, twice, with the rest."""
    lines, files = read_log_lines(spark, tables_dir), read_log_files(spark, tables_dir)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    first, rest = lines.where(F.col("received_at") < cut), lines.where(F.col("received_at") >= cut)
    reports_dir = new_run_dir(spark, "daily-reports")
    refresh_daily_reports(spark, "first", first, first, files, reports_dir)
    for _ in range(2):  # the repeated refresh finds its name recorded
        refresh_daily_reports(spark, "rest", rest, lines, files, reports_dir)
    return read_daily_reports(spark, reports_dir)
