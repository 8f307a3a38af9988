"""Saved interval reports, checked against the log that they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.settings import error_intervals_for_all_settings
from loglens.operators.structure import structure_log_lines
from loglens.plans.common import new_run_dir
from loglens.sources.fs import list_subfolders
from loglens.sources.report_text import read_interval_counts, report_text_col
from loglens.sources.tables import read_log_lines, read_report_settings


def save_interval_reports(lines: DataFrame, settings: DataFrame, folder: str) -> None:
    """Write the ERROR lines per bucket of each setting as ``label,count`` text, one file for each setting.

    A report has at most one line for each bucket of a day. A setting without matching lines gets none.
    """
    counts = error_intervals_for_all_settings(structure_log_lines(lines), settings)
    text = counts.select("setting_id", "interval_label", report_text_col("interval_label", "n").alias("text"))
    ordered = text.repartition("setting_id").sortWithinPartitions("setting_id", "interval_label")
    ordered.select("setting_id", "text").write.partitionBy("setting_id").text(folder)


def verify_saved_reports(lines: DataFrame, settings: DataFrame, folder: str) -> DataFrame:
    """Buckets whose count in the saved reports of ``folder`` no longer holds for ``lines``.

    Returns setting_id, interval_label, saved_n and current_n, the last two 0 where a bucket is absent.
    """
    spark = lines.sparkSession
    current = error_intervals_for_all_settings(structure_log_lines(lines), settings).withColumnRenamed("n", "_current")
    if list_subfolders(spark, folder):
        text = spark.read.schema("line string, setting_id bigint").option("lineSep", "\n").text(folder)
    else:
        text = spark.createDataFrame([], "line string, setting_id bigint")
    saved = read_interval_counts(text).select("setting_id", "interval_label", F.col("n").alias("_saved"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    both = saved.join(current, ["setting_id", "interval_label"], "full")
    return both.select("setting_id", "interval_label", count("_saved").alias("saved_n"), count("_current").alias("current_n")).where("saved_n <> current_n")


def verify_saved_reports_job(spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-12 00:00:00") -> DataFrame:
    """Save the reports of the lines received before ``cutoff``, then list the buckets that further lines changed."""
    lines, settings = read_log_lines(spark, tables_dir), read_report_settings(spark, tables_dir)
    folder = new_run_dir(spark, "saved-interval-reports")
    save_interval_reports(lines.where(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")), settings, folder)
    return verify_saved_reports(lines, settings, folder)
