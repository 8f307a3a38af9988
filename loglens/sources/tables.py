"""Readers for the log tables, each with a declared schema (no inference at scale).

A folder of tables holds one Parquet dataset per table: ``<folder>/<name>.parquet``. Each reader
takes that folder, so the same job runs against any copy of the data.

* ``log_lines`` -- one row per collected text line: host, file_path, byte_offset, line and
  received_at (when the collector got it). Re-sent lines may appear twice.
* ``log_files`` -- the manifest: one row per log file with host, service, log_date, rotation,
  codec and arrived_at (null while the file is still open).
* ``interval_count_lines`` -- the lines of saved ``label,count`` report files.
* ``report_settings`` -- stored parameter sets for the reports.
* ``service_messages`` -- messages of services that log their levels unreliably: message_id, service,
  level (may be missing or a filler) and message.
* ``fleet_events`` -- events already split into fields: event_id, host, logged_at, level and message.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

LOG_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("log_date", T.DateType()),
        T.StructField("rotation", T.IntegerType()),
        T.StructField("codec", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

INTERVAL_COUNT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("report_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

REPORT_SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("setting_id", T.LongType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("interval_s", T.IntegerType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("regex", T.StringType()),
    ]
)

SERVICE_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("service", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

FLEET_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("level", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _read(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collected log lines."""
    return _read(spark, tables_dir, "log_lines", LOG_LINES_SCHEMA)


def read_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log file manifest."""
    return _read(spark, tables_dir, "log_files", LOG_FILES_SCHEMA)


def read_interval_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of saved interval-count report files."""
    return _read(spark, tables_dir, "interval_count_lines", INTERVAL_COUNT_LINES_SCHEMA)


def read_report_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored report parameter sets."""
    return _read(spark, tables_dir, "report_settings", REPORT_SETTINGS_SCHEMA)


def read_service_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of services with unreliable levels."""
    return _read(spark, tables_dir, "service_messages", SERVICE_MESSAGES_SCHEMA)


def read_fleet_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of the steadily logging fleet."""
    return _read(spark, tables_dir, "fleet_events", FLEET_EVENTS_SCHEMA)
