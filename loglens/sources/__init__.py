"""Readers and writers: log tables, raw text files, saved report files and report text."""

from loglens.sources.tables import (
    INTERVAL_COUNT_LINES_SCHEMA,
    LOG_FILES_SCHEMA,
    LOG_LINES_SCHEMA,
    REPORT_SETTINGS_SCHEMA,
    read_interval_count_lines,
    read_log_files,
    read_log_lines,
    read_report_settings,
)

__all__ = [
    "INTERVAL_COUNT_LINES_SCHEMA",
    "LOG_FILES_SCHEMA",
    "LOG_LINES_SCHEMA",
    "REPORT_SETTINGS_SCHEMA",
    "read_interval_count_lines",
    "read_log_files",
    "read_log_lines",
    "read_report_settings",
]
