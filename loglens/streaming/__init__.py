"""Structured Streaming jobs over log lines landing as Parquet files.

``runtime`` holds the file-stream source, the idempotent keyed snapshot sink and the runner;
``jobs`` holds the streaming reports, ingestion, de-duplication, alerts and windows.
"""
