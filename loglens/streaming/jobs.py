"""Streaming versions of the reports and of ingestion, over log lines landing as files.

Each ``run_*`` function starts one or more streaming queries on the landing folder, runs them
until every file present has been processed (they resume from their checkpoints when run again),
and returns the current result as a batch DataFrame read from the sink.

State lives in the query checkpoints under ``work_dir``:

* counts per level, per bucket and per timestamp -- streaming aggregations (update mode);
* seen file positions -- ``applyInPandasWithState`` keyed by file byte range, with no expiry;
* event-time windows -- ``window`` aggregations, with a watermark where late lines may drop.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from loglens.functions.timeofday import require_time_of_day
from loglens.operators import filters
from loglens.operators.manifest import date_from_file_name, event_time_col
from loglens.operators.reports import qualifying_in_range
from loglens.operators.structure import (
    bucket_start_col,
    check_interval,
    drop_malformed,
    interval_label_col,
    malformed_log_lines,
    message_lengths,
    structure_log_lines,
)
from loglens.plans.common import join_path
from loglens.sources.fs import path_exists
from loglens.streaming.runtime import (
    compact_keyed_snapshot,
    keyed_snapshot_writer,
    read_keyed_snapshot,
    run_until_caught_up,
)

# Functions of this module run inside Python workers; ship them by value so workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEVEL_COUNT_SCHEMA = T.StructType([T.StructField("level", T.StringType()), T.StructField("n", T.LongType())])


def _dirs(work_dir: str, name: str) -> tuple[str, str]:
    return join_path(work_dir, name, "checkpoint"), join_path(work_dir, name, "result")


# A run compacts its result snapshot once this many micro-batches have accumulated since the
# last compaction.
COMPACT_EVERY_BATCHES = 20


def _current(spark: SparkSession, sink: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Compact the keyed snapshot when enough batches accumulated, then read the current result."""
    compact_keyed_snapshot(spark, sink, schema, keys, min_new_batches=COMPACT_EVERY_BATCHES)
    return read_keyed_snapshot(spark, sink, schema, keys)


# Running counts ------------------------------------------------------------------------------


def run_stream_level_counts(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Lines per level, kept as running counts in checkpointed state."""
    ckpt, sink = _dirs(work_dir, "level_counts")
    counts = (
        structure_log_lines(stream)
        .where(F.col("level").isNotNull())
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    run_until_caught_up(counts, ckpt, "update", foreach_batch=keyed_snapshot_writer(sink))
    return _current(spark, sink, LEVEL_COUNT_SCHEMA, ["level"])


def run_stream_error_buckets(
    spark: SparkSession,
    stream: DataFrame,
    work_dir: str,
    start: str,
    end: str,
    interval_s: int,
    needle: str,
) -> DataFrame:
    """Matching ERROR lines per time-of-day bucket; late lines still count (no watermark).

    The state holds one counter per bucket of the day, so it stays bounded without a watermark.
    """
    start_ms = require_time_of_day(start, "start")
    width_ms = check_interval(interval_s)
    ckpt, sink = _dirs(work_dir, "error_buckets")
    rows = filters.filter_level(qualifying_in_range(structure_log_lines(stream), start, end, needle), "ERROR")
    counts = (
        rows.withColumn("bucket_start_ms", bucket_start_col("tod_ms", start_ms, width_ms))
        .groupBy("bucket_start_ms")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    run_until_caught_up(counts, ckpt, "update", foreach_batch=keyed_snapshot_writer(sink))
    schema = T.StructType([T.StructField("bucket_start_ms", T.LongType()), T.StructField("n", T.LongType())])
    latest = _current(spark, sink, schema, ["bucket_start_ms"])
    return latest.select(interval_label_col("bucket_start_ms", width_ms).alias("interval_label"), "n")


def run_stream_char_counts_by_timestamp(
    spark: SparkSession, stream: DataFrame, work_dir: str, needle: str
) -> DataFrame:
    """Message characters per raw timestamp text, summed in checkpointed state."""
    ckpt, sink = _dirs(work_dir, "char_counts")
    sums = (
        message_lengths(structure_log_lines(stream), needle)
        .groupBy("time_text")
        .agg(F.sum("n_chars").cast("long").alias("n_chars"))
    )
    run_until_caught_up(sums, ckpt, "update", foreach_batch=keyed_snapshot_writer(sink))
    schema = T.StructType([T.StructField("time_text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return _current(spark, sink, schema, ["time_text"])


# Ingestion -----------------------------------------------------------------------------------

STREAM_EVENT_COLUMNS = [
    "host", "file_path", "byte_offset", "log_date", "event_time", "level", "message", "received_at", "service",
]


def run_stream_ingest(spark: SparkSession, stream: DataFrame, files: DataFrame, work_dir: str) -> DataFrame:
    """Parse arriving lines into the event table and the quarantine, exactly once.

    Two queries read the same landing folder: one appends events (partitioned by ``log_date``)
    and one appends unparseable lines. Each uses Spark's file sink, whose commit log makes every
    micro-batch visible exactly once even when a batch is retried after a restart.
    """
    parsed = structure_log_lines(stream).withColumn("log_date", date_from_file_name("file_path")).withColumn(
        "event_time", event_time_col()
    )
    services = files.select("file_path", "service")
    events = drop_malformed(parsed).join(services, "file_path", "left").select(*STREAM_EVENT_COLUMNS)
    quarantine = malformed_log_lines(parsed).select("file_path", "byte_offset", "line", "reason")
    events_dir = join_path(work_dir, "events")
    quarantine_dir = join_path(work_dir, "quarantine")
    run_until_caught_up(events, join_path(work_dir, "events_checkpoint"), "append", file_sink=(events_dir, ["log_date"]))
    run_until_caught_up(quarantine, join_path(work_dir, "quarantine_checkpoint"), "append", file_sink=(quarantine_dir, []))
    if not path_exists(spark, events_dir):
        return spark.createDataFrame([], events.schema)
    return spark.read.schema(events.schema).parquet(events_dir).select(*STREAM_EVENT_COLUMNS)


# Re-sent copies ------------------------------------------------------------------------------

# State is kept per (file, byte range of this size): the offsets already passed in that range.
DEDUPE_CHUNK_BYTES = 1 << 16
_SEEN_SCHEMA = "seen ARRAY<BIGINT>"
_LINE_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
_LINE_COLUMNS = [f.name for f in _LINE_SCHEMA.fields]


def _pass_new_positions(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Pass the first copy of every position of one (file, byte range) not passed before.

    Copies arriving in the same batch: the earliest received, then the smallest line, then the
    smallest host (as the batch de-duplication chooses). The state is the sorted list of
    offsets already passed in this byte range, so it stays bounded by the range's lines.
    """
    frames = list(batches)
    rows = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    if rows.empty:
        return
    first = rows.sort_values(["byte_offset", "received_at", "line", "host"], kind="mergesort").drop_duplicates(
        "byte_offset", keep="first"
    )
    seen = set(state.get[0]) if state.exists else set()
    new = first[~first["byte_offset"].isin(seen)] if seen else first
    if new.empty:
        return
    state.update((sorted(seen.union(int(o) for o in new["byte_offset"])),))
    yield new[_LINE_COLUMNS]


def run_stream_dedupe(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Drop re-sent copies from the live stream; every file position passes once.

    Seen positions are the query's state, with no expiry, grouped per (file, 64 KiB byte range)
    so that one Python call handles all the positions of a range that arrive in a batch. Passed
    rows are appended to a file sink, so the output holds each position exactly once across
    restarts.
    """
    chunked = stream.select(*_LINE_COLUMNS).withColumn(
        "_chunk", F.floor(F.col("byte_offset") / F.lit(DEDUPE_CHUNK_BYTES))
    )
    passed = chunked.groupBy("file_path", "_chunk").applyInPandasWithState(
        _pass_new_positions, _LINE_SCHEMA, _SEEN_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    out = join_path(work_dir, "dedupe", "result")
    run_until_caught_up(passed, join_path(work_dir, "dedupe", "checkpoint"), "append", file_sink=(out, []))
    if not path_exists(spark, out):
        return spark.createDataFrame([], _LINE_SCHEMA)
    return spark.read.schema(_LINE_SCHEMA).parquet(out)


# Event-time buckets and windows --------------------------------------------------------------


def _dated_errors(stream: DataFrame, files: DataFrame) -> DataFrame:
    """ERROR lines with a time of day, with their calendar ``event_time`` (stream-static join)."""
    rows = structure_log_lines(stream).where((F.col("level") == F.lit("ERROR")) & F.col("tod_ms").isNotNull())
    dates = files.select("file_path", F.col("log_date").alias("_listed_date"))
    rows = rows.join(dates, "file_path", "left").withColumn(
        "log_date", F.coalesce("_listed_date", date_from_file_name("file_path"))
    )
    return rows.withColumn("event_time", event_time_col())


def run_stream_error_bucket_alerts(
    spark: SparkSession,
    stream: DataFrame,
    files: DataFrame,
    work_dir: str,
    interval_s: int = 600,
    threshold: int = 25,
) -> tuple[DataFrame, DataFrame]:
    """Alert once per (host, day bucket) whose ERROR count reaches ``threshold``.

    Counts per (host, bucket) are streaming state. Each micro-batch publishes changed counts to
    a keyed snapshot and appends an alert for every key that reached the threshold and has no
    alert from an earlier batch (alerts of batch ``b`` live in their own folder, so a replay
    rewrites rather than repeats them). Returns (alerted buckets with their current counts,
    alert log).
    """
    width_ms = check_interval(interval_s)
    ckpt, sink = _dirs(work_dir, "bucket_counts")
    alerts_dir = join_path(work_dir, "alerts")
    rows = _dated_errors(stream, files)
    bucket_ms = F.col("tod_ms") - F.pmod(F.col("tod_ms"), F.lit(width_ms))
    counts = (
        rows.withColumn(
            "bucket_start", F.timestamp_add("MILLISECOND", bucket_ms, F.col("log_date").cast("timestamp_ntz"))
        )
        .groupBy("host", "bucket_start")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    alert_schema = T.StructType(
        [T.StructField("host", T.StringType()), T.StructField("bucket_start", T.TimestampNTZType()),
         T.StructField("n_at_alert", T.LongType()), T.StructField("batch_id", T.LongType())]
    )
    snapshot = keyed_snapshot_writer(sink)

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshot(batch, batch_id)
        reached = batch.where(F.col("n") >= F.lit(threshold)).select(
            "host", "bucket_start", F.col("n").alias("n_at_alert")
        )
        if path_exists(spark, alerts_dir):
            earlier = spark.read.schema(alert_schema).parquet(alerts_dir).where(F.col("batch_id") < batch_id)
            reached = reached.join(earlier.select("host", "bucket_start"), ["host", "bucket_start"], "left_anti")
        reached.write.mode("overwrite").parquet(f"{alerts_dir}/batch_id={batch_id}")

    run_until_caught_up(counts, ckpt, "update", foreach_batch=publish)
    schema = T.StructType(
        [T.StructField("host", T.StringType()), T.StructField("bucket_start", T.TimestampNTZType()),
         T.StructField("n", T.LongType())]
    )
    latest = _current(spark, sink, schema, ["host", "bucket_start"])
    if not path_exists(spark, alerts_dir):
        return latest.limit(0), spark.createDataFrame([], alert_schema)
    alerts = spark.read.schema(alert_schema).parquet(alerts_dir)
    alerted = latest.join(alerts.select("host", "bucket_start"), ["host", "bucket_start"], "left_semi")
    return alerted, alerts


def run_stream_sliding_error_counts(
    spark: SparkSession,
    stream: DataFrame,
    files: DataFrame,
    work_dir: str,
    window: str = "10 minutes",
    slide: str = "1 minute",
) -> DataFrame:
    """ERROR lines per host in sliding event-time windows; no line is dropped for lateness."""
    ckpt, sink = _dirs(work_dir, "sliding_errors")
    counts = (
        _dated_errors(stream, files)
        .groupBy("host", F.window("event_time", window, slide).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("host", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")
    )
    run_until_caught_up(counts, ckpt, "update", foreach_batch=keyed_snapshot_writer(sink))
    schema = T.StructType(
        [T.StructField("host", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
         T.StructField("window_end", T.TimestampNTZType()), T.StructField("n", T.LongType())]
    )
    return _current(spark, sink, schema, ["host", "window_start"])


def run_stream_late_line_drop(
    spark: SparkSession,
    stream: DataFrame,
    files: DataFrame,
    work_dir: str,
    window: str = "10 minutes",
    allowed_lateness: str = "2 hours",
) -> DataFrame:
    """ERROR lines per event-time bucket, dropping lines that arrive more than
    ``allowed_lateness`` behind the latest event time seen (the watermark).

    A line is dropped when its event time is behind the watermark in force when its
    micro-batch starts (the watermark computed at the end of the previous batch). The watermark
    also lets Spark drop the state of buckets that can no longer change, so state stays bounded
    however long the stream runs.
    """
    ckpt, sink = _dirs(work_dir, "late_drop")
    # Watermarks need an instant; read the wall-clock event time as UTC so the windows do not
    # depend on the session time zone, and turn window bounds back into wall-clock times.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    instant = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col("event_time")))

    def wall(c):
        return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch)

    counts = (
        _dated_errors(stream, files)
        .withColumn("_instant", instant)
        .withWatermark("_instant", allowed_lateness)
        .groupBy(F.window("_instant", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(wall(F.col("w.start")).alias("window_start"), wall(F.col("w.end")).alias("window_end"), "n")
    )
    run_until_caught_up(counts, ckpt, "update", foreach_batch=keyed_snapshot_writer(sink))
    schema = T.StructType(
        [T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
         T.StructField("n", T.LongType())]
    )
    return _current(spark, sink, schema, ["window_start"])

