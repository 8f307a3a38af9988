"""Streaming jobs on small built arrivals: restarts, copies within a batch, late lines, alerts.

All log lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from loglens.sources.tables import LOG_LINES_SCHEMA
from loglens.streaming import jobs
from loglens.streaming.runtime import log_line_stream

FILES_SCHEMA = "file_path string, host string, service string, log_date date, rotation int, codec string, arrived_at timestamp_ntz"
PATH = "/logs/h1/app.2026-03-02.0.log"


def _arrive(spark, landing, rows):
    spark.createDataFrame(rows, LOG_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _row(offset, text, received, host="h1", path=PATH):
    return (host, path, offset, text, received)


def _work():
    root = tempfile.mkdtemp(prefix="stream-")
    return os.path.join(root, "landing"), os.path.join(root, "work")


T0 = dt.datetime(2026, 3, 2, 12, 0)


def test_level_counts_resume_without_recounting(spark):
    landing, work = _work()
    _arrive(spark, landing, [_row(0, "10:00:00.000 [t] INFO  a - x", T0), _row(10, "10:00:01.000 [t] ERROR a - y", T0)])
    _arrive(spark, landing, [_row(20, "10:00:02.000 [t] INFO  a - z", T0)])
    first = jobs.run_stream_level_counts(spark, log_line_stream(spark, landing, 1), work)
    assert sorted(map(tuple, first.collect())) == [("ERROR", 1), ("INFO", 2)]
    # A stop, then one more file; the restart resumes from the checkpoint.
    _arrive(spark, landing, [_row(30, "10:00:03.000 [t] INFO  a - w", T0), _row(40, "", T0)])
    again = jobs.run_stream_level_counts(spark, log_line_stream(spark, landing, 1), work)
    assert sorted(map(tuple, again.collect())) == [("ERROR", 1), ("INFO", 3)]


def test_dedupe_keeps_the_earliest_copy_once(spark):
    landing, work = _work()
    late = T0 + dt.timedelta(minutes=5)
    _arrive(spark, landing, [
        _row(0, "10:00:00.000 [t] INFO  a - b", late),
        _row(0, "10:00:00.000 [t] INFO  a - a", T0),
        _row(10, "10:00:01.000 [t] INFO  a - c", T0),
    ])
    _arrive(spark, landing, [_row(0, "10:00:00.000 [t] INFO  a - a", T0), _row(20, "x", late)])
    out = jobs.run_stream_dedupe(spark, log_line_stream(spark, landing, 1), work).collect()
    got = sorted((r["byte_offset"], r["line"], r["received_at"]) for r in out)
    assert got == [(0, "10:00:00.000 [t] INFO  a - a", T0), (10, "10:00:01.000 [t] INFO  a - c", T0), (20, "x", late)]


def test_watermark_drops_lines_too_far_behind(spark):
    landing, work = _work()
    files = spark.createDataFrame([], FILES_SCHEMA)
    _arrive(spark, landing, [_row(0, "12:00:00.000 [t] ERROR a - now", T0)])
    # The watermark used to drop input is the one in force when a batch starts, so one more
    # batch passes before lines behind it are dropped.
    _arrive(spark, landing, [_row(5, "12:01:00.000 [t] INFO  a - ticking", T0)])
    _arrive(spark, landing, [
        _row(10, "11:55:00.000 [t] ERROR a - a little late", T0),
        _row(20, "09:00:00.000 [t] ERROR a - hours late", T0),
    ])
    out = jobs.run_stream_late_line_drop(
        spark, log_line_stream(spark, landing, 1), files, work, window="10 minutes", allowed_lateness="30 minutes"
    ).collect()
    got = sorted((r["window_start"], r["n"]) for r in out)
    assert got == [(dt.datetime(2026, 3, 2, 11, 50), 1), (dt.datetime(2026, 3, 2, 12, 0), 1)]


def test_alerts_fire_once_and_report_final_counts(spark):
    landing, work = _work()
    files = spark.createDataFrame([], FILES_SCHEMA)
    for batch in range(3):
        _arrive(spark, landing, [
            _row(batch * 100 + k, f"10:0{batch}:{k:02d}.000 [t] ERROR a - boom", T0) for k in range(2)
        ])
    alerted, alerts = jobs.run_stream_error_bucket_alerts(
        spark, log_line_stream(spark, landing, 1), files, work, interval_s=600, threshold=3
    )
    assert [(r["host"], r["bucket_start"], r["n"]) for r in alerted.collect()] == [
        ("h1", dt.datetime(2026, 3, 2, 10, 0), 6)
    ]
    log = alerts.collect()
    assert len(log) == 1 and log[0]["n_at_alert"] == 4


def test_ingest_appends_each_line_once_across_restarts(spark):
    landing, work = _work()
    files = spark.createDataFrame([(PATH, "h1", "api", dt.date(2026, 3, 2), 0, "none", None)], FILES_SCHEMA)
    _arrive(spark, landing, [_row(0, "10:00:00.000 [t] INFO  a - x", T0), _row(10, "bad", T0)])
    jobs.run_stream_ingest(spark, log_line_stream(spark, landing, 1), files, work)
    _arrive(spark, landing, [_row(20, "10:00:02.000 [t] WARN  a - z", T0)])
    events = jobs.run_stream_ingest(spark, log_line_stream(spark, landing, 1), files, work).collect()
    assert sorted((r["byte_offset"], r["service"], r["event_time"]) for r in events) == [
        (0, "api", dt.datetime(2026, 3, 2, 10, 0)),
        (20, "api", dt.datetime(2026, 3, 2, 10, 0, 2)),
    ]
    quarantine = spark.read.parquet(os.path.join(work, "quarantine")).collect()
    assert [(r["byte_offset"], r["reason"]) for r in quarantine] == [(10, "tod_ms")]


def test_compacted_snapshot_reads_the_same(spark):
    from loglens.streaming.runtime import compact_keyed_snapshot, read_keyed_snapshot

    landing, work = _work()
    _arrive(spark, landing, [_row(0, "10:00:00.000 [t] INFO  a - x", T0)])
    _arrive(spark, landing, [_row(10, "10:00:01.000 [t] ERROR a - y", T0)])
    jobs.run_stream_level_counts(spark, log_line_stream(spark, landing, 1), work)
    sink = os.path.join(work, "level_counts", "result")
    assert compact_keyed_snapshot(spark, sink, jobs.LEVEL_COUNT_SCHEMA, ["level"]) == 1
    _arrive(spark, landing, [_row(20, "10:00:02.000 [t] INFO  a - z", T0)])
    after = jobs.run_stream_level_counts(spark, log_line_stream(spark, landing, 1), work)
    assert sorted(map(tuple, after.collect())) == [("ERROR", 1), ("INFO", 2)]
    assert compact_keyed_snapshot(spark, sink, jobs.LEVEL_COUNT_SCHEMA, ["level"]) == 2
    again = read_keyed_snapshot(spark, sink, jobs.LEVEL_COUNT_SCHEMA, ["level"])
    assert sorted(map(tuple, again.collect())) == [("ERROR", 1), ("INFO", 2)]


def test_dedupe_breaks_same_instant_ties_by_host(spark):
    landing, work = _work()
    _arrive(spark, landing, [
        _row(0, "10:00:00.000 [t] INFO  a - same", T0, host="node-b"),
        _row(0, "10:00:00.000 [t] INFO  a - same", T0, host="node-a"),
    ])
    out = jobs.run_stream_dedupe(spark, log_line_stream(spark, landing, 1), work).collect()
    assert [(r["byte_offset"], r["host"]) for r in out] == [(0, "node-a")]


def test_jobs_on_an_empty_landing_folder_return_empty_results(spark):
    landing, work = _work()
    os.makedirs(landing)
    files = spark.createDataFrame([], FILES_SCHEMA)
    assert jobs.run_stream_level_counts(spark, log_line_stream(spark, landing, 1), work).count() == 0
    alerted, alerts = jobs.run_stream_error_bucket_alerts(spark, log_line_stream(spark, landing, 1), files, work)
    assert alerted.count() == 0 and alerts.count() == 0
    assert jobs.run_stream_dedupe(spark, log_line_stream(spark, landing, 1), work).count() == 0
    assert jobs.run_stream_ingest(spark, log_line_stream(spark, landing, 1), files, work).count() == 0
