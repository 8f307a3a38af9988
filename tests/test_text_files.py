"""Text log files with byte offsets, and daily reports that follow the lines as they arrive.

All log lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from loglens.plans.batch_runs import event_rows_by_position, ingest_text_log_files, read_text_events, upsert_late_lines, write_event_table
from loglens.plans.daily_reports import read_daily_reports, refresh_daily_reports
from loglens.sources.text import scan_positioned_lines

LINES = ["10:00:00.000 [t] INFO  a - plain", "", "é" * 40, "a\rb inside", "10:00:01.000 [t] ERROR a - ends with return\r", "\ttab", "数据 \U0001F600", "x" * 700, " "]
SCHEMA = "host string, file_path string, byte_offset long, line string, received_at timestamp_ntz"
FILES = "file_path string, service string, log_date date"


def write_logs(folder) -> dict[tuple[str, int], str]:
    """Plain and gzip files, with odd names, without lines, and without a last line feed."""
    expected = {}
    for n, name in enumerate(["api/app.2026-03-02.0.log", "api/app.2026-03-02.1.log.gz", "b +%c/app.2026-03-03.0.log", "empty.log", "open.log"]):
        lines = [] if name == "empty.log" else (LINES * (n + 1))[n:]
        data = "".join(line + "\n" for line in lines).encode()
        data = data[:-1] if name == "open.log" else data
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
        offset = 0
        for line in lines:
            expected["/" + name, offset] = line
            offset += len(line.encode()) + 1
    return expected


@pytest.mark.parametrize("piece, least", [("64", "0"), ("257", "0"), ("1000", "0"), ("128m", "0"), ("1000", "1000"), ("128m", "4m")])
def test_offsets_do_not_depend_on_how_files_are_cut(spark, tmp_path, piece, least):
    expected = write_logs(tmp_path)
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.execution.arrow.maxRecordsPerBatch")
    before = {n: spark.conf.get(n) for n in names}
    try:
        for n, value in zip(names, (piece, least, "7")):
            spark.conf.set(n, value)
        rows = scan_positioned_lines(spark, str(tmp_path))
        found = [((r["file_path"], r["byte_offset"]), r["line"]) for r in rows.collect()]
        # A filter on the text must not change the offsets of the lines that it leaves.
        errors = {(r["file_path"], r["byte_offset"]) for r in rows.where(F.col("line").contains("ERROR")).collect()}
    finally:
        for n, value in before.items():
            spark.conf.set(n, value)
    assert len(found) == len(expected) and dict(found) == expected
    assert errors == {k for k, line in expected.items() if "ERROR" in line}


def test_files_that_are_not_cut_are_read_once(spark, tmp_path):
    expected = write_logs(tmp_path)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows what each scan read
        rows = scan_positioned_lines(spark, str(tmp_path))
        assert len(rows.collect()) == len(expected)
        scans = rows._jdf.queryExecution().executedPlan().collectLeaves()
        read = [scans.apply(i).metrics().apply("numOutputRows").value() for i in range(scans.size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum(read) == len(expected)


def test_text_files_become_events_and_quarantine(spark, tmp_path):
    expected = write_logs(tmp_path / "logs")
    files = spark.createDataFrame([("/api/app.2026-03-02.0.log", "api", dt.date(2026, 3, 2))], FILES)
    events_dir, quarantine_dir = ingest_text_log_files(spark, str(tmp_path / "logs"), files, str(tmp_path / "out"))
    events, bad = read_text_events(spark, events_dir).collect(), spark.read.parquet(quarantine_dir).collect()
    places = [(r["file_path"], r["byte_offset"]) for r in [*events, *bad]]
    assert sorted(places) == sorted(expected)
    assert all(expected[r["file_path"], r["byte_offset"]] == r["line"] and r["reason"] for r in bad)
    first = next(r for r in events if (r["file_path"], r["byte_offset"]) == ("/api/app.2026-03-02.0.log", 0))
    assert (first["event_time"], first["message"], first["service"]) == (dt.datetime(2026, 3, 2, 10), " plain", "api")
    assert {r["service"] for r in events} == {"api", None}


def report_lines(n: int, date: str, received: dt.datetime, level: str = "ERROR"):
    return [("h", f"/logs/app.{date}.0.log", k, f"14:0{k % 10}:00.000 [t] {level} a - timeout", received) for k in range(n)]


def test_daily_reports_rebuild_only_touched_days(spark, tmp_path):
    early, late = dt.datetime(2026, 3, 5), dt.datetime(2026, 3, 6)
    first = report_lines(3, "2026-03-01", early) + report_lines(2, "2026-03-02", early) + [("h", "/logs/undated.log", 0, "14:00:00.000 [t] INFO a - x", early)]
    rest = report_lines(1, "2026-03-02", late, "WARN") + report_lines(1, "2026-03-03", late) + [("h", "/logs/app.2026-03-03.0.log", 99, "\tat bad", late)]
    table = lambda rows: spark.createDataFrame(rows, SCHEMA)
    files, out = spark.createDataFrame([], FILES), str(tmp_path / "daily")
    read = lambda: sorted(map(tuple, read_daily_reports(spark, out).collect()), key=str)
    assert read() == []
    assert refresh_daily_reports(spark, "first", table(first), table(first), files, out)
    once = read()
    assert (dt.date(2026, 3, 1), "output3", "ERROR,3") in once and (None, "output3", "INFO,1") in once
    assert refresh_daily_reports(spark, "rest", table(rest), table(first + rest), files, out)
    twice = read()
    untouched = lambda rows: [r for r in rows if r[0] in (None, dt.date(2026, 3, 1))]
    assert untouched(once) == untouched(twice)
    assert [r[2] for r in twice if r[:2] == (dt.date(2026, 3, 2), "output3")] == ["ERROR,2", "WARN,1"]
    kept = sorted(str(p) for p in (tmp_path / "daily").rglob("part-*"))
    assert not refresh_daily_reports(spark, "rest", table(rest), table(first + rest), files, out)
    assert read() == twice and kept == sorted(str(p) for p in (tmp_path / "daily").rglob("part-*"))
    # One load of everything gives the same reports.
    assert refresh_daily_reports(spark, "all", table(first + rest), table(first + rest), files, str(tmp_path / "whole"))
    assert sorted(map(tuple, read_daily_reports(spark, str(tmp_path / "whole")).collect()), key=str) == twice
    assert spark.read.parquet(os.path.join(out, "quarantine", "*")).select("reason").distinct().count() == 1


def test_a_malformed_earliest_copy_does_not_hide_an_event(spark, tmp_path):
    early, late = dt.datetime(2026, 3, 2, 10), dt.datetime(2026, 3, 20)
    good, bad, path = "10:00:00.000 [t] INFO  a - whole", "10:00:00.000 [t", "/logs/app.2026-03-02.0.log"
    minute = dt.timedelta(minutes=1)
    rows = [("h", path, 0, bad, early), ("h", path, 0, good, early + minute), ("h", path, 50, bad, early), ("h", path, 50, good, late),
            ("h", path, 99, bad, late), ("h", path, 99, good, late + minute)]
    df, table = spark.createDataFrame(rows, SCHEMA), str(tmp_path / "events")
    write_event_table(event_rows_by_position(df.where(F.col("received_at") < F.lit(late))), table)
    merged = upsert_late_lines(spark, table, df.where(F.col("received_at") >= F.lit(late))).collect()
    assert sorted((r["byte_offset"], r["received_at"]) for r in merged) == [(0, early + minute), (50, late), (99, late + minute)]
