"""Edge cases of parsing, bounds, buckets, ties, lengths, files and bad input, on built lines.

All log lines and report lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gzip
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from loglens.operators import files as file_ops
from loglens.operators import neighbours
from loglens.operators.ordering import with_global_position
from loglens.operators.structure import malformed_log_lines, structure_log_lines
from loglens.plans.batch_runs import MalformedInputError, run_all_reports
from loglens.sources.report_text import read_interval_counts, saved_report_line_check
from loglens.sources.text import read_saved_report_files, scan_log_lines

# Made-up log lines covering the awkward cases: lines on both bounds, case folding, the logger
# holding the needle, a millisecond bucket edge, a second separator, tied bucket counts, a
# repeated timestamp, a lower-case level, a blank in the thread name, a line without separator,
# a line on the end bound and an emoji at noon.
EDGE_LOG = [
    "10:00:00.500 [t-1] ERROR a.B$ - disk at start",
    "10:00:00.501 [t-1] ERROR a.B$ - Disk full",
    "10:00:20.499 [t-1] ERROR  a.B$ - DISK full",
    "10:00:20.500 [t-2] ERROR a.B$ - disk - retry, 2",
    "10:01:05.000 [t-2] ERROR a.B$ - disk gone",
    "10:01:05.000 [t-3] WARN  a.B$ - disk slow",
    "10:01:10.000 [t-3] error a.B$ - disk lower",
    "10:01:11.000 [pool 1] ERROR a.B$ - disk spaced",
    "10:01:12.000 [t-3] INFO  a.Disk$ - ok",
    "10:01:13.000 [t-3] INFO  disk without separator",
    "10:01:30.000 [t-1] ERROR a.B$ - disk at end",
    "12:15:00.000 [t-1] DEBUG a.B$ - disk \U0001F600",
]

EXPECTED_FILES = {
    "output1": ["1],1", "ERROR,4", "INFO,1", "WARN,1", "error,1"],
    "output2_1": ["10:00:00-10:00:20,2", "10:00:20-10:00:40,1", "10:01:00-10:01:20,1"],
    "output2": ["2,10:00:00-10:00:20", "1,10:00:20-10:00:40"],
    "output3": ["1],1", "DEBUG,1", "ERROR,6", "INFO,2", "WARN,1", "error,1"],
    "output4": [
        "10:00:00.500,14", "10:00:00.501,10", "10:00:20.499,10", "10:00:20.500,16", "10:01:05.000,20",
        "10:01:10.000,11", "10:01:11.000,12", "10:01:13.000,46", "10:01:30.000,12", "12:15:00.000,8",
    ],
}


def _lines_df(spark, lines, path="/logs/h/app.2026-03-02.0.log"):
    rows = []
    offset = 0
    for text in lines:
        rows.append(("h", path, offset, text, dt.datetime(2026, 3, 2, 23, 0)))
        offset += len(text.encode()) + 1
    return spark.createDataFrame(rows, "host string, file_path string, byte_offset long, line string, received_at timestamp_ntz")


def _read_lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out


def _raw_bytes(folder):
    data = b""
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), "rb") as fh:
                data += fh.read()
    return data


def test_edge_log_reports_are_written_byte_for_byte(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="reports-"), "run")
    counts = run_all_reports(
        spark, _lines_df(spark, EDGE_LOG), out, start="10:00:00.500", end="10:01:30.000",
        interval_s=20, needle="disk", on_error="fail",
    )
    for name, expected in EXPECTED_FILES.items():
        assert _read_lines(os.path.join(out, name)) == expected, name
        assert _raw_bytes(os.path.join(out, name)) == ("\n".join(expected) + "\n").encode()
    assert {r["report"]: r["n_rows"] for r in counts.collect()} == {k: len(v) for k, v in EXPECTED_FILES.items()}


def test_an_existing_output_folder_is_refused(spark):
    out = tempfile.mkdtemp(prefix="reports-")
    with pytest.raises(FileExistsError):
        run_all_reports(spark, _lines_df(spark, EDGE_LOG), out, start="10:00:00.500", end="10:01:30.000",
                        interval_s=20, needle="disk")


def test_fail_mode_writes_nothing_and_drop_mode_quarantines(spark):
    lines = EDGE_LOG + ["10:00:05 [t-1] ERROR a.B$ - no millis"]
    root = tempfile.mkdtemp(prefix="reports-")
    out = os.path.join(root, "run")
    with pytest.raises(MalformedInputError):
        run_all_reports(spark, _lines_df(spark, lines), out, start="10:00:00.500", end="10:01:30.000",
                        interval_s=20, needle="disk", on_error="fail")
    assert not os.path.exists(out)
    run_all_reports(spark, _lines_df(spark, lines), out, start="10:00:00.500", end="10:01:30.000",
                    interval_s=20, needle="disk", on_error="drop")
    bad = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(r["line"], r["reason"]) for r in bad] == [("10:00:05 [t-1] ERROR a.B$ - no millis", "tod_ms")]


def test_noon_fold_reads_twelve_as_zero(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="reports-"), "run")
    lines = ["12:15:00.000 [t-1] INFO  a.B$ - at noon", "00:20:00.000 [t-1] INFO  a.B$ - after midnight"]
    run_all_reports(spark, _lines_df(spark, lines), out, start="12:10:00.000", end="12:30:00.000",
                    interval_s=60, needle="", fold_noon=True)
    assert _read_lines(os.path.join(out, "output1")) == ["INFO,2"]


MALFORMED = [
    ("", ["time_text", "level", "message", "tod_ms"]),
    ("   ", ["time_text", "level", "message", "tod_ms"]),
    ("10:00:05 [t-1] ERROR a.B$ - no millis", ["tod_ms"]),
    ("25:00:00.000 [t-1] INFO  a.B$ - bad hour", ["tod_ms"]),
    ("10:00:05.000 [t-1] ", ["level"]),
    ("\tat a.B.run(B.java:7)", ["level", "tod_ms"]),
]


@pytest.mark.parametrize("line,null_cols", MALFORMED)
def test_missing_fields_are_null(spark, line, null_cols):
    row = structure_log_lines(_lines_df(spark, [line])).first()
    for c in ("time_text", "level", "message", "tod_ms"):
        assert (row[c] is None) == (c in null_cols), c


def test_fields_of_a_well_formed_line(spark):
    row = structure_log_lines(_lines_df(spark, ["18:48:54.215 [main] ERROR a.B$ - bad, things\r"])).first()
    assert (row["time_text"], row["level"], row["message"], row["tod_ms"]) == (
        "18:48:54.215", "ERROR", " bad, things", 67_734_215)
    bad = malformed_log_lines(structure_log_lines(_lines_df(spark, ["", "x y z"]))).collect()
    assert [r["reason"] for r in bad] == ["tod_ms", "tod_ms"]


def test_saved_report_lines(spark):
    # Made-up saved report lines, one per rule.
    lines = ["a-b,3", "a-b,3,extra", "a-b,x", "a-b,3.0", "a-b, 3", "c,+4", "d,-2", "e,99999999999", "f,7,,"]
    df = spark.createDataFrame([("r", i, t) for i, t in enumerate(lines)], "report_path string, line_no int, line string")
    got = [(r["interval_label"], r["n"]) for r in read_interval_counts(df).orderBy("line_no").collect()]
    assert got == [("a-b", 3), ("a-b", 3), ("c", 4), ("d", -2), ("f", 7)]
    check = saved_report_line_check(df).first()
    assert (check["n_accepted"], check["n_skipped"], check["n_missing"]) == (5, 4, 0)
    missing = spark.createDataFrame([("r", 1, "a-b,")], "report_path string, line_no int, line string")
    with pytest.raises(Exception, match="without a count field"):
        read_interval_counts(missing).collect()


def test_text_files_plain_gzip_crlf(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    with open(os.path.join(folder, "app.2026-03-02.0.log"), "wb") as fh:
        fh.write(b"10:00:00.000 [t] INFO  a - one\r\n\r\n  lead\r\ninner\rcr\n")
    with gzip.open(os.path.join(folder, "app.2026-03-03.0.log.gz"), "wb") as fh:
        fh.write("10:00:01.000 [t] WARN  a - two \U0001F600\n".encode())
    rows = scan_log_lines(spark, os.path.join(folder, "*")).collect()
    got = sorted((os.path.basename(r["file_path"]), r["line"]) for r in rows)
    assert got == [
        ("app.2026-03-02.0.log", ""),
        ("app.2026-03-02.0.log", "  lead"),
        ("app.2026-03-02.0.log", "10:00:00.000 [t] INFO  a - one"),
        ("app.2026-03-02.0.log", "inner\rcr"),
        ("app.2026-03-03.0.log.gz", "10:00:01.000 [t] WARN  a - two \U0001F600"),
    ]


def _brute_bursts(times_by_file, gap, min_errors):
    out = set()
    for path, times in times_by_file.items():
        ts = sorted(times)
        run = [ts[0]]
        for t in ts[1:]:
            if t - run[-1] <= gap:
                run.append(t)
            else:
                if len(run) >= min_errors:
                    out.add((path, run[0], run[-1], len(run)))
                run = [t]
        if len(run) >= min_errors:
            out.add((path, run[0], run[-1], len(run)))
    return out


def test_bursts_cross_chunk_edges_like_a_whole_file_scan(spark):
    rng = random.Random(7)
    rows, times = [], {}
    for f in range(3):
        path = f"/logs/h/app.2026-03-0{f + 1}.0.log"
        t = 3_600_000
        for k in range(400):
            t += rng.choice([1_000, 5_000, 59_000, 60_000, 61_000, 200_000])
            times.setdefault(path, []).append(t)
            h, rem = divmod(t, 3_600_000)
            m, rem = divmod(rem, 60_000)
            s, ms = divmod(rem, 1000)
            rows.append(("h", path, k * 10, f"{h:02d}:{m:02d}:{s:02d}.{ms:03d} [t] ERROR a - e",
                         dt.datetime(2026, 3, 2)))
    df = structure_log_lines(spark.createDataFrame(
        rows, "host string, file_path string, byte_offset long, line string, received_at timestamp_ntz"))
    got = {(r[0], r[1], r[2], r[3]) for r in file_ops.error_bursts(df, gap_ms=60_000, min_errors=3).collect()}
    assert got == _brute_bursts(times, 60_000, 3)


def test_stack_traces_attach_across_byte_chunks(spark):
    rng = random.Random(3)
    rows, expected = [], {}
    head = None
    for k in range(300):
        if k and rng.random() < 0.5:
            text = rng.choice(["\tat a.B.c(B.java:1)", "Caused by: x.Y: boom"])
            if head is not None:
                n, cause = expected.get(head, (0, False))
                expected[head] = (n + 1, cause or text.startswith("Caused by: "))
        else:
            text = f"10:00:00.000 [t] ERROR a - head {k}"
            head = k * 50
        rows.append(("h", "/logs/h/app.2026-03-02.0.log", k * 50, text, dt.datetime(2026, 3, 2)))
        if k % 7 == 0:
            rows.append(("h", "/logs/h/app.2026-03-02.0.log", k * 50, text, dt.datetime(2026, 3, 3)))
    df = spark.createDataFrame(rows, "host string, file_path string, byte_offset long, line string, received_at timestamp_ntz")
    got = {r["byte_offset"]: (r["n_continuations"], r["has_cause"])
           for r in neighbours.group_multiline_errors(df, chunk_bytes=400).collect()}
    assert got == expected


def test_global_positions_follow_the_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    numbered = with_global_position(df, [F.asc("k")]).collect()
    assert sorted((r["pos"], r["k"]) for r in numbered) == [(i + 1, i) for i in range(5000)]


def test_saved_report_files_and_text_logs_feed_the_jobs(spark):
    folder = tempfile.mkdtemp(prefix="saved-")
    with open(os.path.join(folder, "part-00000"), "w") as fh:
        fh.write("10:00:00-10:00:20,2\n10:00:20-10:00:40,x\n10:00:40-10:01:00,2\n")
    got = read_interval_counts(read_saved_report_files(spark, folder)).select("interval_label", "n").collect()
    assert sorted(map(tuple, got)) == [("10:00:00-10:00:20", 2), ("10:00:40-10:01:00", 2)]
    from loglens.sources.report_text import read_interval_count_files

    direct = read_interval_count_files(spark, os.path.join(folder, "part-*")).select("interval_label", "n").collect()
    assert sorted(map(tuple, direct)) == sorted(map(tuple, got))
    logs = tempfile.mkdtemp(prefix="textlogs-")
    with open(os.path.join(logs, "app.2026-03-02.0.log"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(EDGE_LOG) + "\n")
    out = os.path.join(tempfile.mkdtemp(prefix="reports-"), "run")
    run_all_reports(spark, logs, out, start="10:00:00.500", end="10:01:30.000", interval_s=20, needle="disk")
    for name, expected in EXPECTED_FILES.items():
        assert _read_lines(os.path.join(out, name)) == expected, name


def test_merging_late_lines_twice_adds_nothing(spark):
    from loglens.plans.batch_runs import event_rows_by_position, upsert_late_lines, write_event_table

    early = dt.datetime(2026, 3, 2, 23, 0)
    late = dt.datetime(2026, 3, 20, 0, 0)
    rows = [
        ("h", "/logs/h/app.2026-03-02.0.log", 0, "10:00:00.000 [t] INFO  a - kept", early),
        ("h", "/logs/h/app.2026-03-02.0.log", 0, "10:00:00.000 [t] INFO  a - kept", late),
        ("h", "/logs/h/app.2026-03-02.0.log", 40, "10:00:01.000 [t] WARN  a - new", late),
        ("h", "/logs/h/undated.log", 0, "10:00:02.000 [t] INFO  a - no date", late),
    ]
    df = spark.createDataFrame(rows, "host string, file_path string, byte_offset long, line string, received_at timestamp_ntz")
    table = os.path.join(tempfile.mkdtemp(prefix="events-"), "events")
    write_event_table(event_rows_by_position(df.where(F.col("received_at") < F.lit(late))), table)
    late_rows = df.where(F.col("received_at") >= F.lit(late))
    first = sorted((r["file_path"], r["byte_offset"], r["received_at"]) for r in upsert_late_lines(spark, table, late_rows).collect())
    second = sorted((r["file_path"], r["byte_offset"], r["received_at"]) for r in upsert_late_lines(spark, table, late_rows).collect())
    assert first == second == [
        ("/logs/h/app.2026-03-02.0.log", 0, early),
        ("/logs/h/app.2026-03-02.0.log", 40, late),
        ("/logs/h/undated.log", 0, late),
    ]


def test_incremental_ingest_survives_a_stop_before_commit(spark):
    from loglens.plans.batch_runs import ingest_new_files, read_committed_events

    files_schema = "file_path string, host string, service string, log_date date, rotation int, codec string, arrived_at timestamp_ntz"
    paths = [f"/logs/h/app.2026-03-0{d}.0.log" for d in range(1, 5)]
    files = spark.createDataFrame(
        [(p, "h", "api", dt.date(2026, 3, i + 1), 0, "none", dt.datetime(2026, 3, i + 2) if i < 3 else None)
         for i, p in enumerate(paths)], files_schema)
    rows = [("h", p, k * 30, f"10:00:0{k}.000 [t] INFO  a - line {k}", dt.datetime(2026, 3, 10))
            for p in paths for k in range(3)]
    rows.append(("h", paths[0], 0, "10:00:00.000 [t] INFO  a - line 0", dt.datetime(2026, 3, 11)))
    lines = spark.createDataFrame(rows, "host string, file_path string, byte_offset long, line string, received_at timestamp_ntz")
    target = os.path.join(tempfile.mkdtemp(prefix="incr-"), "t")
    assert ingest_new_files(spark, lines, files, target, max_files=1) == 1
    # Stopped after writing its events but before committing them.
    assert ingest_new_files(spark, lines, files, target, max_files=1, commit=False) == 1
    assert read_committed_events(spark, target).count() == 4
    while ingest_new_files(spark, lines, files, target, max_files=1) > 0:
        pass
    got = sorted((r["file_path"], r["byte_offset"]) for r in read_committed_events(spark, target).collect())
    expected = sorted([(p, k * 30) for p in paths[:3] for k in range(3)] + [(paths[0], 0)])
    assert got == expected


def test_merge_into_an_empty_table_and_read_before_any_run(spark):
    from loglens.plans.batch_runs import event_rows_by_position, read_committed_events, upsert_late_lines, write_event_table

    rows = [("h", "/logs/h/app.2026-03-02.0.log", 0, "10:00:00.000 [t] INFO  a - late", dt.datetime(2026, 3, 20))]
    df = spark.createDataFrame(rows, "host string, file_path string, byte_offset long, line string, received_at timestamp_ntz")
    table = os.path.join(tempfile.mkdtemp(prefix="events-"), "events")
    write_event_table(event_rows_by_position(df.limit(0)), table)
    got = upsert_late_lines(spark, table, df).collect()
    assert [(r["file_path"], r["byte_offset"]) for r in got] == [("/logs/h/app.2026-03-02.0.log", 0)]
    assert read_committed_events(spark, os.path.join(tempfile.mkdtemp(prefix="incr-"), "t")).count() == 0


def test_old_files_reach_the_stream(spark, tmp_path):
    """A file moved into the landing folder keeps its old time and is still read."""
    import os
    import time

    from loglens.sources.tables import LOG_LINES_SCHEMA
    from loglens.streaming.runtime import log_line_stream

    def land(age_days):
        before = set(tmp_path.rglob("*.parquet"))
        spark.createDataFrame([(None,) * len(LOG_LINES_SCHEMA)], LOG_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        for f in set(tmp_path.rglob("*.parquet")) - before:
            if f.is_file():
                os.utime(f, (time.time() - 86_400 * age_days,) * 2)

    def run():
        stream = log_line_stream(spark, f"{tmp_path}/in").writeStream.format("parquet")
        stream.option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()
        return spark.read.parquet(f"{tmp_path}/out").count()

    land(0)
    assert run() == 1
    land(8)
    land(0)
    assert run() == 3
