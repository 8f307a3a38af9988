"""Gaps in files, archives and redacted lines on small rows with known answers.

All log lines and addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from loglens.operators.byte_ranges import missing_byte_ranges
from loglens.plans.archives import compact_log_files
from loglens.plans.file_jobs import redact_shared_logs
from loglens.plans.saved_reports import verify_saved_reports

SCHEMA = "host string, file_path string, byte_offset long, line string, received_at timestamp_ntz"
FILES = "file_path string, service string, log_date date"
START = dt.datetime(2026, 3, 29)


def ranges_of(lines):
    """Missing ranges of one file by looking at each byte; ``lines`` are (offset, text, hour of arrival)."""
    arrival = [None] * max(a + len(t.encode()) + 1 for a, t, _ in lines)
    first = {}
    for a, t, at in lines:
        first[a] = min(first.get(a, (at, t)), (at, t))
    for a, (at, t) in first.items():
        for i in range(a, a + len(t.encode()) + 1):
            arrival[i] = at if arrival[i] is None else min(at, arrival[i])
    found, after = [], None
    for i in reversed(range(len(arrival))):
        at = arrival[i]
        if after is not None and (at is None or after < at):
            if found and found[-1][0] == i + 1:
                _, end, since, filled = found.pop()
                found.append((i, end, since, None if at is None or filled is None else max(at, filled)))
            else:
                found.append((i, i + 1, after, at))
        after = at if after is None else after if at is None else min(at, after)
    return found


@pytest.mark.parametrize("chunk_bytes", [7, 40, 1 << 20])
def test_missing_ranges_with_gaps_and_overlaps(spark, chunk_bytes):
    pick = random.Random(chunk_bytes)
    rows, expected = [], []
    for n in range(12):
        offset, lines = pick.choice([0, 30]), []
        for _ in range(pick.randrange(1, 25)):
            text = "é" * pick.randrange(12)
            lines.append((offset, text, pick.randrange(5)))
            if pick.random() < 0.2:
                lines.append((offset, "re-sent", pick.randrange(5)))
            offset += pick.choice([len(text.encode()) + 1] * 6 + [3, 60])
        rows += [("h", f"f{n}", a, t, START + dt.timedelta(hours=at)) for a, t, at in lines]
        time = lambda at: None if at is None else START + dt.timedelta(hours=at)
        expected += [(f"f{n}", a, b, time(since), time(filled)) for a, b, since, filled in ranges_of(lines)]
    found = missing_byte_ranges(spark.createDataFrame(rows, SCHEMA), chunk_bytes)
    order = lambda r: r[:2]
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected, key=order)


def test_archives_hold_every_file(spark, tmp_path):
    logs = {f"/logs/h{n % 3}/app.2026-03-0{1 + n % 2}.{n}.log": [(7 * i, f"line {i} of {n}" + "\r" * (i % 2)) for i in range(1 + 5 * n)] for n in range(8)}
    rows = [("h", path, a, t, START) for path, lines in logs.items() for a, t in lines]
    files = [(path, "a b/c", dt.date(2026, 3, 1)) for path in list(logs)[:4]]
    index = compact_log_files(spark.createDataFrame(rows + rows[::3], SCHEMA), spark.createDataFrame(files, FILES), str(tmp_path / "text"), str(tmp_path / "index"))
    archives = {}
    for folder, _, names in os.walk(tmp_path / "text"):
        text = b"".join(open(os.path.join(folder, name), "rb").read() for name in sorted(names) if name.startswith("part-"))
        if text:
            archives[folder] = text
    found = index.collect()
    assert len(found) == len(logs) and len(archives) == len({(r["service"], r["log_date"]) for r in found}) == 3
    for r in found:
        whole = "".join(t + "\n" for _, t in logs[r["file_path"]]).encode()
        assert r["n_bytes"] == len(whole) and r["n_lines"] == len(logs[r["file_path"]])
        assert any(text[r["archive_start"] : r["archive_start"] + r["n_bytes"]] == whole for text in archives.values())
    nothing = compact_log_files(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], FILES), str(tmp_path / "text2"), str(tmp_path / "index2"))
    assert nothing.collect() == []


def test_addresses_get_one_alias(spark, tmp_path):
    texts = ["10.0.0.1:80 and 10.0.0.1", "1.2.3.4.5 256.1.1.1 1.2.3", "9.9.9.9", "", "x10.0.0.2-010.0.0.2\r", None]
    rows = [("h", "f", i, t, START - dt.timedelta(hours=i)) for i, t in enumerate(texts)]
    found = redact_shared_logs(spark.createDataFrame(rows + rows[:1], SCHEMA), str(tmp_path / "lines"), str(tmp_path / "aliases"))
    assert sorted((r["byte_offset"], r["line"], r["n_replaced"]) for r in found.collect()) == [
        (0, "ip-4:80 and ip-4", 2), (0, "ip-4:80 and ip-4", 2), (1, texts[1], 0), (2, "ip-3", 1), (3, "", 0), (4, "xip-2-ip-1\r", 2), (5, None, 0)]


def test_no_saved_reports(spark, tmp_path):
    settings = spark.createDataFrame([(1, "10:00:00.000", "12:00:00.000", 600, "slow", None)], "setting_id long, start_time string, end_time string, interval_s int, pattern string, regex string")
    lines = spark.createDataFrame([("h", "f", 0, "11:05:00.000 [t] ERROR a - slow disk", START)], SCHEMA)
    (tmp_path / "none").mkdir()
    assert [tuple(r) for r in verify_saved_reports(lines, settings, str(tmp_path / "none")).collect()] == [(1, "11:00:00-11:10:00", 0, 1)]
