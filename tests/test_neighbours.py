"""Operators that look at neighbouring lines, against plain scans of each file, with tiny chunks.

All log lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from loglens.operators import neighbours
from loglens.plans.file_jobs import merge_service_logs
from loglens.sources.tables import read_log_lines
from tests.conftest import tables_dir

SCHEMA = "host string, file_path string, byte_offset long, line string, received_at timestamp_ntz"
FILES = "file_path string, service string, log_date date"
NOW = dt.datetime(2026, 3, 3)


def made_up_logs(seed: int) -> dict[str, list[tuple[int, str]]]:
    """Files of short and long lines, so that chunks hold from none to many lines."""
    pick = random.Random(seed)
    logs = {}
    for n in range(4):
        offset, lines = 0, []
        for k in range(pick.randrange(1, 120)):
            clock = f"{pick.randrange(24):02d}:00:00.{k:03d}"
            line = pick.choice([
                f"{clock} [t] INFO  a - fine", f"{clock} [t] ERROR a - read TIMEOUT", f"{clock} [t] ERROR a - other", "", "no time here",
                "\tat a.b(C.java)", "Caused by: x.Fault: gone", "Caused by: y.Fault", f"{clock} [t] WARN  a - {'é' * pick.randrange(300)}", "\tat a.c\r",
            ])
            lines.append((offset, line))
            offset += len(line.encode()) + 1
        logs[f"/logs/h{n % 2}/app.2026-03-0{n // 2 + 1}.{n}.log"] = lines
    return logs


def as_table(spark, logs):
    rows = [(path.split("/")[2], path, offset, line, NOW) for path, lines in logs.items() for offset, line in lines]
    rows += [(*row[:4], dt.datetime(2026, 3, 4)) for row in rows[::3]]  # re-sent copies
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module", params=[1, 2, 3])
def logs(request):
    return made_up_logs(request.param)


@pytest.mark.parametrize("before,after", [(5, 5), (0, 2), (3, 0), (0, 0)])
def test_context_across_chunks(spark, logs, before, after):
    expected = []
    for path, lines in logs.items():
        matches = [i for i, (_, line) in enumerate(lines) if " ERROR " in line and "TIMEOUT" in line]
        last, block = None, None
        for i, (offset, line) in enumerate(lines):
            if any(m - before <= i <= m + after for m in matches):
                block = block if last == i - 1 and block is not None else offset
                last = i
                expected.append((path, offset, line, i in matches, block))
    found = neighbours.lines_around_errors(as_table(spark, logs), "timeout", before, after, chunk_bytes=100)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_stack_traces_across_chunks(spark, logs):
    heads = {}
    for path, lines in logs.items():
        head = None
        for offset, line in lines:
            line = line.removesuffix("\r")
            if not line.startswith(("\t", "Caused by: ")):
                head = offset
            elif head is not None:
                n, cause = heads.get((path, head), (0, None))
                heads[path, head] = (n + 1, line[11:].split(":")[0] if line.startswith("C") else cause)
    found = neighbours.stack_traces(as_table(spark, logs), chunk_bytes=100).collect()
    assert {(r["file_path"], r["byte_offset"]): (r["n_continuations"], r["cause"]) for r in found} == heads
    assert all(r["has_cause"] == (r["cause"] is not None) for r in found)


def test_merged_logs_are_written_in_order(spark, logs, tmp_path):
    files = [(path, None if path.endswith("3.log") else "api", dt.date(2026, 3, int(path.split("-")[2][:2]))) for path in logs if not path.endswith("3.log")]
    merged = merge_service_logs(as_table(spark, logs), spark.createDataFrame(files, FILES), str(tmp_path / "merged"))
    days = {}
    for r in sorted(merged.collect(), key=lambda r: r["pos"]):
        days.setdefault((r["service"], r["log_date"]), []).append(r)
    assert sum(map(len, days.values())) == sum(map(len, logs.values()))
    for (service, date), rows in days.items():
        assert [r["pos"] for r in rows] == list(range(1, len(rows) + 1))
        folder = tmp_path / "merged" / f"service={service or '__HIVE_DEFAULT_PARTITION__'}" / f"log_date={date}"
        text = "".join((folder / name).read_text(newline="") for name in sorted(os.listdir(folder)) if name.startswith("part-"))
        assert text == "".join(r["line"] + "\n" for r in rows)
        place = {(r["file_path"], r["byte_offset"]): r["pos"] for r in rows}
        for path, lines in logs.items():  # a line without a time stays behind the one before it
            for (a, _), (b, line) in zip(lines, lines[1:]):
                if (path, b) in place and not line[:1].isdigit():
                    assert place[path, b] == place[path, a] + 1


def test_lines_are_shuffled_once(spark):
    """Both passes over the lines read one scan and one exchange."""
    lines = read_log_lines(spark, tables_dir("sf0.001"))
    for found in (neighbours.stack_traces(lines), neighbours.with_sort_time(lines)):
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert "ReusedExchange" in plan and plan.count("Scan parquet") == 1


def test_no_lines(spark):
    nothing, files = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], FILES)
    assert neighbours.lines_around_errors(nothing, "x").collect() == []
    assert neighbours.exception_report(nothing, files).collect() == []
    with pytest.raises(ValueError):
        neighbours.lines_around_errors(nothing, "x", before=-1)
