"""The command line writes the same report folders as the library call."""

from __future__ import annotations

import os
import tempfile

from loglens.__main__ import main
from tests.conftest import tables_dir


def test_reports_from_a_table_folder(spark, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "run")
    assert main(["reports", "--tables", tables_dir("sf0.001"), "--output", out, "--on-error", "drop"]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == {"output1", "output2_1", "output2", "output3", "output4"}
    for name, n in printed.items():
        lines = []
        for part in sorted(os.listdir(os.path.join(out, name))):
            if part.startswith("part-"):
                with open(os.path.join(out, name, part), encoding="utf-8") as fh:
                    lines.extend(fh.read().splitlines())
        assert len(lines) == int(n)


def test_ingest_from_a_table_folder(spark, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "events")
    assert main(["ingest", "--tables", tables_dir("sf0.001"), "--output", out]) == 0
    assert os.path.isdir(os.path.join(out, "events")) and os.path.isdir(os.path.join(out, "quarantine"))


def test_reports_from_text_files(spark, capsys):
    # Made-up log lines for the test.
    logs = tempfile.mkdtemp(prefix="cli-logs-")
    with open(os.path.join(logs, "app.2026-03-02.0.log"), "w", encoding="utf-8") as fh:
        fh.write("10:00:01.000 [t-1] ERROR a.B$ - disk full\n10:00:02.000 [t-1] INFO  a.B$ - disk ok\n")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "run")
    args = ["reports", "--lines", logs, "--output", out, "--start", "09:00:00.000", "--end", "11:00:00.000",
            "--interval", "60", "--needle", "disk"]
    assert main(args) == 0
    capsys.readouterr()
    with open([os.path.join(out, "output1", p) for p in os.listdir(os.path.join(out, "output1"))
               if p.startswith("part-")][0], encoding="utf-8") as fh:
        assert fh.read() == "ERROR,1\nINFO,1\n"
