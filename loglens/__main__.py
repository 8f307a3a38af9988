"""Command line: run the batch jobs with ``spark-submit`` or ``python -m loglens``.

    python -m loglens reports --lines /logs/2026-03-02/ --output /reports/run-1 \\
        --start 13:00:00.250 --end 21:30:00.000 --interval 600 --needle timeout

    python -m loglens ingest --tables /data/logs/tables --output /warehouse/log_events

``reports`` reads text log files (a file, folder or glob) or, with ``--tables``, the collected
``log_lines`` table, and writes the five report folders. ``ingest`` writes the event table and
the quarantine from a folder of tables.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="loglens", description="Log report jobs on Spark")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("reports", help="write the five report folders of one run")
    src = r.add_mutually_exclusive_group(required=True)
    src.add_argument("--lines", help="text log files: a file, folder or glob (plain or gzip)")
    src.add_argument("--tables", help="folder of tables holding log_lines")
    r.add_argument("--output", required=True, help="output folder; must not exist")
    r.add_argument("--start", default="13:00:00.250")
    r.add_argument("--end", default="21:30:00.000")
    r.add_argument("--interval", type=int, default=600, help="bucket width in seconds")
    r.add_argument("--needle", default="timeout", help="text the message must contain ('' for all)")
    r.add_argument("--on-error", choices=["fail", "drop"], default="fail")
    r.add_argument("--fold-noon", action="store_true", help="read 12:xx as 00:xx")

    i = sub.add_parser("ingest", help="write the event table and the quarantine")
    i.add_argument("--tables", required=True, help="folder of tables holding log_lines and log_files")
    i.add_argument("--output", required=True, help="output folder; must not exist")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"loglens-{args.command}").getOrCreate()
    from loglens.plans import batch_runs
    from loglens.sources.tables import read_log_files, read_log_lines

    if args.command == "reports":
        lines = args.lines
        if args.tables:
            lines = read_log_lines(spark, args.tables).select("file_path", "byte_offset", "line")
        result = batch_runs.run_all_reports(
            spark, lines, args.output, start=args.start, end=args.end, interval_s=args.interval,
            needle=args.needle, on_error=args.on_error, fold_noon=args.fold_noon,
        )
        for row in result.collect():
            print(f"{row['report']}\t{row['n_rows']}")
    else:
        events, quarantine = batch_runs.ingest_log_events(
            spark, read_log_lines(spark, args.tables), read_log_files(spark, args.tables), args.output
        )
        print(f"events\t{events}\nquarantine\t{quarantine}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
