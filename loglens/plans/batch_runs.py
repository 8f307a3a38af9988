"""Batch runs that write outputs: all five reports, event ingestion, incremental ingestion with
restart, and merging late lines into an event table.

Outputs go to folders the caller names, or to fresh folders under the session's shared work
folder (``spark.checkpoint.dir``). No run writes into an existing output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.parsing import tod_ms_col, utf16_length
from loglens.functions.timeofday import fold_noon_col, fold_noon_ms, require_time_of_day
from loglens.operators import files as file_ops
from loglens.operators import reports
from loglens.operators.filters import contains_condition, time_range_condition
from loglens.operators.manifest import date_from_file_name, event_time_col
from loglens.operators.structure import (
    bucket_start_col,
    check_interval,
    drop_malformed,
    interval_label_col,
    malformed_log_lines,
    structure_log_lines,
    with_time_of_day,
)
from loglens.plans.common import (
    DEFAULT_END,
    DEFAULT_INTERVAL_S,
    DEFAULT_NEEDLE,
    DEFAULT_START,
    join_path,
    new_run_dir,
)
from loglens.sources.fs import list_subfolders, path_exists
from loglens.sources.report_text import write_report_csv
from loglens.sources.tables import read_log_files, read_log_lines
from loglens.sources.text import scan_log_lines, scan_positioned_lines

REPORT_FOLDERS = ("output1", "output2_1", "output2", "output3", "output4")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("level", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("service", T.StringType()),
        T.StructField("log_date", T.DateType()),
    ]
)
EVENT_COLUMNS = [
    "host", "file_path", "byte_offset", "log_date", "event_time", "level", "message", "received_at", "service",
]

# Text files say nothing about the host and the time of collection.
TEXT_EVENT_COLUMNS = [c for c in EVENT_COLUMNS if c not in ("host", "received_at")]


class MalformedInputError(ValueError):
    """Raised in fail mode when a line lacks a field a report needs."""


# All reports ---------------------------------------------------------------------------------


def report_summary(logs: DataFrame, needle: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """The one aggregate all five reports derive from.

    One row per (``keys``, ``time_text``, ``level``, ``matches``): ``n`` lines and ``n_chars``, the UTF-16
    length of the messages of matching lines. ``matches`` says whether the message holds
    ``needle``. The time of day is a function of ``time_text`` and a missing message implies a
    missing ``time_text``, so every report and the check for missing fields can be computed from
    this table, which is far smaller than the lines.
    """
    matches = F.coalesce(contains_condition(needle), F.lit(False))
    return logs.groupBy(*keys, "time_text", "level", matches.alias("matches")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(matches, utf16_length("message"))).cast("long").alias("n_chars"),
    )


def reports_from_summary(
    summary: DataFrame, start_ms: int, end_ms: int, width_ms: int, keys: tuple[str, ...] = ()
) -> dict[str, tuple[DataFrame, str, str, list[tuple[str, bool]], bool]]:
    """The five reports, each with its key and value column, its order and whether its size is bounded.

    With ``keys`` (such as a date) there is a report for each of their values.
    """
    in_range = time_range_condition(start_ms, end_ms) & F.col("matches")
    total = lambda rows, *by, n="n": rows.groupBy(*keys, *by).agg(F.sum(n).cast("long").alias(n))
    levels = summary.where(F.col("level").isNotNull())
    errors = summary.where(in_range & (F.col("level") == F.lit("ERROR")))
    buckets = total(errors, bucket_start_col("tod_ms", start_ms, width_ms).alias("bucket_start_ms"))
    buckets = buckets.withColumn("interval_label", interval_label_col("bucket_start_ms", width_ms))
    timed = summary.where(F.col("matches") & F.col("time_text").isNotNull())
    return {
        "output1": (total(levels.where(in_range), "level"), "level", "n", [("level", True)], True),
        "output2_1": (buckets, "interval_label", "n", [("interval_label", True)], True),
        "output2": (reports.one_interval_per_count(buckets, keys), "n", "interval_label", [("n", False)], True),
        "output3": (total(levels, "level"), "level", "n", [("level", True)], True),
        "output4": (total(timed, "time_text", n="n_chars"), "time_text", "n_chars", [("time_text", True)], False),
    }


def run_all_reports(
    spark: SparkSession,
    lines: DataFrame | str,
    output_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    interval_s: int = DEFAULT_INTERVAL_S,
    needle: str = DEFAULT_NEEDLE,
    on_error: str = "fail",
    fold_noon: bool = False,
) -> DataFrame:
    """Validate the lines, then write the five report folders of one run.

    * ``output1`` -- lines per level inside the range whose message holds ``needle``.
    * ``output2_1`` -- matching ERROR lines per bucket (``label,count``).
    * ``output2`` -- one bucket per distinct count, busiest first (``count,label``).
    * ``output3`` -- lines per level.
    * ``output4`` -- message characters per timestamp (many ordered part files at scale).

    ``lines`` is a DataFrame with ``file_path``, ``byte_offset`` and ``line`` (a table of
    collected lines), or a path of plain or gzip text log files, a folder or a glob (their
    lines have no byte offset). With ``on_error='fail'`` a line lacking a required field stops
    the run before anything is written; with ``'drop'`` such lines go to ``quarantine`` with
    their reason. ``fold_noon`` reads 12:xx as 00:xx in the lines and in both bounds.

    The lines are read once into :func:`report_summary`, checkpointed to the shared folder; the
    check and all five reports read that summary. Drop mode reads the lines a second time to
    write only the malformed ones. Returns one row per report folder with its line count, read
    from the written files.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    width_ms = check_interval(interval_s)
    start_ms = require_time_of_day(start, "start")
    end_ms = require_time_of_day(end, "end")
    if fold_noon:
        start_ms, end_ms = fold_noon_ms(start_ms), fold_noon_ms(end_ms)
    if path_exists(spark, output_dir):
        raise FileExistsError(f"output folder already exists: {output_dir}")
    if isinstance(lines, str):
        lines = scan_log_lines(spark, lines).withColumn("byte_offset", F.lit(None).cast("long"))

    logs = structure_log_lines(lines)
    summary = report_summary(logs, needle).withColumn("tod_ms", tod_ms_col("time_text"))
    if fold_noon:
        summary = summary.withColumn("tod_ms", fold_noon_col("tod_ms"))
    summary = summary.checkpoint(eager=True)

    missing = summary.where(F.col("tod_ms").isNull() | F.col("level").isNull())
    if on_error == "fail":
        first = missing.select("time_text", "tod_ms").take(1)
        if first:
            field = "tod_ms" if first[0]["tod_ms"] is None else "level"
            raise MalformedInputError(f"a line lacks {field} (time text {first[0]['time_text']!r}); nothing written")
    else:
        bad = malformed_log_lines(with_time_of_day(logs, fold_noon=fold_noon))
        bad.select("file_path", "byte_offset", "line", "reason").write.mode("errorifexists").parquet(
            join_path(output_dir, "quarantine")
        )

    outputs = reports_from_summary(summary, start_ms, end_ms, width_ms)
    for name, (df, key, value, order, single) in outputs.items():
        write_report_csv(spark, df, join_path(output_dir, name), key, value, order, single_file=single)
    counts = [
        spark.read.option("lineSep", "\n").text(join_path(output_dir, name)).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("report"), "n_rows"
        )
        for name in REPORT_FOLDERS
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def run_all_reports_job(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> DataFrame:
    """All five reports over every collected line, with the standard parameters."""
    lines = read_log_lines(spark, tables_dir).select("file_path", "byte_offset", "line")
    return run_all_reports(spark, lines, new_run_dir(spark, "reports"), on_error=on_error)


# Event ingestion -----------------------------------------------------------------------------


def parse_events(lines: DataFrame) -> DataFrame:
    """Parsed lines with ``log_date`` (from the file name) and ``event_time``."""
    parsed = structure_log_lines(lines)
    return parsed.withColumn("log_date", date_from_file_name("file_path")).withColumn(
        "event_time", event_time_col()
    )


def ingest_log_events(spark: SparkSession, lines: DataFrame, files: DataFrame, output_dir: str) -> tuple[str, str]:
    """Write the event table (partitioned by ``log_date``) and the quarantine of bad lines.

    Events are lines with time of day, level and message; they get their calendar time from the
    date in the file name and their service from the manifest. Everything else goes to the
    quarantine with ``file_path``, ``byte_offset``, ``line`` and ``reason``. Returns the two
    folders.

    The two outputs are written by two passes over the lines rather than by caching the parsed
    table: each pass reads only the columns it needs, and nothing the size of the input is held
    in executor memory or local disk.
    """
    return _write_events(spark, lines, files, output_dir, EVENT_COLUMNS)


def _write_events(spark: SparkSession, lines: DataFrame, files: DataFrame, output_dir: str, columns: list[str]) -> tuple[str, str]:
    events_dir, quarantine_dir = join_path(output_dir, "events"), join_path(output_dir, "quarantine")
    for d in (events_dir, quarantine_dir):
        if path_exists(spark, d):
            raise FileExistsError(f"output folder already exists: {d}")
    parsed = parse_events(lines)
    events = drop_malformed(parsed).join(files.select("file_path", "service"), "file_path", "left").select(*columns)
    # One date's events go to few tasks, and a large date to several, so there are few files for each date.
    events.hint("rebalance", F.col("log_date")).write.mode("errorifexists").partitionBy("log_date").parquet(events_dir)
    malformed_log_lines(parsed).select("file_path", "byte_offset", "line", "reason").write.mode(
        "errorifexists"
    ).parquet(quarantine_dir)
    return events_dir, quarantine_dir


def ingest_text_log_files(spark: SparkSession, folder: str, files: DataFrame, output_dir: str) -> tuple[str, str]:
    """Ingest a folder of plain and gzip text log files, as :func:`ingest_log_events` ingests a table.

    Each file is known by its path below ``folder``, which is how the manifest names it. Every line
    keeps its file and byte offset, in the event table and in the quarantine. Returns the two folders;
    :func:`read_text_events` reads the first.
    """
    return _write_events(spark, scan_positioned_lines(spark, folder), files, output_dir, TEXT_EVENT_COLUMNS)


def read_text_events(spark: SparkSession, events_dir: str) -> DataFrame:
    """Read an event table written by :func:`ingest_text_log_files`."""
    schema = T.StructType([f for f in EVENT_SCHEMA.fields if f.name in TEXT_EVENT_COLUMNS])
    return spark.read.schema(schema).parquet(events_dir).select(*TEXT_EVENT_COLUMNS)


def read_events(spark: SparkSession, events_dir: str) -> DataFrame:
    """Read an event table written by :func:`ingest_log_events`."""
    return spark.read.schema(EVENT_SCHEMA).parquet(events_dir)


def ingest_log_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every collected line; returns the event table as written."""
    events_dir, _ = ingest_log_events(
        spark, read_log_lines(spark, tables_dir), read_log_files(spark, tables_dir), new_run_dir(spark, "ingest")
    )
    return read_events(spark, events_dir).select(*EVENT_COLUMNS)


# Incremental ingestion -----------------------------------------------------------------------

TAKEN_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("run_id", T.LongType()),
    ]
)


def committed_files(spark: SparkSession, target_dir: str) -> DataFrame:
    """Files taken by committed runs (the commit log), empty before the first run."""
    log_dir = join_path(target_dir, "_taken_files")
    if not path_exists(spark, log_dir):
        return spark.createDataFrame([], TAKEN_SCHEMA)
    return spark.read.schema(TAKEN_SCHEMA).parquet(log_dir)


def ingest_new_files(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    target_dir: str,
    max_files: int | None = None,
    commit: bool = True,
) -> int:
    """One incremental run: ingest closed files not taken before, oldest arrival first.

    The run writes its events under ``events/run_id=<id>`` and its quarantine under
    ``quarantine/run_id=<id>``, then appends the files it took to the commit log
    ``_taken_files``. The commit-log append is the commit: readers only see runs listed there,
    so a run stopped before committing leaves output that nobody reads, and its files are taken
    again by the next run under a new id. Returns the number of files taken (0 when up to date).
    """
    taken = committed_files(spark, target_dir)
    closed = files.where(F.col("arrived_at").isNotNull()).select("file_path", "arrived_at")
    todo = closed.join(taken.select("file_path"), "file_path", "left_anti")
    if max_files is not None:
        todo = todo.orderBy("arrived_at", "file_path").limit(max_files)
    todo = todo.checkpoint(eager=True)
    n = todo.count()
    if n == 0:
        return 0
    run_id = _next_run_id(spark, target_dir)
    batch = lines.join(todo.select("file_path", F.col("arrived_at").alias("file_arrived_at")), "file_path")
    parsed = parse_events(batch).withColumn("run_id", F.lit(run_id).cast("long"))
    services = files.select("file_path", "service")
    events = drop_malformed(parsed).join(services, "file_path", "left")
    events.select(*EVENT_COLUMNS, "file_arrived_at", "run_id").write.mode("append").partitionBy(
        "run_id"
    ).parquet(join_path(target_dir, "events"))
    malformed_log_lines(parsed).select("file_path", "byte_offset", "line", "reason", "run_id").write.mode(
        "append"
    ).partitionBy("run_id").parquet(join_path(target_dir, "quarantine"))
    if commit:
        todo.select("file_path", "arrived_at", F.lit(run_id).cast("long").alias("run_id")).coalesce(1).write.mode(
            "append"
        ).parquet(join_path(target_dir, "_taken_files"))
    return n


def _next_run_id(spark: SparkSession, target_dir: str) -> int:
    """A run id above every id written so far, committed or not."""
    used = [committed_files(spark, target_dir).agg(F.max("run_id")).first()[0]]
    for table in ("events", "quarantine"):
        folders = list_subfolders(spark, join_path(target_dir, table))
        used += [int(name.split("=", 1)[1]) for name in folders if name.startswith("run_id=")]
    return max(i or 0 for i in used) + 1


def read_committed_events(spark: SparkSession, target_dir: str) -> DataFrame:
    """The event table as committed: rows of runs recorded in the commit log only."""
    runs = committed_files(spark, target_dir).select("run_id").distinct()
    schema = T.StructType(
        EVENT_SCHEMA.fields
        + [T.StructField("file_arrived_at", T.TimestampNTZType()), T.StructField("run_id", T.LongType())]
    )
    events_dir = join_path(target_dir, "events")
    if not path_exists(spark, events_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(events_dir).join(runs, "run_id", "left_semi")


def read_committed_quarantine(spark: SparkSession, target_dir: str) -> DataFrame:
    """The malformed lines of runs recorded in the commit log, each with its reason."""
    runs = committed_files(spark, target_dir).select("run_id").distinct()
    schema = "file_path string, byte_offset bigint, line string, reason string, run_id bigint"
    quarantine_dir = join_path(target_dir, "quarantine")
    if not path_exists(spark, quarantine_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(quarantine_dir).join(runs, "run_id", "left_semi")


def incremental_ingest_with_restart_job(spark: SparkSession, tables_dir: str, files_per_run: int = 50) -> DataFrame:
    """Ingest closed files in arrival order: a first run, one stopped before its commit, and one
    that takes all that is left; returns the committed event table."""
    lines = read_log_lines(spark, tables_dir)
    files = read_log_files(spark, tables_dir)
    target = new_run_dir(spark, "incremental")
    ingest_new_files(spark, lines, files, target, max_files=files_per_run)
    # A run that stops after writing its events but before its commit.
    ingest_new_files(spark, lines, files, target, max_files=files_per_run, commit=False)
    ingest_new_files(spark, lines, files, target)
    return read_committed_events(spark, target).select(
        "file_path", "byte_offset", "event_time", "level", "message", "file_arrived_at"
    )


# Late lines ----------------------------------------------------------------------------------

UPSERT_COLUMNS = ["file_path", "byte_offset", "event_time", "level", "message", "received_at"]
POSITION_KEYS = ["log_date", "file_path", "byte_offset"]
UPSERT_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("level", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("log_date", T.DateType()),
    ]
)


def event_rows_by_position(lines: DataFrame) -> DataFrame:
    """One event per file position: the earliest received copy that is an event.

    A malformed copy never stands for its position, even if it came first.
    """
    events = drop_malformed(structure_log_lines(lines)).select(*lines.columns)
    return parse_events(file_ops.dedupe_resent_lines(events)).select("log_date", *UPSERT_COLUMNS)


def write_event_table(events: DataFrame, table_dir: str) -> None:
    """Write an event table keyed by file position, partitioned by ``log_date``."""
    events.write.mode("errorifexists").partitionBy("log_date").parquet(table_dir)


def upsert_late_lines(spark: SparkSession, table_dir: str, late_lines: DataFrame) -> DataFrame:
    """Merge late and re-sent lines into the event table at ``table_dir`` by file position.

    Positions already in the table are left as they are; new positions are appended as new
    files, so existing files are never rewritten. The table is partitioned by ``log_date`` and
    the date is part of the position key, so only the partitions from the late batch's first date
    to its last, and those of undated rows, are read to find positions already present.
    """
    late = event_rows_by_position(late_lines).checkpoint(eager=True)
    first, last = late.agg(F.min("log_date"), F.max("log_date")).first()
    existing = spark.read.schema(UPSERT_SCHEMA).parquet(table_dir).select(*POSITION_KEYS)
    existing = existing.where(F.col("log_date").isNull() | F.col("log_date").between(F.lit(first), F.lit(last)))
    keys = late.select(*POSITION_KEYS)
    same = (
        existing["log_date"].eqNullSafe(keys["log_date"])
        & (existing["file_path"] == keys["file_path"])
        & (existing["byte_offset"] == keys["byte_offset"])
    )
    present = existing.join(keys, same, "left_semi")
    again = (
        late["log_date"].eqNullSafe(present["log_date"])
        & (late["file_path"] == present["file_path"])
        & (late["byte_offset"] == present["byte_offset"])
    )
    new_rows = late.join(present, again, "left_anti").checkpoint(eager=True)
    new_rows.write.mode("append").partitionBy("log_date").parquet(table_dir)
    return spark.read.schema(UPSERT_SCHEMA).parquet(table_dir).select(*UPSERT_COLUMNS)


def upsert_late_lines_job(spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-16 00:00:00") -> DataFrame:
    """Build the event table from lines received before ``cutoff``, then merge the rest."""
    lines = read_log_lines(spark, tables_dir)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    table_dir = join_path(new_run_dir(spark, "upsert"), "events")
    write_event_table(event_rows_by_position(lines.where(F.col("received_at") < cut)), table_dir)
    return upsert_late_lines(spark, table_dir, lines.where(F.col("received_at") >= cut))
