"""Per-file operators: re-sent copies, file summaries, shared timestamps and error bursts.

Ordered work inside a file is never done with one window over a whole file: a single file may hold
a large share of all lines, and a window partition is processed by one task. Bursts are found in
fixed chunks of time, and only the few rows at chunk edges are stitched together in a second, much
smaller ordered pass. Every window partition therefore has a size bound that does not grow with the
file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedupe_resent_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_path, byte_offset): the earliest received copy.

    Among copies received at the same instant the smallest line in binary order wins. The
    ``min`` of a struct is a partial aggregation, so a position copied many times is combined
    before the shuffle.
    """
    best = F.min(F.struct("received_at", "line", "host"))
    return lines.groupBy("file_path", "byte_offset").agg(best.alias("_b")).select(
        F.col("_b.host").alias("host"),
        "file_path",
        "byte_offset",
        F.col("_b.line").alias("line"),
        F.col("_b.received_at").alias("received_at"),
    )


def file_line_summary(logs: DataFrame) -> DataFrame:
    """Per file: rows, distinct positions, rows lacking a field, errors, first and last time.

    Rows are first combined per (file, position), then per file; both steps are hash
    aggregations with partial combining, so one huge file is summed across all tasks instead of
    counted in one. The host (the smallest, should a file name several) comes from the distinct
    (file, host) pairs, so no per-line string aggregate forces a sort.
    """
    malformed = F.col("tod_ms").isNull() | F.col("level").isNull() | F.col("message").isNull()
    per_position = logs.groupBy("file_path", "byte_offset").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(malformed, 1)).alias("n_malformed"),
        F.count(F.when(F.col("level") == F.lit("ERROR"), 1)).alias("n_errors"),
        F.min("tod_ms").alias("first_tod_ms"),
        F.max("tod_ms").alias("last_tod_ms"),
    )
    per_file = per_position.groupBy("file_path").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_positions"),
        F.sum("n_malformed").cast("long").alias("n_malformed"),
        F.sum("n_errors").cast("long").alias("n_errors"),
        F.min("first_tod_ms").alias("first_tod_ms"),
        F.max("last_tod_ms").alias("last_tod_ms"),
    )
    hosts = logs.select("file_path", "host").distinct().groupBy("file_path").agg(F.min("host").alias("host"))
    return per_file.join(hosts, "file_path").select(
        "file_path", "host", "n_rows", "n_positions", "n_malformed", "n_errors", "first_tod_ms", "last_tod_ms"
    )


def repeated_timestamps(logs: DataFrame) -> DataFrame:
    """(file, time_text) pairs shared by two or more distinct positions of the file."""
    positions = (
        logs.where(F.col("tod_ms").isNotNull())
        .groupBy("file_path", "time_text", "byte_offset")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        positions.groupBy("file_path", "time_text")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .where(F.col("n_lines") >= 2)
    )


def _runs(times: DataFrame, keys: list[str], order: str, end: str, gap: int) -> DataFrame:
    """Number runs within ``keys`` ordered by ``order``: a new run when the step exceeds gap."""
    w = Window.partitionBy(*keys).orderBy(order)
    prev_end = F.lag(end).over(w)
    is_new = F.when(prev_end.isNull() | (F.col(order) - prev_end > F.lit(gap)), 1).otherwise(0)
    return times.withColumn("_new", is_new).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def error_bursts(
    logs: DataFrame, gap_ms: int = 60_000, min_errors: int = 3, level: str = "ERROR"
) -> DataFrame:
    """Per file, maximal runs of errors each within ``gap_ms`` of the previous; keep long ones.

    Errors count once per file position. Runs are built per (file, time chunk) with a window
    whose size is bounded by the chunk length, then runs touching a chunk edge are merged in a
    second pass over edge runs only (at most two per chunk).
    """
    if gap_ms < 0:
        raise ValueError("gap_ms must not be negative")
    chunk_ms = max(gap_ms, 1_000) * 16
    errors = (
        logs.where((F.col("level") == F.lit(level)) & F.col("tod_ms").isNotNull())
        .groupBy("file_path", "byte_offset")
        .agg(F.min("tod_ms").alias("tod_ms"))
        .withColumn("_chunk", F.floor(F.col("tod_ms") / F.lit(chunk_ms)))
    )
    # One partitioning by (file, chunk) serves every step up to the edge merge.
    times = (
        errors.repartition("file_path", "_chunk")
        .groupBy("file_path", "_chunk", "tod_ms")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    local = (
        _runs(times, ["file_path", "_chunk"], "tod_ms", "tod_ms", gap_ms)
        .groupBy("file_path", "_chunk", "_run")
        .agg(
            F.min("tod_ms").alias("start"),
            F.max("tod_ms").alias("end"),
            F.sum("c").cast("long").alias("n"),
        )
    )
    last_run = F.max("_run").over(Window.partitionBy("file_path", "_chunk"))
    local = local.withColumn("_edge", (F.col("_run") == 1) | (F.col("_run") == last_run))
    interior = local.where(~F.col("_edge")).select("file_path", "start", "end", "n")
    edge = local.where(F.col("_edge")).select("file_path", "start", "end", "n")
    merged = (
        _runs(edge, ["file_path"], "start", "end", gap_ms)
        .groupBy("file_path", "_run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n"))
        .select("file_path", "start", "end", "n")
    )
    return (
        interior.unionByName(merged)
        .where(F.col("n") >= F.lit(min_errors))
        .select(
            "file_path",
            F.col("start").alias("burst_start_ms"),
            F.col("end").alias("burst_end_ms"),
            F.col("n").cast("long").alias("n_errors"),
        )
    )
