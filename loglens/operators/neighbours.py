"""Operators that look at neighbouring lines of a file: stack traces, context and merged logs.

One file may hold a large share of all lines, and a window over a file runs in one task. So each
file is cut into chunks of a fixed number of bytes. Ordered work runs inside a chunk, and what a
chunk needs from others (the last time of day, the last head line, the nearest match) comes from a
table with one row for each chunk. Lines are shuffled once, by file and chunk; both passes read
that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.parsing import level_col, strip_trailing_cr, time_text_col, tod_ms_col
from loglens.operators.filters import contains_condition
from loglens.operators.manifest import event_time_col, with_log_date
from loglens.operators.structure import structure_log_lines

# Byte range of one chunk when scanning a file in offset order (1 MiB).
OFFSET_CHUNK_BYTES = 1 << 20
CHUNK = ["file_path", "_chunk"]

# Lines that continue the previous log line: stack frames and chained causes.
CAUSE_PREFIX = "Caused by: "
CONTINUATION_PREFIXES = ("\t", CAUSE_PREFIX)


def unique_lines(lines: DataFrame, chunk_bytes: int = OFFSET_CHUNK_BYTES, columns: tuple[str, ...] = ("line", "host")) -> DataFrame:
    """One row per file position, with all positions of a chunk in one partition.

    The earliest received copy is kept; among copies received at the same instant, the one with the
    smallest ``columns``. Rows without a file or an offset have no position and are left out; saying so
    here gives every use of the result the same plan, so that Spark shuffles the lines only once.
    """
    chunked = lines.withColumn("_chunk", F.floor(F.col("byte_offset") / F.lit(chunk_bytes))).where(F.col("file_path").isNotNull() & F.col("_chunk").isNotNull())
    best = F.min(F.struct("received_at", *columns)).alias("_b")
    kept = chunked.select(*CHUNK, "byte_offset", "received_at", *columns).repartition(*CHUNK).groupBy(*CHUNK, "byte_offset").agg(best)
    return kept.select(*CHUNK, "byte_offset", *[F.col(f"_b.{c}").alias(c) for c in columns])


def carry_forward(rows: DataFrame, *names: str) -> DataFrame:
    """Replace each column by its last non-null value at or before the row in its file.

    ``rows`` comes from :func:`unique_lines`. A value crosses any number of chunks.
    """
    so_far = Window.partitionBy(*CHUNK).orderBy("byte_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = {n: F.max_by(n, F.when(F.col(n).isNotNull(), F.col("byte_offset"))) for n in names}
    chunks = rows.groupBy(*CHUNK).agg(*[v.alias(f"_{n}") for n, v in last.items()])
    earlier = Window.partitionBy("file_path").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(*CHUNK, *[F.last(f"_{n}", ignorenulls=True).over(earlier).alias(f"_{n}") for n in names])
    local = rows.withColumns({n: F.last(n, ignorenulls=True).over(so_far) for n in names})
    return local.join(carried, CHUNK).withColumns({n: F.coalesce(n, f"_{n}") for n in names}).drop(*[f"_{n}" for n in names])


def is_continuation(line: str = "line"):
    """Whether a line continues the log line before it."""
    cond = F.lit(False)
    for prefix in CONTINUATION_PREFIXES:
        cond = cond | F.col(line).startswith(prefix)
    return cond


def stack_traces(lines: DataFrame, chunk_bytes: int = OFFSET_CHUNK_BYTES) -> DataFrame:
    """Every line that is followed by continuation lines, with what these say.

    A continuation belongs to the nearest earlier ordinary line of its file; one with none before it
    is dropped. Re-sent copies count once. Columns: file_path, byte_offset, host, level and tod_ms of
    the head line, n_continuations, has_cause, and cause: the last ``Caused by: `` line up to its next
    colon. Only these parsed values are shuffled, not the lines.
    """
    text = lines.withColumn("line", strip_trailing_cr("line")).withColumn("continues", is_continuation("line"))
    cause = F.when(F.col("line").startswith(CAUSE_PREFIX), F.substring_index(F.substr("line", F.lit(len(CAUSE_PREFIX) + 1)), ":", 1))
    head = F.struct("byte_offset", level_col("line").alias("level"), tod_ms_col(time_text_col("line")).alias("tod_ms"), "host")
    parsed = text.withColumns({"cause": cause, "head": F.when(~F.col("continues"), head)})
    rows = carry_forward(unique_lines(parsed, chunk_bytes, ("continues", "cause", "head")), "head")
    return (
        rows.where(F.col("continues") & F.col("head").isNotNull())
        .groupBy("file_path", "head")
        .agg(
            F.count(F.lit(1)).alias("n_continuations"),
            F.max(F.col("cause").isNotNull()).alias("has_cause"),
            F.max_by("cause", F.when(F.col("cause").isNotNull(), F.col("byte_offset"))).alias("cause"),
        )
        .select("file_path", "head.*", "n_continuations", "has_cause", "cause")
    )


def group_multiline_errors(lines: DataFrame, chunk_bytes: int = OFFSET_CHUNK_BYTES) -> DataFrame:
    """Lines with continuation lines after them: how many, and whether one names a cause."""
    return stack_traces(lines, chunk_bytes).select("file_path", "byte_offset", "level", "n_continuations", "has_cause")


def exception_report(lines: DataFrame, files: DataFrame, chunk_bytes: int = OFFSET_CHUNK_BYTES) -> DataFrame:
    """Logged exceptions per service and root cause: how many, on how many hosts, first and last seen.

    The root cause is the last one that a stack trace names. Files that the manifest does not list
    form the null service, and traces without a cause the null cause.
    """
    traces = with_log_date(stack_traces(lines, chunk_bytes), files, "service").withColumn("event_time", event_time_col())
    return traces.groupBy("service", "cause").agg(
        F.count(F.lit(1)).alias("n_errors"), F.countDistinct("host").alias("n_hosts"),
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
    )


def lines_around_errors(
    lines: DataFrame, needle: str, before: int = 5, after: int = 5, level: str = "ERROR", chunk_bytes: int = OFFSET_CHUNK_BYTES
) -> DataFrame:
    """Each line of ``level`` whose message holds ``needle``, with the lines around it in its file.

    Lines shown one after the other form a block, named by the offset of its first line. A line
    close to several matches is shown once. Re-sent copies count once; empty lines and stack traces
    count as lines. Columns: file_path, byte_offset, line, is_match, block_offset.

    A match shows lines in another chunk if it lies near the edge. For that, each chunk learns its
    distance in lines from the nearest match before it and after it.
    """
    if before < 0 or after < 0:
        raise ValueError("before and after must not be negative")
    match = F.coalesce((F.col("level") == F.lit(level)) & contains_condition(needle), F.lit(False))
    in_chunk = Window.partitionBy(*CHUNK).orderBy("byte_offset")
    parsed = structure_log_lines(unique_lines(lines, chunk_bytes)).withColumn("is_match", match)
    rows = parsed.select(*CHUNK, "byte_offset", "line", "is_match", F.row_number().over(in_chunk).alias("_row"))

    chunks = rows.groupBy(*CHUNK).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.when(F.col("is_match"), F.col("_row"))).alias("_first"), F.max(F.when(F.col("is_match"), F.col("_row"))).alias("_last")
    )
    in_file = Window.partitionBy("file_path").orderBy("_chunk")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("file_path").orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    placed = chunks.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    edges = placed.select(*CHUNK, "_start", F.max(F.col("_start") + F.col("_last")).over(earlier).alias("_previous"), F.min(F.col("_start") + F.col("_first")).over(later).alias("_next"))

    def near(back: int):
        """Whether a match shows the line ``back`` lines before this one."""
        place = F.col("_start") + F.col("_row") - back
        inside = F.max("is_match").over(in_chunk.rowsBetween(-after - back, before - back))
        return F.coalesce(inside, F.lit(False)) | F.coalesce(place - F.col("_previous") <= after, F.lit(False)) | F.coalesce(F.col("_next") - place <= before, F.lit(False))

    joined = rows.join(edges, CHUNK)
    flagged = joined.withColumns({"_shown": near(0), "_follows": (F.col("_start") + F.col("_row") > 1) & near(1)})
    shown = flagged.where("_shown").select(*CHUNK, "byte_offset", "line", "is_match", F.when(~F.col("_follows"), F.col("byte_offset")).alias("block_offset"))
    # Only the shown lines are stored; both passes of the last step read them.
    return carry_forward(shown.checkpoint(eager=True), "block_offset").select("file_path", "byte_offset", "line", "is_match", "block_offset")


def with_sort_time(lines: DataFrame, chunk_bytes: int = OFFSET_CHUNK_BYTES) -> DataFrame:
    """One row per file position with ``sort_ms``: its time of day or, without one, that of the nearest
    earlier line of its file; 0 if there is none."""
    unique = unique_lines(lines, chunk_bytes)
    timed = unique.withColumn("sort_ms", tod_ms_col(time_text_col(strip_trailing_cr("line"))))
    return carry_forward(timed, "sort_ms").withColumn("sort_ms", F.coalesce("sort_ms", F.lit(0))).drop("_chunk")
