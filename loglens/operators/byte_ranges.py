"""Parts of log files that were missing while later parts had already arrived.

A file may hold a large share of all lines, so it is cut into chunks of a fixed number of bytes. What
a chunk needs from the others (how far the bytes before it reach, when the earliest byte after it
arrived) comes from a table with one row for each chunk. Missing ranges that reach the edge of a chunk
are joined in a last step, which sees at most two ranges for each chunk.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.files import dedupe_resent_lines

# Workers get this module's functions with the task, so they need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 20
_NEVER = np.iinfo(np.int64).max
_RANGES = "file_path string, first_byte long, end_byte long, missing_since timestamp_ntz, filled_at timestamp_ntz, at_edge boolean"


def _missing_in_chunk(table: pa.Table) -> pa.Table:
    """The missing ranges of a chunk, whose lines may overlap.

    The bytes are cut wherever a line starts or ends; each part arrives with the earliest of its lines.
    """
    start, end, at, reached = (table[c].cast(pa.int64()).to_numpy() for c in ("start", "end", "at", "reached"))
    later = table["later"].cast(pa.int64())[0].as_py()
    cuts = np.unique(np.concatenate([start, end, reached[:1]]))
    low, parts = np.searchsorted(cuts, start), np.searchsorted(cuts, end) - np.searchsorted(cuts, start)
    part = np.repeat(low - np.cumsum(parts) + parts, parts) + np.arange(parts.sum())
    arrival = np.full(len(cuts) - 1, _NEVER)
    np.minimum.at(arrival, part, np.repeat(at, parts))
    after = np.minimum.accumulate(np.append(arrival[1:], _NEVER if later is None else later)[::-1])[::-1]
    turns = np.flatnonzero(np.diff(np.concatenate([[0], (after < arrival).astype(np.int8), [0]])))
    first, last = cuts[turns[::2]], cuts[turns[1::2]]
    filled = np.maximum.reduceat(np.append(arrival, 0), turns)[::2] if len(turns) else turns
    time = lambda values: pa.array(values, pa.int64(), mask=values == _NEVER).cast(pa.timestamp("us"))
    return pa.table({
        "file_path": pa.array([table["file_path"][0].as_py()] * len(first), pa.string()), "first_byte": first, "end_byte": last,
        "missing_since": time(after[turns[1::2] - 1]), "filled_at": time(filled), "at_edge": (first == cuts[0]) | (last == cuts[-1]),
    })


def missing_byte_ranges(lines: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Ranges of each file that were missing while a later byte had arrived.

    A line covers the bytes of its text and one for its line feed; a byte arrives with the earliest line
    that covers it. Returns file_path, first_byte, end_byte (the first byte after the range),
    missing_since (when the first byte beyond it arrived) and filled_at (when its last byte arrived;
    null if one never did). Re-sent copies change nothing. Rows without a file, an offset, a text or an
    arrival time cover nothing.
    """
    begin = F.col("byte_offset")
    unique = dedupe_resent_lines(lines.where("file_path is not null and byte_offset is not null and line is not null and received_at is not null"))
    spans = unique.select("file_path", begin.alias("_from"), (begin + F.octet_length("line") + 1).alias("_to"), F.col("received_at").alias("at"))
    chunk_of = lambda place: F.floor(place / F.lit(chunk_bytes))
    pieces = spans.withColumn("_chunk", F.explode(F.sequence(chunk_of(F.col("_from")), chunk_of(F.col("_to") - 1)))).select(
        "file_path", "_chunk", "at",
        F.greatest("_from", F.col("_chunk") * chunk_bytes).alias("start"), F.least("_to", (F.col("_chunk") + 1) * chunk_bytes).alias("end"),
    )
    chunks = pieces.groupBy("file_path", "_chunk").agg(F.max("end").alias("_end"), F.min("at").alias("_at"))
    earlier = Window.partitionBy("file_path").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    following = Window.partitionBy("file_path").orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    around = chunks.select(
        "file_path", "_chunk", F.coalesce(F.max("_end").over(earlier), F.lit(0)).cast("long").alias("reached"),
        F.min("_at").over(following).alias("later"),
    )
    found = pieces.join(around, ["file_path", "_chunk"]).groupBy("file_path", "_chunk").applyInArrow(_missing_in_chunk, _RANGES)

    in_file = Window.partitionBy("file_path").orderBy("first_byte")
    begins = F.coalesce(F.col("first_byte") != F.lag("end_byte").over(in_file), F.lit(True))
    edges = found.where("at_edge").withColumn("_begins", begins.cast("int")).withColumn("_range", F.sum("_begins").over(in_file))
    joined = edges.groupBy("file_path", "_range").agg(
        F.min("first_byte").alias("first_byte"), F.max("end_byte").alias("end_byte"), F.max_by("missing_since", "end_byte").alias("missing_since"),
        F.when(F.count("filled_at") == F.count(F.lit(1)), F.max("filled_at")).alias("filled_at"),
    )
    columns = ["file_path", "first_byte", "end_byte", "missing_since", "filled_at"]
    return found.where("not at_edge").select(columns).union(joined.select(columns))
