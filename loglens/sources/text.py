"""Raw log text from files: plain or gzip, a single file, a folder or a glob.

Lines are split at line feeds only, so a carriage return inside a line is kept. Hadoop's codecs
decompress ``.gz`` files transparently; a gzip file is not splittable, so each such file is read by
one task -- keep them moderately sized, or prefer splittable codecs for very large files.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.parsing import strip_trailing_cr
from loglens.sources.fs import absolute_path

# Workers get this module's functions with the task, so they need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_log_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per text line: ``file_path`` and ``line``, with one trailing carriage return removed
    (empty lines stay empty strings)."""
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        strip_trailing_cr("value").alias("line"),
    )


def read_saved_report_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of saved report files (``report_path``, ``line``), ready for the report parsers."""
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(
        F.col("_metadata.file_path").alias("report_path"),
        strip_trailing_cr("value").alias("line"),
    )


def _bytes_before(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Bytes between the start of a line's piece of file and the line, for lines in file order."""
    piece, read = None, 0
    for file, start, size in batches:
        pieces, sizes = np.column_stack([file, start]), size.to_numpy()
        if not len(sizes):
            yield pd.Series([], dtype="int64")
            continue
        before = sizes.cumsum() - sizes
        begins = np.flatnonzero(np.append(True, (pieces[1:] != pieces[:-1]).any(axis=1)))
        bases = before[begins]
        if piece == tuple(pieces[0]):
            bases[0] -= read
        before -= np.repeat(bases, np.diff(begins, append=len(sizes)))
        piece, read = tuple(pieces[-1]), before[-1] + sizes[-1]
        yield pd.Series(before)


def bytes_before(group: Column, piece: Column, size: Column) -> Column:
    """The sum of ``size`` over the earlier rows of each row's piece, for numbered pieces whose rows are read in order.

    The rows of a piece must follow each other in one partition, as those of a file piece or of sorted rows do.
    """
    # Not deterministic in Spark's sense: filters must not move below it, as it needs every line.
    return F.pandas_udf(_bytes_before, T.LongType()).asNondeterministic()(group, piece, size)


def scan_positioned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every text line below a folder with its place: ``file_path``, ``byte_offset`` and ``line``.

    ``file_path`` is the file's path below ``folder``, with a leading slash. ``byte_offset`` counts the
    bytes before the line in its uncompressed file, line ends included; ``line`` is unchanged but for
    its line feed. A byte order mark at the start of a file is not counted.

    Spark reads a large file in pieces, each by one task and in order. A task adds up the bytes of its
    lines as they pass. For what lies before a piece, a first scan adds up the bytes of every piece. It
    reads only the files that Spark may cut, which are neither small nor gzip; all others are read once.
    The table of pieces has at most one row for each ``spark.sql.files.maxPartitionBytes`` of text, and
    is broadcast.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    path, start = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    size = F.octet_length("value").cast("long") + 1
    conf = spark._jsparkSession.sessionState().conf()
    least = min(conf.filesMaxPartitionBytes(), conf.filesOpenCostInBytes())  # no piece is smaller, but for a file's last
    may_be_cut = (F.col("_metadata.file_size") > least) & ~path.endswith(".gz")
    whole, cut = raw.where(~may_be_cut), raw.where(may_be_cut)  # Spark opens only the files that a side needs

    pieces = cut.select(path.alias("_path"), start.alias("_start"), size.alias("_size")).groupBy("_path", "_start").agg(F.sum("_size").alias("_size"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    later = pieces.withColumn("_before", F.sum("_size").over(earlier)).where(F.col("_before").isNotNull()).drop("_size")
    in_pieces = lambda files: files.select(path.alias("_path"), start.alias("_start"), F.col("value").alias("line"), bytes_before(F.xxhash64(path), start, size).alias("_in_piece"))
    unforeseen = F.raise_error(F.lit("spark.sql.files settings were lowered after this table was made, so its offsets are unknown"))
    lines = in_pieces(cut).join(F.broadcast(later), ["_path", "_start"], "left").unionByName(
        in_pieces(whole).withColumn("_before", F.when(F.col("_start") == 0, F.lit(0).cast("long")).otherwise(unforeseen)))
    plain = F.url_decode(F.replace(F.regexp_replace("_path", "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    return lines.select(
        F.substr(plain, F.lit(len(absolute_path(spark, folder).rstrip("/")) + 1)).alias("file_path"),
        (F.coalesce("_before", F.lit(0)) + F.col("_in_piece")).alias("byte_offset"),
        "line",
    )
