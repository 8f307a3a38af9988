"""Regex work on message bodies: match instances, their counts, and the longest match per level.

Matching uses Java regular expressions through Spark's ``regexp_extract_all``: the body is
scanned left to right and each search starts where the previous match ended. Empty matches are
dropped. Everything stays inside generated code; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.parsing import utf16_length
from loglens.operators.structure import with_body


def matches_col(regex: str, body: str = "body"):
    """Array of the non-empty, non-overlapping matches of ``regex`` in ``body`` (group 0)."""
    return F.array_remove(F.regexp_extract_all(F.col(body), F.lit(regex), 0), "")


def extract_pattern_instances(logs: DataFrame, regex: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per match per input row: ``pos`` (0-based ordinal among matches) and ``instance``.

    Rows with a null body give nothing; repeated input rows give repeated matches.
    """
    df = with_body(logs).where(F.col("body").isNotNull())
    return df.select(*keep, F.posexplode(matches_col(regex)).alias("pos", "instance"))


def pattern_instance_counts(logs: DataFrame, regex: str) -> DataFrame:
    """Per distinct match text: how often it occurs and in how many distinct lines.

    Counting first per (instance, line position) and then per instance keeps both steps as
    partial aggregations, so one very common instance is combined before any shuffle.
    """
    inst = extract_pattern_instances(logs, regex, keep=("file_path", "byte_offset"))
    per_line = inst.groupBy("instance", "file_path", "byte_offset").agg(
        F.count(F.lit(1)).alias("k")
    )
    return per_line.groupBy("instance").agg(
        F.sum("k").cast("long").alias("n"), F.count(F.lit(1)).alias("n_lines")
    )


def longest_match_by_level(logs: DataFrame, regex: str) -> DataFrame:
    """Per level: the longest match length and the longest message holding a match that long.

    Lengths are UTF-16 code units; the message length keeps its leading blank.
    """
    df = with_body(logs).where(F.col("level").isNotNull() & F.col("body").isNotNull())
    df = df.withColumn("_matches", matches_col(regex)).where(F.size("_matches") > 0)
    df = df.select(
        "level",
        F.array_max(F.transform("_matches", lambda m: utf16_length(m))).alias("match_chars"),
        utf16_length("message").alias("n_chars"),
    )
    # Order by (match length, message length) as one long: both are non-negative and below 2^31,
    # so the high half decides first. A max over a long stays a hash aggregation, where a max
    # over a struct would sort every matching row.
    packed = F.shiftleft(F.col("match_chars"), 32) + F.col("n_chars")
    best = df.groupBy("level").agg(F.max(packed).alias("_best"))
    return best.select(
        "level",
        F.shiftright("_best", 32).cast("int").alias("match_chars"),
        F.col("_best").bitwiseAND(F.lit(0xFFFFFFFF)).cast("long").alias("n_chars"),
    )
