"""Saved report text: parse ``label,count`` lines and write ordered ``key,value`` lines.

Report lines are headerless and unquoted. Parsing follows the rules of a plain comma split:
trailing empty fields are dropped, field one is the label, field two must be a signed 32-bit
integer made of an optional sign and ASCII digits (``3.0``, `` 3`` and ``x3`` are skipped), and
anything after field two is ignored. A line without a second field is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.fs import path_exists

INTEGER_FIELD_REGEX = r"^[+-]?[0-9]+\z"


def split_report_line(line: str = "line"):
    """Fields of a report line, with trailing empty fields dropped as a plain split drops them."""
    stripped = F.regexp_replace(F.col(line), r",+\z", "")
    return F.split(stripped, ",", -1)


def classify_report_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``interval_label``, ``n`` (null unless accepted) and ``status``.

    ``status`` is ``accepted``, ``skipped`` (second field not a 32-bit integer) or ``missing``
    (no second field).
    """
    fields = split_report_line(line)
    second = F.get(fields, 1)
    value = F.when(second.rlike(INTEGER_FIELD_REGEX), second.try_cast("int"))
    return lines.withColumns(
        {
            "interval_label": F.get(fields, 0),
            "n": value.cast("long"),
            "status": F.when(second.isNull(), F.lit("missing"))
            .when(value.isNotNull(), F.lit("accepted"))
            .otherwise(F.lit("skipped")),
        }
    )


def read_interval_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Accepted ``label,count`` lines as typed rows; a line with no second field fails the job.

    The failure is raised from inside the count expression that the row filter depends on, so
    the optimizer cannot prune the check away.
    """
    classified = classify_report_lines(lines, line)
    checked = F.when(
        F.col("status") == F.lit("missing"),
        F.raise_error(F.concat(F.lit("report line without a count field: "), F.col(line))).cast("long"),
    ).otherwise(F.col("n"))
    return classified.withColumn("n", checked).where(F.col("n").isNotNull()).drop("status")


def read_interval_count_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Saved report files (a file, folder or glob) as typed ``report_path, interval_label, n``
    rows; a line without a count field fails the job."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("report_path"), F.col("value").alias("line")
    )
    return read_interval_counts(lines).select("report_path", "interval_label", "n")


def saved_report_line_check(lines: DataFrame, keys: tuple[str, ...] = ("report_path",)) -> DataFrame:
    """Per report file: lines, and how many were accepted, skipped and lacking a count."""
    c = classify_report_lines(lines)
    return c.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("status") == "accepted", 1)).alias("n_accepted"),
        F.count(F.when(F.col("status") == "skipped", 1)).alias("n_skipped"),
        F.count(F.when(F.col("status") == "missing", 1)).alias("n_missing"),
    )


def report_text_col(key: str, value: str):
    """``key,value`` with no quoting; a null key is written as an empty string."""
    return F.concat(F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(","), F.col(value).cast("string"))


def write_report_csv(
    spark: SparkSession,
    report: DataFrame,
    path: str,
    key: str,
    value: str,
    order: list[tuple[str, bool]] | None = None,
    single_file: bool = True,
) -> None:
    """Write a two-column report as ordered, headerless, unquoted ``key,value`` text lines.

    ``order`` is a list of ``(column, ascending)`` pairs; by default the key ascending, in
    binary order. ``single_file=True`` writes one ordered file (right for bounded reports such as
    levels or buckets). ``single_file=False`` range-partitions by the order and writes ordered
    part files, so a report with millions of keys is written by many tasks; reading the parts in
    name order gives the full order. An existing output folder is refused.
    """
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
    sort = [F.asc(c) if asc else F.desc(c) for c, asc in (order or [(key, True)])]
    text = report.withColumn("_text", report_text_col(key, value))
    out = text.repartition(1).sortWithinPartitions(*sort) if single_file else text.orderBy(*sort)
    out.select(F.col("_text").alias("value")).write.mode("errorifexists").text(path)


def read_report_csv(
    spark: SparkSession,
    path: str,
    key: str,
    value: str,
    key_type: str = "string",
    value_type: str = "bigint",
    value_first: bool = False,
) -> DataFrame:
    """Read ``key,value`` (or ``value,key``) report lines written by :func:`write_report_csv`.

    The numeric field is split off at the last comma (first comma when it comes first), so keys
    may hold commas; lines are split at line feeds only, so keys may hold carriage returns.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    pattern = r"(?s)^([^,]*),(.*)$" if value_first else r"(?s)^(.*),([^,]*)$"
    first = F.regexp_extract("value", pattern, 1)
    second = F.regexp_extract("value", pattern, 2)
    k, v = (second, first) if value_first else (first, second)
    return lines.select(k.cast(key_type).alias(key), v.cast(value_type).alias(value))
