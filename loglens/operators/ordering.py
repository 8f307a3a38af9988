"""Global row numbers without funnelling the data through one task.

``row_number()`` over a window with no partition puts every row in one task. For reports that
can hold millions of rows (per-timestamp lengths, for instance) this module numbers rows the
distributed way: sort with a range exchange, note each row's partition and its place within the
partition, count rows per partition, and add the running total of the earlier partitions. The
only single-task step is the running total over one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.sources.text import bytes_before


def in_order(df: DataFrame, order: list) -> DataFrame:
    """The rows sorted by ``order`` and checkpointed, so that several passes see the same partitions.

    Adds ``_part``, the partition, and ``_rid``, which ascends with the order.
    """
    return (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def with_global_position(df: DataFrame, order: list, pos_col: str = "pos") -> DataFrame:
    """Add ``pos``, the 1-based place of each row in ``order`` (which must be a total order).

    The sorted rows are checkpointed to the session's checkpoint folder so that both passes see
    the same partitions; the per-partition offsets (one row per partition) are broadcast.
    """
    ordered = in_order(df, order)
    sizes = ordered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        ordered.join(F.broadcast(offsets.select("_part", "_before", "_first")), "_part")
        .withColumn(pos_col, (F.col("_before") + F.col("_rid") - F.col("_first") + 1).cast("long"))
        .drop("_part", "_rid", "_before", "_first")
    )


def with_group_position(ordered: DataFrame, groups: list[str], pos_col: str = "pos") -> DataFrame:
    """Add ``pos``, the 1-based place of each row within its group, null groups included.

    ``ordered`` comes from :func:`in_order`, sorted by ``groups`` first. A group may span any number
    of partitions: each of its parts adds the sizes of the parts before it.
    """
    parts = ordered.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1
    parts = parts.select(F.col("_part").alias("_p"), *[F.col(g).alias(f"_g_{g}") for g in groups], offset.alias("_offset"))
    same = (F.col("_part") == F.col("_p"))
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    return ordered.join(parts, same).withColumn(pos_col, F.col("_rid") + F.col("_offset")).drop("_part", "_rid", "_p", "_offset", *[f"_g_{g}" for g in groups])


def with_group_offset(ordered: DataFrame, groups: list[str], size: str, offset_col: str) -> DataFrame:
    """Add the sum of ``size`` over all earlier rows of each row's group, null groups included.

    ``ordered`` comes from :func:`in_order`, sorted by ``groups`` first. Each partition adds up its rows as
    they pass, so they are not shuffled again; the sums of a group's earlier parts are added from a
    broadcast table with one row for each part.
    """
    parts = ordered.groupBy("_part", *groups).agg(F.sum(size).alias("_sum"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("_part").alias("_p"), *[F.col(g).alias(f"_g_{g}") for g in groups], F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    same = F.col("_part") == F.col("_p")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    group = F.xxhash64(*[c for g in groups for c in (F.col(g), F.col(g).isNull())])
    summed = ordered.withColumn("_within", bytes_before(group, F.col("_part").cast("long"), F.coalesce(F.col(size).cast("long"), F.lit(0))))
    return summed.join(F.broadcast(parts), same).withColumn(offset_col, F.col("_before") + F.col("_within")).drop("_part", "_rid", "_p", "_before", "_within", *[f"_g_{g}" for g in groups])


def sort_report_by_key(report: DataFrame, key: str) -> DataFrame:
    """Number a report's rows by its text key in ascending binary (UTF-8 byte) order.

    This is the order a single sorted output file has; ``pos`` runs 1..n without gaps when the
    keys are distinct. Works for reports of any size (see :func:`with_global_position`).
    """
    return with_global_position(report, [F.asc(key)])
