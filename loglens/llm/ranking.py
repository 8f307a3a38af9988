"""Running totals along an order, for groups of any size.

A window over a group runs in one task, and one group may hold a third of all rows. Here rows are
first dealt out by ranges of group and order, so a large group spreads over many tasks. Each range
adds up its own rows and then takes the totals of the group's earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.storage import written


def in_ranges(rows: DataFrame, groups: list[str], order: list[str | Column], name: str = "ranges") -> DataFrame:
    """Store rows cut into ranges of ``groups`` and ``order``, for :func:`with_totals`.

    Adds ``_range``, the number of the range, and ``_row``, the place within all rows. Rows that
    tie keep the order of the table. ``rows`` is read twice (once to find the ranges), so costly
    columns should be written before. Nulls come first.
    """
    keys = [*groups, *order, "_tie"]
    sorted_rows = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    numbered = sorted_rows.drop("_tie").withColumns({"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    return written(numbered, name)


def with_totals(ranges: DataFrame, groups: list[str], **values: Column) -> DataFrame:
    """Add, for each of ``values``, its sum over the rows before this one in the same group.

    ``ranges`` comes from :func:`in_ranges` with the same groups, which must not be null.
    """
    keys = [*groups, "_range"]
    own = ranges.groupBy(*keys).agg(*[F.sum(v).alias(f"_of_{n}") for n, v in values.items()])
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = own.select(*keys, *[F.coalesce(F.sum(f"_of_{n}").over(earlier), F.lit(0)).alias(f"_of_{n}") for n in values])
    before = Window.partitionBy(*keys).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    summed = ranges.withColumns({n: F.coalesce(F.sum(v).over(before), F.lit(0)) for n, v in values.items()})
    joined = summed.join(carried, keys)
    return joined.withColumns({n: F.col(n) + F.col(f"_of_{n}") for n in values}).drop(*[f"_of_{n}" for n in values])
