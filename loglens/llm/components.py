"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach: node, component.

    Every round takes the smallest label of the neighbours and then that label's own label, so
    distances halve; it ends when no label changes. Nothing is collected, and as labels grow with the
    input, they are joined by shuffling and never broadcast.
    """
    both = written(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        seen = labels.select(F.col("node").alias("b"), F.col("component").alias("_near"))
        own = labels.select("node", F.col("component").alias("_near"), "component")
        near = both.join(seen.hint("merge"), "b").select(F.col("a").alias("node"), "_near").withColumn("component", F.lit(None).cast(labels.schema["component"].dataType))
        nearer = own.union(near).groupBy("node").agg(F.min("_near").alias("_next"), F.max("component").alias("component"))
        jump = labels.select(F.col("node").alias("_next"), F.col("component").alias("_jump"))
        moved = nearer.join(jump.hint("merge"), "_next").select("node", F.least("_next", "_jump").alias("component"), (F.least("_next", "_jump") != F.col("component")).alias("changed"))
        moved = written(moved, "labels")
        labels = moved.drop("changed")
        if moved.where("changed").isEmpty():
            return labels
