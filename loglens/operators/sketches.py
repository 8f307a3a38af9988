"""Approximate reports with stated error bounds, computed in one bounded-memory pass.

* Distinct message bodies per level: HyperLogLog++ (``approx_count_distinct``).
* Length quantiles per level: Greenwald-Khanna summaries (``percentile_approx``).
* Heavy-hitter message bodies: Misra-Gries summaries built per partition and merged by key.
* Level shares: a seeded Bernoulli sample.

Every sketch keeps a fixed amount of state per group or per partition, so memory does not grow
with the data, and partial sketches merge across tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.parsing import utf16_length
from loglens.operators.structure import with_body

# Functions of this module run inside Python workers; ship them by value so workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct_messages_by_level(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct bodies per level; ``rsd`` is the relative standard deviation.

    With ``rsd=0.01`` an estimate is off by more than 5% only beyond five standard deviations.
    """
    df = with_body(logs).where(F.col("level").isNotNull() & F.col("body").isNotNull())
    return df.groupBy("level").agg(
        F.approx_count_distinct("body", rsd).cast("double").alias("distinct_estimate")
    )


def approx_message_length_quantiles(
    logs: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per level: exact row count and approximate length quantiles (UTF-16 code units).

    Each quantile is a length that occurs in the level, whose rank is within ``n / accuracy`` of
    the requested rank.
    """
    df = logs.where(F.col("level").isNotNull() & F.col("message").isNotNull()).withColumn(
        "_len", utf16_length("message")
    )
    q = F.percentile_approx("_len", list(probabilities), accuracy)
    agg = df.groupBy("level").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{round(p * 100)}" for p in probabilities]
    return agg.select("level", "n", *[F.col("_q")[i].cast("long").alias(nm) for i, nm in enumerate(names)])


# Heavy hitters -------------------------------------------------------------------------------

_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("body", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def misra_gries_partition(capacity: int):
    """A ``mapInPandas`` function: one Misra-Gries summary of ``body`` per partition.

    Batches are counted exactly and merged into the running summary; whenever it holds more than
    ``capacity`` keys, the (capacity+1)-th largest count is subtracted from all keys and keys at
    zero or below are dropped. Each count then undercounts by at most rows / (capacity + 1) and
    never overcounts. The summary is emitted at the end with a final row (null body) holding the
    partition's row count.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            bodies = batch["body"]
            rows += len(bodies)
            summary = summary.add(bodies.value_counts(), fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame({"body": summary.index.astype(object), "count": summary.values.astype("int64")})
        out["rows"] = 0
        total = pd.DataFrame({"body": [None], "count": [0], "rows": [rows]})
        yield pd.concat([out, total], ignore_index=True).astype({"count": "int64", "rows": "int64"})

    return run


def heavy_hitter_messages(logs: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Bodies making up at least ``support`` of all rows with a body, with approximate counts.

    Guarantees, with N the number of rows with a body: every body with count >= support * N is
    reported; none with count < (support - error) * N is; each estimate is within ``error * N``
    below the true count and never above it. Summaries of ``ceil(2 / error)`` keys are built per
    partition in one pass and summed per body; their undercounts add up to at most
    ``error * N / 2``, and the report keeps estimates of at least ``(support - error / 2) * N``.
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    capacity = int(-(-2 // error))
    bodies = with_body(logs).where(F.col("body").isNotNull()).select("body")
    summaries = bodies.mapInPandas(misra_gries_partition(capacity), _SUMMARY_SCHEMA).checkpoint(eager=True)
    n_rows = summaries.agg(F.sum("rows")).first()[0] or 0
    threshold = (support - error / 2.0) * n_rows
    return (
        summaries.where(F.col("body").isNotNull())
        .groupBy("body")
        .agg(F.sum("count").cast("long").alias("est_n"))
        .where(F.col("est_n") >= F.lit(threshold))
    )


# Sampling ------------------------------------------------------------------------------------


def sampled_level_shares(logs: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each level's share of a seeded Bernoulli sample of the rows with a level.

    With N rows the standard error of a share is at most ``0.5 / sqrt(fraction * N)``.
    """
    sample = logs.where(F.col("level").isNotNull()).select("level").sample(False, fraction, seed)
    counts = sample.groupBy("level").agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    return counts.select("level", (F.col("_n") / total).alias("share_estimate"))
