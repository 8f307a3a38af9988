"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand tables to Python by size, since a fixed number of long texts may not fit in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the session's checkpoint folder.

    ``spark.checkpoint.dir`` (or ``setCheckpointDir``) must name a folder that every executor can reach.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared folder and read it again.

    This cuts the lineage, so a lost executor costs no earlier work.
    """
    spark = df.sparkSession
    bound_batches(spark)
    path = new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
