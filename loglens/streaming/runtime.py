"""Sources, sinks and a runner shared by the streaming jobs.

Log lines arrive as Parquet files (rows shaped like ``log_lines``) in a landing folder; Spark's
file stream source picks up new files in modification-time order and remembers in its
checkpoint which files it has read.

Aggregating jobs keep their running state in the query checkpoint and publish changed rows per
micro-batch to a *keyed snapshot* folder: batch ``b`` writes its changed rows to
``<sink>/batch_id=b``, overwriting that folder if the batch is replayed after a failure, so a
replay never doubles anything. The current result is, per key, the row of the highest batch.
:func:`compact_keyed_snapshot` writes that result as a base (``<sink>_base/upto=B``); readers
then take the newest base and only the batches after it, so reads do not grow with the stream's
history (older folders stay until a retention policy removes them).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.sources.fs import list_subfolders, path_exists
from loglens.sources.tables import LOG_LINES_SCHEMA


# Spark leaves out files that are older than the newest one by more than this; moved files keep their old times.
NEVER_TOO_OLD = "36500d"


def log_line_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of log line rows from Parquet files landing in ``landing_dir``, whatever their age."""
    reader = spark.readStream.schema(LOG_LINES_SCHEMA).option("maxFileAge", NEVER_TOO_OLD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def keyed_snapshot_writer(sink_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's changed rows to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir.rstrip('/')}/batch_id={batch_id}")

    return write


def _latest_base(spark: SparkSession, sink_dir: str) -> int | None:
    """Id of the newest complete base (one whose write committed its ``_SUCCESS`` marker)."""
    root = f"{sink_dir.rstrip('/')}_base"
    ids = sorted(
        (int(n.split("=", 1)[1]) for n in list_subfolders(spark, root) if n.startswith("upto=")), reverse=True
    )
    for i in ids:
        if path_exists(spark, f"{root}/upto={i}/_SUCCESS"):
            return i
    return None


def read_keyed_snapshot(spark: SparkSession, sink_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The latest row per key: the newest compacted base plus the batches written after it.

    Before the first micro-batch there is no result yet, and the result is empty.
    """
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    base_id = _latest_base(spark, sink_dir)
    if not path_exists(spark, sink_dir):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(full).parquet(sink_dir)
    if base_id is not None:
        base = spark.read.schema(schema).parquet(f"{sink_dir.rstrip('/')}_base/upto={base_id}")
        rows = rows.where(F.col("batch_id") > F.lit(base_id)).unionByName(
            base.withColumn("batch_id", F.lit(base_id).cast("long"))
        )
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = F.max_by(F.struct(*values), "batch_id")
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact_keyed_snapshot(
    spark: SparkSession, sink_dir: str, schema: T.StructType, keys: list[str], min_new_batches: int = 1
) -> int | None:
    """Write the current result as a base covering every batch written so far; returns the id
    of the newest base (``None`` while there is none).

    Run it between runs of the stream. It writes only when at least ``min_new_batches`` batches
    arrived since the last base, since each base rewrites the whole current result. Readers use
    a base only once its write has committed, so a compaction stopped halfway is ignored (and
    left in place; a later compaction writes a base with a newer id).
    """
    ids = [int(n.split("=", 1)[1]) for n in list_subfolders(spark, sink_dir) if n.startswith("batch_id=")]
    if not ids:
        return None
    upto = max(ids)
    base_id = _latest_base(spark, sink_dir)
    new_batches = upto - base_id if base_id is not None else upto + 1
    if new_batches < min_new_batches:
        return base_id
    final = f"{sink_dir.rstrip('/')}_base/upto={upto}"
    if path_exists(spark, final):
        return base_id
    read_keyed_snapshot(spark, sink_dir, schema, keys).write.mode("errorifexists").parquet(final)
    return upto


def run_until_caught_up(
    df: DataFrame,
    checkpoint_dir: str,
    output_mode: str = "update",
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    file_sink: tuple[str, list[str]] | None = None,
) -> None:
    """Run a streaming query until it has processed every file present, then stop.

    ``availableNow`` processes all available input in rate-limited micro-batches and then ends;
    run again later (same checkpoint) and it resumes where it stopped. Exactly one of
    ``foreach_batch`` (idempotent per batch id) or ``file_sink`` (``(path, partition_by)``,
    Spark's exactly-once file sink) receives the output.
    """
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir)
    if foreach_batch is not None:
        w = w.foreachBatch(foreach_batch)
    elif file_sink is not None:
        path, partition_by = file_sink
        w = w.format("parquet").option("path", path)
        if partition_by:
            w = w.partitionBy(*partition_by)
    else:
        raise ValueError("need a foreach_batch function or a file sink")
    query = w.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")

