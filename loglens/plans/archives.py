"""Small log files packed into one archive for each service and day, with an index of the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators.files import dedupe_resent_lines
from loglens.operators.manifest import with_log_date
from loglens.operators.ordering import in_order, with_group_offset
from loglens.plans.common import join_path, new_run_dir
from loglens.sources.tables import read_log_files, read_log_lines
from loglens.sources.text import scan_positioned_lines

# The folder name that stands for null in a partitioned table.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
ARCHIVE = ["service", "log_date"]
BLOCK_BYTES = 1 << 20


def _digests(lines: DataFrame) -> DataFrame:
    """One row for each block of an archive: how many lines start in it, and a digest of them and their places."""
    return lines.groupBy(*ARCHIVE, F.floor(F.col("_start") / BLOCK_BYTES).alias("_block")).agg(
        F.count(F.lit(1)).alias("_n"), F.bit_xor(F.xxhash64("_start", "line")).alias("_digest")
    )


def _read_archives(spark: SparkSession, archives_dir: str) -> DataFrame:
    """The lines of all archives with ``_start``, their place in the archive that the part files make up."""
    lines = scan_positioned_lines(spark, archives_dir)
    parts = lines.groupBy("file_path").agg(F.max(F.col("byte_offset") + F.octet_length("line") + 1).alias("_size"))
    folder = F.regexp_extract("file_path", "^(.*)/", 1)
    earlier = Window.partitionBy(folder).orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file_path", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    value = lambda c: F.url_decode(F.replace(F.regexp_extract("file_path", f"/{c}=([^/]*)/", 1), F.lit("+"), F.lit("%2B")))
    return lines.join(F.broadcast(parts), "file_path").select(*[value(c).alias(c) for c in ARCHIVE], (F.col("_before") + F.col("byte_offset")).alias("_start"), "line")


def compact_log_files(lines: DataFrame, files: DataFrame, archives_dir: str, index_dir: str) -> DataFrame:
    """Write one archive for each service and day, and an index that finds every file in it again.

    An archive holds its files one after another by path, each with its lines by offset, as text below
    ``archives_dir/service=.../log_date=...``; it consists of part files in the order of their names.
    Re-sent copies count once. The index has one row for each file: service, log_date, file_path,
    archive_start (the place of its first byte in the uncompressed archive), n_bytes and n_lines.

    The archives are read back and held against the lines that they were made from; if one differs, the
    index is not written and the job fails. Busy archives are written and checked by many tasks.
    """
    spark = lines.sparkSession
    dated = with_log_date(dedupe_resent_lines(lines), files, "service")
    ordered = in_order(dated.select(*ARCHIVE, "file_path", "byte_offset", "line"), [*ARCHIVE, "file_path", "byte_offset"])
    text = ordered.select(F.coalesce("service", F.lit(NO_VALUE)).alias("service"), "log_date", "_rid", "line")
    text.sortWithinPartitions(*ARCHIVE, "_rid").select(*ARCHIVE, "line").write.partitionBy(*ARCHIVE).text(archives_dir)

    size = F.octet_length("line").cast("long") + 1
    placed = with_group_offset(ordered.withColumn("_size", size), ARCHIVE, "_size", "_start")
    if ordered.take(1):
        names = {c: F.coalesce(F.col(c).cast("string"), F.lit(NO_VALUE)) for c in ARCHIVE}
        meant, found = _digests(placed.withColumns(names)), _digests(_read_archives(spark, archives_dir))
        # Each side has one row for a block, so equal blocks come in pairs.
        wrong = meant.union(found).groupBy(*ARCHIVE, "_block", "_n", "_digest").count().where("count = 1").take(1)
        if wrong:
            raise RuntimeError(f"the archive of {wrong[0]['service']} on {wrong[0]['log_date']} differs from its log files")
    index = placed.groupBy(*ARCHIVE, "file_path").agg(
        F.min("_start").alias("archive_start"), F.sum("_size").alias("n_bytes"), F.count(F.lit(1)).alias("n_lines")
    )
    index.write.parquet(index_dir)
    return spark.read.schema(index.schema).parquet(index_dir)


def compact_log_files_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Pack all log files into archives by service and day; returns the index of the files."""
    folder = output_dir or new_run_dir(spark, "archives")
    return compact_log_files(read_log_lines(spark, tables_dir), read_log_files(spark, tables_dir), join_path(folder, "text"), join_path(folder, "index"))
