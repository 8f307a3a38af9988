"""Jobs for the approximate reports: distinct bodies, length quantiles, heavy hitters, shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import manifest, sketches
from loglens.plans.common import parsed_log_lines
from loglens.sources.tables import read_log_files


def approx_distinct_messages_by_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct message bodies per level (within a few percent)."""
    return sketches.approx_distinct_messages_by_level(parsed_log_lines(spark, tables_dir))


def approx_message_length_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of message length per level."""
    return sketches.approx_message_length_quantiles(parsed_log_lines(spark, tables_dir))


def heavy_hitter_messages_job(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """Message bodies making up at least 0.1% of lines, from one bounded-memory pass."""
    return sketches.heavy_hitter_messages(parsed_log_lines(spark, tables_dir), support=support)


def sampled_level_shares_job(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each level's share of lines, estimated from a seeded 10% sample."""
    return sketches.sampled_level_shares(parsed_log_lines(spark, tables_dir), fraction, seed)


def delivery_delay_quantiles_by_service_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service: approximate median, 90th and 99th percentile delivery delay in seconds."""
    return manifest.delivery_delay_quantiles_by_service(
        parsed_log_lines(spark, tables_dir), read_log_files(spark, tables_dir)
    )
