"""Shared pieces of the jobs: standard run parameters and the parsed line table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from loglens.operators.structure import structure_log_lines
from loglens.sources.tables import read_log_lines

# The standard report run: an afternoon-to-evening range, ten-minute buckets, messages that
# mention a timeout, and the short hex-like runs (letter a-c, letter e-g, digit 0-3, twice or
# more) used as the pattern for the regex reports.
DEFAULT_START = "13:00:00.250"
DEFAULT_END = "21:30:00.000"
DEFAULT_INTERVAL_S = 600
DEFAULT_NEEDLE = "timeout"
DEFAULT_REGEX = "(?:[a-c][e-g][0-3]){2,}"


def parsed_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``log_lines`` with ``time_text``, ``level``, ``message`` and ``tod_ms`` parsed."""
    return structure_log_lines(read_log_lines(spark, tables_dir))


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from the session (``spark.checkpoint.dir``); a job never falls back to a machine-local
    folder, because other executors could not see it.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return d


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared work folder for one run of a job."""
    base = shared_work_dir(spark)
    return f"{base.rstrip('/')}/loglens-runs/{name}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    """Join path pieces with single slashes, keeping any URI scheme of ``base``."""
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out if "://" in out or out.startswith("file:") else os.path.normpath(out)
