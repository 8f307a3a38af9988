"""Replace the IP addresses in log lines by aliases that are the same everywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.ordering import with_global_position

_PART = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# Four numbers up to 255, with neither a digit nor a dot before or after them.
ADDRESS_REGEX = rf"(?<![0-9.]){_PART}(?:\.{_PART}){{3}}(?![0-9.])"


def address_aliases(lines: DataFrame) -> DataFrame:
    """Each distinct address with its alias: ``ip-1``, ``ip-2``, ... in the order in which they were first received.

    Addresses received at the same time are numbered in binary order.
    """
    found = F.regexp_extract_all("line", F.lit(ADDRESS_REGEX), F.lit(0))
    seen = lines.select("received_at", F.explode(found).alias("address")).groupBy("address").agg(F.min("received_at").alias("_seen"))
    numbered = with_global_position(seen, [F.asc("_seen"), F.asc("address")], "_n")
    return numbered.select("address", F.concat(F.lit("ip-"), F.col("_n")).alias("alias"))


def redact_addresses(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """All lines with every address replaced by its alias, and ``n_replaced``, how many were.

    Lines without an address stay where they are. The others get a row number, by which their aliases
    come back in the order of the addresses; they are checkpointed first, so that the numbers hold
    when a lost task runs again.
    """
    found = F.regexp_extract_all("line", F.lit(ADDRESS_REGEX), F.lit(0))
    holds = F.coalesce(F.col("line").rlike(ADDRESS_REGEX), F.lit(False))
    held = lines.where(holds).withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    named = held.select("_row", F.posexplode(found).alias("_place", "address")).join(aliases, "address")
    in_line = named.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("_place", "alias")))["alias"].alias("_aliases"))
    between = F.split("line", ADDRESS_REGEX, -1)
    text = F.array_join(F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get("_aliases", i), F.lit("")))), "")
    redacted = held.join(in_line, "_row").withColumn("line", text).withColumn("n_replaced", F.size("_aliases")).drop("_row", "_aliases")
    return lines.where(~holds).withColumn("n_replaced", F.lit(0)).unionByName(redacted)
