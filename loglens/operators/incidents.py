"""Incidents: periods in which a host had far too many errors, and the kind of message behind each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.anomalies import event_rate_anomalies
from loglens.operators.structure import with_body
from loglens.operators.templates import masked_tokens_col, templates_by_kind


def incident_report(events: DataFrame) -> DataFrame:
    """Runs of hours with far more errors than usual, per host, with the commonest template of their errors.

    The hours are those that :func:`event_rate_anomalies` flags; hours that follow each other form one
    incident, across midnight too. Returns host, incident_start, incident_end, n_errors, top_template (the
    smallest among equals; null if no error has a message) and n_top, the errors that it holds. Templates
    are learned from the messages of all events, of any level.

    Errors are counted per hour and kind of message before anything is joined.
    """
    hours = event_rate_anomalies(events).select("host", F.col("bucket_start").alias("hour")).checkpoint(eager=True)
    in_host = Window.partitionBy("host").orderBy("hour")
    begins = F.coalesce(F.timestamp_add("HOUR", F.lit(1), F.lag("hour").over(in_host)) != F.col("hour"), F.lit(True))
    numbered = hours.withColumn("_begins", begins.cast("int")).withColumn("_incident", F.sum("_begins").over(in_host))

    messages = with_body(events)
    hour = F.timestamp_add("HOUR", F.hour("logged_at"), F.to_date("logged_at").cast("timestamp_ntz"))
    errors = messages.where((F.col("level") == "ERROR") & F.col("logged_at").isNotNull()).groupBy("host", hour.alias("hour"), masked_tokens_col().alias("kind")).agg(F.count(F.lit(1)).alias("n"))
    kinds = templates_by_kind(messages).select("kind", F.concat_ws(" ", "tokens").alias("template"))
    held = numbered.join(errors, ["host", "hour"]).join(kinds, "kind", "left").groupBy("host", "_incident", "template").agg(F.sum("n").alias("n"))
    top = F.min(F.when(F.col("template").isNotNull(), F.struct((-F.col("n")).alias("less"), "template")))
    found = held.groupBy("host", "_incident").agg(F.sum("n").alias("n_errors"), top.alias("_top"))
    spans = numbered.groupBy("host", "_incident").agg(F.min("hour").alias("incident_start"), F.timestamp_add("HOUR", F.lit(1), F.max("hour")).alias("incident_end"))
    return spans.join(found, ["host", "_incident"]).select(
        "host", "incident_start", "incident_end", "n_errors", F.col("_top.template").alias("top_template"), F.coalesce(-F.col("_top.less"), F.lit(0)).cast("long").alias("n_top")
    )
