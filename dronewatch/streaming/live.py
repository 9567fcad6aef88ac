"""Live statistics over the report stream: each is a streaming aggregate and its key columns.

The same definitions serve the runnable jobs and the command line; each
runs in update mode into the snapshot sink (see state_sink).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dronewatch.functions.rules import raises_alert
from dronewatch.operators import analytics, feed, messages


def _valid(records: DataFrame) -> DataFrame:
    return messages.valid_reports(records, extra=("partition", "offset", "timestamp"))


def event_type_counts(records: DataFrame) -> tuple[DataFrame, list[str]]:
    """Valid reports per event type."""
    return analytics.event_type_counts(_valid(records)), ["event_type"]


def alert_counts(records: DataFrame) -> tuple[DataFrame, list[str]]:
    """Valid reports that raise an alert and those that do not (one row)."""
    return analytics.alert_counts(_valid(records)), []


def summary(records: DataFrame) -> tuple[DataFrame, list[str]]:
    """Count, mean, sample deviation, min and max of danger level and survivors (one row)."""
    return analytics.summary_aggregates(_valid(records)), []


def hourly_counts(records: DataFrame) -> tuple[DataFrame, list[str]]:
    """Reports, alerts and survivors per event type and one-hour window of report time."""
    agg = (_valid(records).groupBy(F.window("created", "1 hour"), "event_type")
           .agg(F.count(F.lit(1)).alias("report_count"), F.count_if(raises_alert()).alias("alert_count"),
                F.sum(F.col("survivors").cast("long")).alias("total_survivors"))
           .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                   "event_type", "report_count", "alert_count", "total_survivors"))
    return agg, ["window_start", "event_type"]


def cell_alerts(records: DataFrame) -> tuple[DataFrame, list[str]]:
    """Alerts and their survivors per one-degree cell."""
    return analytics.cell_alert_counts(_valid(records)), ["cell_lat", "cell_lon"]


def reject_monitor(records: DataFrame) -> tuple[DataFrame, list[str]]:
    """Undecodable messages per broker hour (UTC) and reason."""
    return feed.rejects_by_hour(messages.decode_reports(records)), ["hour_start", "reason"]


def ingest_delay_by_hour(records: DataFrame) -> tuple[DataFrame, list[str]]:
    """Reports, mean and largest delay, and late reports per broker hour (UTC)."""
    return feed.ingest_delay_by_hour(_valid(records)), ["hour_start"]


METRICS = {
    "event_type_counts": event_type_counts,
    "alert_counts": alert_counts,
    "summary": summary,
    "hourly_counts": hourly_counts,
    "cell_alerts": cell_alerts,
    "reject_monitor": reject_monitor,
    "ingest_delay_by_hour": ingest_delay_by_hour,
}
