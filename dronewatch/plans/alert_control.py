"""Control of the alerting job: what it missed, how fast it was, and what is known about the places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dronewatch.operators import alert_trace as tracing
from dronewatch.operators import alerts as alert_ops
from dronewatch.operators import messages
from dronewatch.operators.site_history import site_history
from dronewatch.schemas import ALERT_TOPIC
from dronewatch.sources.tables import alert_feed, alert_trace, report_feed, report_lake
from dronewatch.sources.topics import write_topic
from dronewatch.sources.workdir import new_run_folder


def alert_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reports whose alert is missing, repeated or unfounded; alerts that were missed are published.

    Reports are decoded once and stored; a missed alert goes out once, even if its report was recorded twice.
    """
    run = new_run_folder(spark, "alert_reconciliation")
    tracing.judged_reports(report_feed(spark, root)).write.parquet(f"{run}/judged")
    judged = spark.read.parquet(f"{run}/judged")
    tracing.findings(judged, alert_trace(spark, root)).write.parquet(f"{run}/findings")
    found = spark.read.parquet(f"{run}/findings")
    late = alert_ops.build_alerts(tracing.missed_reports(judged, found))
    write_topic(messages.encode_alerts(late), f"{run}/alerts", name=ALERT_TOPIC)
    return found


def alert_latency_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """How long reports waited for their alert, per hour of their arrival at the broker."""
    return tracing.alert_latency_by_hour(report_feed(spark, root), alert_trace(spark, root))


ALERT_LATENCY_BY_HOUR_SQL = """
WITH reports AS (SELECT "partition", "offset", min("timestamp") AS arrived FROM report_feed GROUP BY ALL),
sent AS (SELECT report_partition, report_offset, min("timestamp") AS first_sent FROM alert_trace GROUP BY ALL),
waits AS (SELECT date_trunc('hour', arrived) AS hour_start, epoch_us(first_sent) - epoch_us(arrived) AS micros
          FROM reports JOIN sent ON "partition" = report_partition AND "offset" = report_offset)
SELECT hour_start, count(*) AS report_count, avg(micros) / 1e6 AS avg_latency,
       quantile_disc(micros, 0.95) / 1e6 AS p95_latency, max(micros) / 1e6 AS max_latency
FROM waits GROUP BY hour_start
"""


def alert_site_history(spark: SparkSession, root: str, radius_km: float = 25.0) -> DataFrame:
    """For each alert, the earlier reports from its surroundings."""
    alerts = messages.valid_alerts(alert_feed(spark, root), extra=("partition", "offset"))
    return site_history(alerts, report_lake(spark, root), radius_km)
