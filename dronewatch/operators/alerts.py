"""Alerts from reports, notifications from alerts, and audits of published alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dronewatch.functions.rules import raises_alert
from dronewatch.functions.text import alert_sentence, ntz_hour_start, ntz_micros
from dronewatch.schemas import ALERT_COLUMNS, NOTIFICATION_SUBJECT

LARGEST_FLOAT = 3.4028234663852886e38


def alerting_reports(reports: DataFrame) -> DataFrame:
    """Reports that meet the alert rule (a plain filter, pushed into Parquet scans)."""
    return reports.filter(raises_alert())


def _sendable(coordinate: str) -> Column:
    """An infinite coordinate becomes the largest float of its sign: JSON has no infinity.

    It lies outside every range of places, as the infinite one did, and the
    rescue team still gets the alert.
    """
    c = F.col(coordinate)
    largest = F.lit(LARGEST_FLOAT).cast("float")
    return F.when(F.isnan(c), c).otherwise(F.greatest(-largest, F.least(largest, c))).alias(coordinate)


def build_alerts(reports: DataFrame) -> DataFrame:
    """Alert rows for reports meeting the rule: the report projected and its sentence."""
    placed = alerting_reports(reports).withColumns({c: _sendable(c) for c in ("latitude", "longitude")})
    return placed.select(
        F.col("created").alias("timestamp"),
        F.col("danger_level").alias("dangerLevel"),
        "survivors", "latitude", "longitude",
        alert_sentence("created", "latitude", "longitude", "danger_level", "survivors").alias("message"),
    )


def build_notifications(alerts: DataFrame, sender: str, recipient: str) -> DataFrame:
    """One outbox row per alert: sender, recipient, subject 'Drone Alert', body = message."""
    if not sender or not recipient:
        raise ValueError("sender and recipient addresses are required")
    return alerts.select(F.lit(sender).alias("sender"), F.lit(recipient).alias("recipient"),
                         F.lit(NOTIFICATION_SUBJECT).alias("subject"), F.col("message").alias("body"))


def distinct_alerts(alerts: DataFrame) -> DataFrame:
    """One row per distinct alert (all six fields equal)."""
    return alerts.select(*ALERT_COLUMNS).dropDuplicates(ALERT_COLUMNS)


def hourly_digests(alerts: DataFrame, sender: str, recipient: str) -> DataFrame:
    """One mail per clock hour with the messages of all its alerts, one a line, the most urgent first.

    Most urgent are the greatest danger, then the most survivors, then the earliest time, then the order of the
    messages' characters. Alerts of one danger, number of survivors and minute are sorted and joined first; an
    hour then only has to put these parts in order.
    """
    if not sender or not recipient:
        raise ValueError("sender and recipient addresses are required")
    minute = F.floor(ntz_micros("timestamp") / 60_000_000)
    parts = (alerts.groupBy(ntz_hour_start("timestamp").alias("hour_start"), "dangerLevel", "survivors", minute.alias("minute"))
             .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(F.struct("timestamp", "message"))).alias("m"))
             .select("hour_start", "n", F.struct(
                 (-F.col("dangerLevel").cast("long")).alias("danger"), (-F.col("survivors").cast("long")).alias("survivors"),
                 "minute", F.array_join("m.message", "\n").alias("text")).alias("part")))
    return (parts.groupBy("hour_start").agg(F.sum("n").alias("alert_count"), F.sort_array(F.collect_list("part")).alias("parts"))
            .select("hour_start", "alert_count", F.lit(sender).alias("sender"), F.lit(recipient).alias("recipient"),
                    F.lit(NOTIFICATION_SUBJECT).alias("subject"), F.array_join("parts.text", "\n").alias("body")))


def rule_violations(alerts: DataFrame) -> DataFrame:
    """Distinct (partition, offset) of alerts that the current rule would not raise."""
    return (alerts.filter(~raises_alert("dangerLevel", "survivors"))
            .select("partition", "offset", "dangerLevel", "survivors")
            .dropDuplicates(["partition", "offset"]))


def message_mismatches(alerts: DataFrame) -> DataFrame:
    """Distinct (partition, offset) of alerts whose message differs from their own fields."""
    expected = alert_sentence("timestamp", "latitude", "longitude", "dangerLevel", "survivors")
    return (alerts.select("partition", "offset", "message", expected.alias("expected"))
            .filter(~F.col("message").eqNullSafe(F.col("expected")))
            .dropDuplicates(["partition", "offset"]))


def alert_replays(alerts: DataFrame) -> DataFrame:
    """Alerts published at two or more distinct positions, with their time span.

    Positions are first made distinct per alert, then counted: both steps
    are hash aggregates with a map-side combine, so a much-repeated alert
    never gathers its rows in one task.
    """
    positions = (alerts.groupBy(*ALERT_COLUMNS, "partition", "offset")
                 .agg(F.min("broker_time").alias("t0"), F.max("broker_time").alias("t1")))
    return (positions.groupBy(*ALERT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("t0").alias("first_published"),
                 F.max("t1").alias("last_published"))
            .filter(F.col("copies") >= 2))


def hourly_alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts, survivors in alerts and highest danger per clock hour of the alert time."""
    return (alerts.groupBy(ntz_hour_start("timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("alert_count"),
                 F.sum(F.col("survivors").cast("long")).alias("total_survivors"),
                 F.max("dangerLevel").alias("max_danger_level")))
