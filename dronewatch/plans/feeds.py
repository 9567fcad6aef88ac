"""Jobs over the topic feeds: decoding, quarantine and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dronewatch.operators import alerts as alert_ops
from dronewatch.operators import approx, feed, messages
from dronewatch.schemas import ALERT_COLUMNS, REPORT_COLUMNS, REPORT_TOPIC
from dronewatch.sources.tables import (REPORT_FEED, alert_feed, consumer_commits, report_feed, report_lake,
                                       table_glob)
from dronewatch.sources.topics import read_topic, write_topic
from dronewatch.sources.workdir import new_run_folder

_TOPIC_COLS = ("partition", "offset", "timestamp")


def _write_read(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Store a result under a fresh shared folder and read it back."""
    path = new_run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def valid_feed_reports(spark: SparkSession, root: str) -> DataFrame:
    """Typed reports of the valid report_feed rows with partition, offset and broker timestamp."""
    return messages.valid_reports(report_feed(spark, root), extra=_TOPIC_COLS)


def feed_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts the report feed raises: valid reports meeting the rule, with their sentence.

    The batch form of the alerting stream, over everything the feed holds.
    """
    return alert_ops.build_alerts(messages.valid_reports(report_feed(spark, root)))


def report_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """The report topic's records (topic, partition, offset, timestamp, key, value) as a batch."""
    return read_topic(spark, table_glob(root, REPORT_FEED))


def feed_alert_messages(spark: SparkSession, root: str) -> DataFrame:
    """The alert-topic messages (unkeyed compact JSON) the report feed gives rise to."""
    return messages.encode_alerts(feed_alerts(spark, root))


def feed_notifications(spark: SparkSession, root: str, sender: str, recipient: str) -> DataFrame:
    """One outbox row per valid alert of the alert feed, as a batch."""
    return alert_ops.build_notifications(messages.valid_alerts(alert_feed(spark, root)), sender, recipient)


def report_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: report_feed rows that do not decode, with the reason; stored, then read back."""
    return _write_read(spark, messages.report_rejects(report_feed(spark, root)), "report_rejects")


def quarantine_repair(spark: SparkSession, root: str) -> DataFrame:
    """Reports saved from quarantine by mending known producer faults; they are published again.

    What cannot be mended stays in the quarantine table, as it came.
    """
    run = new_run_folder(spark, "quarantine_repair")
    messages.mended_reports(report_feed(spark, root)).write.parquet(f"{run}/tried")
    tried = spark.read.parquet(f"{run}/tried")
    saved = tried.where("reason IS NULL")
    write_topic(saved.select("key", "value"), f"{run}/reports", name=REPORT_TOPIC)
    (tried.where("reason IS NOT NULL").select("partition", "offset", F.col("sent").alias("value"), F.col("fault").alias("reason"))
     .write.parquet(f"{run}/quarantine"))
    return saved.select("partition", "offset", *REPORT_COLUMNS)


def feed_reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Undecodable report messages per partition and reason."""
    return feed.reject_reasons(messages.report_rejects(report_feed(spark, root)))


def late_reports(spark: SparkSession, root: str) -> DataFrame:
    """Valid feed reports that reached the broker more than an hour after they were made."""
    return feed.late_reports(valid_feed_reports(spark, root))


def ingest_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: drone-to-broker delays and counts of late and ahead reports."""
    return feed.ingest_delay_stats(valid_feed_reports(spark, root))


def feed_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing offsets inside each report partition."""
    return feed.offset_gaps(report_feed(spark, root))


FEED_OFFSET_GAPS_SQL = """
SELECT "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, ("offset" - 1) - (prev + 1) + 1 AS missing_count
FROM (SELECT "partition", "offset", lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT "partition", "offset" FROM report_feed))
WHERE "offset" - prev > 1
"""


def report_replays(spark: SparkSession, root: str) -> DataFrame:
    """Report messages sent more than once under different offsets."""
    return feed.report_replays(report_feed(spark, root))


REPORT_REPLAYS_SQL = """
SELECT "partition", key, min("offset") AS first_offset, max("offset") AS last_offset, count(*)::BIGINT AS copies
FROM (SELECT DISTINCT "partition", key, value, "offset" FROM report_feed WHERE key IS NOT NULL AND value IS NOT NULL)
GROUP BY "partition", key, value HAVING count(*) >= 2
"""


def feed_alert_share_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Per report partition, valid reports and how many would raise an alert."""
    return feed.alert_share_by_partition(valid_feed_reports(spark, root))


def approx_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p95 and p99 of drone-to-broker delay per partition."""
    delays = feed.with_delay(valid_feed_reports(spark, root))
    return approx.quantiles_by(delays, "partition", "delay_seconds", {"p50": 0.5, "p95": 0.95, "p99": 0.99})


def approx_heavy_keys(spark: SparkSession, root: str) -> DataFrame:
    """Message keys carrying at least 1% of the report topic, with their counts."""
    return approx.heavy_keys(report_feed(spark, root), min_share=0.01)


def approx_distinct_ids(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct report ids in the lake, the valid feed rows, and both."""
    return approx.approx_distinct_ids(report_lake(spark, root), valid_feed_reports(spark, root))


def approx_survivor_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of survivors per event type."""
    return approx.quantiles_by(report_lake(spark, root), "event_type", "survivors",
                               {"p50": 0.5, "p90": 0.9, "p99": 0.99})


# ---- alert topic -------------------------------------------------------------

def valid_feed_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Typed alerts of the valid alert_feed rows with partition, offset and broker time."""
    return messages.valid_alerts(alert_feed(spark, root), extra=("partition", "offset", "broker_time"))


def alerts_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Every valid alert message as a typed row with its topic position."""
    return valid_feed_alerts(spark, root).select("partition", "offset", *ALERT_COLUMNS)


def alert_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: alert_feed rows that do not decode, with the reason; stored, then read back."""
    return _write_read(spark, messages.alert_rejects(alert_feed(spark, root)), "alert_rejects")


def alert_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    """Published alerts that the current alert rule would not raise."""
    return alert_ops.rule_violations(valid_feed_alerts(spark, root))


def alert_message_audit(spark: SparkSession, root: str) -> DataFrame:
    """Published alerts whose message differs from the sentence of their own fields."""
    return alert_ops.message_mismatches(valid_feed_alerts(spark, root))


def alert_replays(spark: SparkSession, root: str) -> DataFrame:
    """Alerts published at two or more positions, with first and last broker time."""
    return alert_ops.alert_replays(valid_feed_alerts(spark, root))


def hourly_alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts, their survivors and highest danger per hour of alert time."""
    return alert_ops.hourly_alert_counts(valid_feed_alerts(spark, root))


# ---- consumer positions ------------------------------------------------------

def latest_commits(spark: SparkSession, root: str) -> DataFrame:
    """Current committed position of each consumer group on each partition."""
    return feed.latest_commits(consumer_commits(spark, root))


LATEST_COMMITS_SQL = """
SELECT group_id, topic, "partition", committed_offset, commit_time FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY commit_time DESC, committed_offset DESC) AS rn
  FROM consumer_commits) WHERE rn = 1
"""


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Records each consumer group still has to read on each partition."""
    feeds = (report_feed(spark, root).select(F.lit("drone-reports").alias("topic"), "partition", "offset")
             .unionByName(alert_feed(spark, root).select(F.lit("drone-alerts").alias("topic"), "partition", "offset")))
    return feed.consumer_lag(feed.latest_commits(consumer_commits(spark, root)), feeds)


CONSUMER_LAG_SQL = """
WITH latest AS (""" + LATEST_COMMITS_SQL + """),
offs AS (SELECT DISTINCT 'drone-reports' AS topic, "partition", "offset" FROM report_feed
         UNION SELECT DISTINCT 'drone-alerts', "partition", "offset" FROM alert_feed)
SELECT l.group_id, l.topic, l."partition", l.committed_offset,
       (SELECT max("offset") + 1 FROM offs o WHERE o.topic = l.topic AND o."partition" = l."partition") AS end_offset,
       (SELECT max("offset") + 1 FROM offs o WHERE o.topic = l.topic AND o."partition" = l."partition")
         - l.committed_offset AS lag,
       (SELECT count(*) FROM offs o WHERE o.topic = l.topic AND o."partition" = l."partition"
          AND o."offset" >= l.committed_offset)::BIGINT AS unread_rows
FROM latest l
"""
