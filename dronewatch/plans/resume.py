"""Restarting consumers from their committed positions."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dronewatch.operators import alerts as alert_ops
from dronewatch.operators import feed, messages
from dronewatch.schemas import ALERT_TOPIC, NOTIFICATION, REPORT_TOPIC
from dronewatch.sources.tables import alert_feed, consumer_commits, report_feed
from dronewatch.sources.topics import write_topic
from dronewatch.sources.workdir import new_run_folder


def kafka_starting_offsets(commits: DataFrame, group_id: str, topic: str) -> str:
    """startingOffsets JSON for a Kafka source, from the group's latest commit per partition.

    The result holds one number per topic partition, so collecting it is
    bounded by the partition count, not by the data.
    """
    latest = feed.latest_commits(commits.filter((F.col("group_id") == group_id) & (F.col("topic") == topic)))
    rows = latest.select("partition", "committed_offset").collect()
    return json.dumps({topic: {str(r["partition"]): int(r["committed_offset"]) for r in rows}})


def alerts_resume_from_commits(spark: SparkSession, root: str, group_id: str = "alerting") -> DataFrame:
    """Alerts for the report records the alerting group has not yet read; published, then read back."""
    unread = feed.resume_positions(report_feed(spark, root), consumer_commits(spark, root), group_id, REPORT_TOPIC)
    topic = new_run_folder(spark, "alerts_resume")
    write_topic(messages.encode_alerts(alert_ops.build_alerts(messages.valid_reports(unread))), topic)
    return messages.valid_alerts(spark.read.schema("key string, value string").parquet(topic))


def notifications_resume_from_commits(spark: SparkSession, root: str, sender: str, recipient: str,
                                      group_id: str = "notifying") -> DataFrame:
    """Outbox rows for the alert records the notifying group has not yet read."""
    unread = feed.resume_positions(alert_feed(spark, root), consumer_commits(spark, root), group_id, ALERT_TOPIC)
    outbox = new_run_folder(spark, "notifications_resume")
    alert_ops.build_notifications(messages.valid_alerts(unread), sender, recipient).write.mode("append").parquet(outbox)
    return spark.read.schema(NOTIFICATION).parquet(outbox)


def notifications_distinct(spark: SparkSession, root: str, sender: str, recipient: str) -> DataFrame:
    """Outbox with each distinct alert mailed once, however often it was published."""
    alerts = alert_ops.distinct_alerts(messages.valid_alerts(alert_feed(spark, root)))
    outbox = new_run_folder(spark, "notifications_distinct")
    alert_ops.build_notifications(alerts, sender, recipient).write.mode("append").parquet(outbox)
    return spark.read.schema(NOTIFICATION).parquet(outbox)


def notification_digests(spark: SparkSession, root: str, sender: str, recipient: str) -> DataFrame:
    """Outbox with one mail per hour that lists the hour's distinct alerts, however often each was published."""
    alerts = alert_ops.distinct_alerts(messages.valid_alerts(alert_feed(spark, root)))
    outbox = new_run_folder(spark, "notification_digests")
    digests = alert_ops.hourly_digests(alerts, sender, recipient)
    digests.write.mode("append").parquet(outbox)
    return spark.read.schema(digests.schema).parquet(outbox)
