"""Jobs that turn the archive into messages, documents, incidents and bases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dronewatch.functions.codec import encode_json
from dronewatch.operators import alerts as alert_ops
from dronewatch.operators import analytics, hotspots, incidents, messages
from dronewatch.schemas import REPORT_COLUMNS, REPORT_TOPIC
from dronewatch.sources.tables import report_lake
from dronewatch.sources.topics import read_topic, write_topic
from dronewatch.sources.workdir import new_run_folder


def alerts_backfill_from_lake(spark: SparkSession, root: str) -> DataFrame:
    """Raise alerts over the whole archive and publish them to an alert topic; returns them decoded.

    For reports archived while alerting was down. The alert rule is pushed
    into the Parquet scan, so only alerting row groups are decoded.
    """
    topic = new_run_folder(spark, "alerts_backfill")
    write_topic(messages.encode_alerts(alert_ops.build_alerts(report_lake(spark, root))), topic)
    return messages.valid_alerts(spark.read.schema("key string, value string").parquet(topic))


def reports_encode(spark: SparkSession, root: str) -> DataFrame:
    """Publish the archive as report-topic messages keyed by report id; returns the messages."""
    topic = new_run_folder(spark, "reports_encode")
    write_topic(messages.encode_reports(report_lake(spark, root)), topic)
    return spark.read.schema("key string, value string").parquet(topic)


def archive_replay_to_topic(spark: SparkSession, root: str, partitions: int = 8) -> DataFrame:
    """Publish the archive as report-topic records with positions, oldest report first; returns the records.

    Consumers can read them from any committed position, and decoding them gives the archive's rows back.
    """
    topic = new_run_folder(spark, "archive_replay")
    records = report_lake(spark, root).select(F.col("id").alias("key"), encode_json(REPORT_COLUMNS).alias("value"), "created")
    write_topic(records, topic, name=REPORT_TOPIC, partitions=partitions, order_by="created")
    return read_topic(spark, topic)


def statistics_documents(reports: DataFrame) -> DataFrame:
    """(section, json): one JSON object per row of the four statistics of the page."""
    def section(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("section"),
                         F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("json"))
    return (section("summary_stats", analytics.summary_stats(reports))
            .unionByName(section("event_type_counts", analytics.event_type_counts(reports)))
            .unionByName(section("avg_danger_by_type", analytics.avg_danger_by_type(reports)))
            .unionByName(section("total_survivors", analytics.total_survivors(reports))))


def results_json(spark: SparkSession, root: str) -> DataFrame:
    """Export the four statistics as JSON Lines documents, one folder per section; returns them."""
    out = new_run_folder(spark, "results_json")
    docs = statistics_documents(report_lake(spark, root))
    docs.repartition("section").write.partitionBy("section").text(out)
    return spark.read.schema("json string, section string").text(out).select("section", "json")


def incident_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Incidents: chains of same-type alerting reports within one cell and six hours of each other."""
    return incidents.incident_clusters(report_lake(spark, root))


def alert_hotspots_kmeans(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """k rescue bases at the k-means centres of alert positions on the globe."""
    return hotspots.alert_hotspots(report_lake(spark, root), k=k)
