"""Streaming jobs run over the feeds, drained with an availableNow trigger.

Each job starts its queries on a fresh folder under the shared checkpoint
folder, processes everything the source holds, stops, and returns what
its sink holds. Run again on the same folder, a job resumes from its
checkpoint and reads only new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dronewatch.operators import analytics, messages
from dronewatch.schemas import NOTIFICATION, REPORT
from dronewatch.sources import lake
from dronewatch.sources.tables import ALERT_FEED, ALERT_TRACE, REPORT_FEED, report_lake, stream_table
from dronewatch.sources.workdir import new_run_folder
from dronewatch.streaming import jobs, ledger, live, overdue, refresh
from dronewatch.streaming.state_sink import read_current_state


def _reports(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, REPORT_FEED)


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return messages.valid_reports(_reports(spark, root), extra=("partition", "offset", "timestamp"))


def stream_archive_lenient(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Archive the report stream into a lake folder, quarantining undecodable messages."""
    run = run or new_run_folder(spark, "stream_archive_lenient")
    jobs.await_all(jobs.archive_lenient(_reports(spark, root), f"{run}/lake", f"{run}/rejects",
                                        f"{run}/checkpoint", jobs.AVAILABLE_NOW))
    return spark.read.schema(REPORT).parquet(f"{run}/lake")


def stream_archive_by_day(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Archive the report stream into a lake partitioned by report day, quarantining bad messages."""
    run = run or new_run_folder(spark, "stream_archive_by_day")
    jobs.await_all(jobs.archive_by_day(_reports(spark, root), f"{run}/lake", f"{run}/rejects",
                                       f"{run}/checkpoint", jobs.AVAILABLE_NOW))
    return spark.read.schema(T.StructType(REPORT.fields + [T.StructField("day", T.DateType())])).parquet(f"{run}/lake")


def stream_archive_once(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Archive the report stream with each topic position stored once (capture overlaps dropped)."""
    run = run or new_run_folder(spark, "stream_archive_once")
    jobs.await_all(jobs.archive_positions_once(_reports(spark, root), f"{run}/lake", f"{run}/rejects",
                                               f"{run}/checkpoint", trigger=jobs.AVAILABLE_NOW))
    return spark.read.schema(REPORT).parquet(f"{run}/lake")


def stream_archive(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Archive the report stream, failing on the first undecodable message.

    On a feed holding an undecodable message this raises, naming the reason.
    """
    run = run or new_run_folder(spark, "stream_archive")
    jobs.await_all(jobs.archive_strict(_reports(spark, root), f"{run}/lake", f"{run}/checkpoint",
                                       jobs.AVAILABLE_NOW))
    return spark.read.schema(REPORT).parquet(f"{run}/lake")


def stream_report_ledger(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Archive, quarantine and alert from one reading of the report stream; returns what became of each record.

    Under the run's folder, `records` holds the lake and the quarantine, `alert_topic` the alerts and `ledger` the
    result, which is written anew by each run.
    """
    run = run or new_run_folder(spark, "stream_report_ledger")
    jobs.await_all(ledger.store_outcomes(_reports(spark, root), f"{run}/records", f"{run}/checkpoint/records",
                                         jobs.AVAILABLE_NOW))
    jobs.await_all(ledger.publish_stored_alerts(spark, f"{run}/records", f"{run}/alert_topic", f"{run}/checkpoint/alerts"))
    ledger.ledger(ledger.read_outcomes(spark, f"{run}/records")).write.mode("overwrite").parquet(f"{run}/ledger")
    return spark.read.schema("partition int, offset bigint, outcome string, copies bigint").parquet(f"{run}/ledger")


def _alert_topic_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read back an alert topic folder (key, value) as typed alerts."""
    msgs = spark.read.schema("key string, value string").parquet(path)
    return messages.valid_alerts(msgs)


def stream_alerts(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Turn the report stream into alert messages on an alert topic; returns the alerts published."""
    run = run or new_run_folder(spark, "stream_alerts")
    jobs.await_all(jobs.publish_alerts(_reports(spark, root), f"{run}/alert_topic", f"{run}/rejects",
                                       f"{run}/checkpoint"))
    return _alert_topic_rows(spark, f"{run}/alert_topic")


def stream_alerts_once(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Alerts for the report stream with resent messages (same key and value) alerting once."""
    run = run or new_run_folder(spark, "stream_alerts_once")
    jobs.await_all(jobs.publish_alerts_once(_reports(spark, root), f"{run}/alert_topic", f"{run}/rejects",
                                            f"{run}/checkpoint"))
    return _alert_topic_rows(spark, f"{run}/alert_topic")


def stream_notifications(spark: SparkSession, root: str, sender: str, recipient: str,
                         run: str | None = None) -> DataFrame:
    """Turn the alert stream into a notification outbox; returns the outbox."""
    run = run or new_run_folder(spark, "stream_notifications")
    jobs.await_all(jobs.notify(stream_table(spark, root, ALERT_FEED), f"{run}/outbox", f"{run}/rejects",
                               f"{run}/checkpoint", sender, recipient))
    return spark.read.schema(NOTIFICATION).parquet(f"{run}/outbox")


def stream_notifications_once(spark: SparkSession, root: str, sender: str, recipient: str,
                              run: str | None = None) -> DataFrame:
    """Outbox from the alert stream with an alert republished within 30 minutes of its first arrival mailed once."""
    run = run or new_run_folder(spark, "stream_notifications_once")
    jobs.await_all(jobs.notify_once(stream_table(spark, root, ALERT_FEED), f"{run}/outbox", f"{run}/rejects",
                                    f"{run}/checkpoint", sender, recipient))
    return spark.read.schema(NOTIFICATION).parquet(f"{run}/outbox")


def reports_to_outbox(spark: SparkSession, root: str, sender: str, recipient: str,
                      run: str | None = None) -> DataFrame:
    """The whole chain: report messages -> alert topic -> notification outbox."""
    run = run or new_run_folder(spark, "reports_to_outbox")
    jobs.await_all(jobs.publish_alerts(_reports(spark, root), f"{run}/alert_topic", f"{run}/report_rejects",
                                       f"{run}/checkpoint/alerts"))
    alert_records = (spark.readStream.schema("key string, value string").parquet(f"{run}/alert_topic")
                     .select(F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
                             "key", "value"))
    jobs.await_all(jobs.notify(alert_records, f"{run}/outbox", f"{run}/alert_rejects",
                               f"{run}/checkpoint/notify", sender, recipient))
    return spark.read.schema(NOTIFICATION).parquet(f"{run}/outbox")


def _run_aggregate(spark: SparkSession, metric, root: str, label: str, run: str | None) -> DataFrame:
    run = run or new_run_folder(spark, label)
    aggregated, keys = metric(_reports(spark, root))
    query = jobs.aggregate_updates(aggregated, keys, f"{run}/state", f"{run}/checkpoint")
    jobs.await_all(query)
    return read_current_state(spark, f"{run}/state", aggregated.schema)


def stream_event_type_counts(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Live count of valid reports per event type (final state after the feed is drained)."""
    return _run_aggregate(spark, live.event_type_counts, root, "stream_event_type_counts", run)


def stream_alert_share(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Live share of incoming reports that raise an alert."""
    state = _run_aggregate(spark, live.alert_counts, root, "stream_alert_share", run)
    if state.isEmpty():
        state = spark.createDataFrame([(0, 0)], "alert_count bigint, non_alert_count bigint")
    return analytics.with_alert_share(state)


def stream_summary_stats(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Live count, mean, sample deviation, min and max of danger level and survivors."""
    state = _run_aggregate(spark, live.summary, root, "stream_summary_stats", run)
    if state.isEmpty():
        state = analytics.summary_aggregates(spark.createDataFrame([], REPORT))
    return analytics.summary_rows(state)


def stream_overdue_alerts(spark: SparkSession, root: str, deadline_minutes: int = 10, run: str | None = None) -> DataFrame:
    """Reports whose alert was not sent within the deadline, found while both topics are read."""
    run = run or new_run_folder(spark, "stream_overdue_alerts")
    jobs.await_all(overdue.warn_overdue(_reports(spark, root), stream_table(spark, root, ALERT_TRACE), f"{run}/overdue",
                                        f"{run}/checkpoint", deadline_minutes))
    return overdue.read_warnings(spark, f"{run}/overdue")


def statistics_refresh(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """The archive's statistics with the feed's reports added; a later run on the same folder adds only new ones."""
    run = run or new_run_folder(spark, "statistics_refresh")
    refresh.start_from(report_lake(spark, root), f"{run}/statistics")
    jobs.await_all(refresh.add_new_reports(_reports(spark, root), f"{run}/statistics", f"{run}/checkpoint"))
    return refresh.current_statistics(spark, f"{run}/statistics")


def stream_hourly_counts(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Reports, alerts and survivors per event type in one-hour windows of report time; none dropped."""
    return _run_aggregate(spark, live.hourly_counts, root, "stream_hourly_counts", run)


def stream_hourly_counts_watermark(spark: SparkSession, root: str, lateness: str = "2 hours",
                                   run: str | None = None) -> DataFrame:
    """Hourly report counts per event type, finalized once report time passes the lateness limit."""
    run = run or new_run_folder(spark, "stream_hourly_counts_watermark")
    jobs.await_all(jobs.finalized_hourly_counts(_reports(spark, root), f"{run}/out", f"{run}/checkpoint", lateness))
    return jobs.read_finalized_hourly_counts(spark, f"{run}/out")


def stream_dedup_by_id(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Each report id once: the first valid message with a new id passes, later ones are dropped."""
    run = run or new_run_folder(spark, "stream_dedup_by_id")
    jobs.await_all(jobs.first_seen_reports(_reports(spark, root), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.schema(REPORT).parquet(f"{run}/out")


def stream_reject_monitor(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Undecodable report messages per broker hour (UTC) and reason."""
    return _run_aggregate(spark, live.reject_monitor, root, "stream_reject_monitor", run)


def stream_ingest_delay_by_hour(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Per broker hour: reports, mean and largest delay, and late reports."""
    return _run_aggregate(spark, live.ingest_delay_by_hour, root, "stream_ingest_delay_by_hour", run)


def stream_cell_alerts(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Live alert counts and survivors per one-degree cell."""
    return _run_aggregate(spark, live.cell_alerts, root, "stream_cell_alerts", run)


def stream_ids_known_in_lake(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Incoming reports whose id already exists in the archive, with how many lake rows carry it.

    The lake is reduced once, before the first start, to one row per id (a
    partial aggregate) and stored bucketed. Each micro-batch then joins
    against that table: only the batch's own rows are shuffled to the
    buckets, and the lake is never rescanned per batch. A restart on the same
    folder, also in a new session, uses the stored ids.

    Ids with a large share of the lake are stored once per spread number, and
    reports with such an id take one of these numbers by their topic position,
    so no task gets all reports of a hot id.
    """
    run = run or new_run_folder(spark, "stream_ids_known_in_lake")
    ids, hot = lake.known_ids(spark, report_lake(spark, root), f"{run}/lake_ids")
    spread = F.when(F.col("hot"), F.pmod(F.xxhash64("partition", "offset"), F.lit(lake.HOT_ID_SPREAD)).cast("int"))
    hits = (_valid(spark, root).join(F.broadcast(hot), "id", "left")
            .withColumn("spread", F.coalesce(spread, F.lit(0)))
            .join(ids, ["id", "spread"]).select("partition", "offset", "id", "lake_rows"))
    jobs.await_all(jobs.file_query(hits, f"{run}/out", f"{run}/checkpoint", jobs.AVAILABLE_NOW))
    return spark.read.schema("partition int, offset bigint, id string, lake_rows bigint").parquet(f"{run}/out")
