"""Streaming jobs over message streams (report topic, alert topic).

Each function takes a streaming DataFrame of topic records, output and
checkpoint locations and a trigger, starts the query and returns it.
File sinks with a checkpoint give exactly-once output: after a stop and
a restart on the same checkpoint, no row is lost or written twice, and
micro-batches without data write nothing.

Where a job has two outputs (decoded rows and rejects) it runs two
queries, each with its own checkpoint, so both stay exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dronewatch.operators import alerts as alert_ops
from dronewatch.operators import messages
from dronewatch.functions.text import ntz_hour_start, ntz_to_instant
from dronewatch.schemas import ALERT_COLUMNS, REPORT_COLUMNS
from dronewatch.streaming.state_sink import snapshot_writer

AVAILABLE_NOW = {"availableNow": True}
ARCHIVE_EVERY_5S = {"processingTime": "5 seconds"}


def file_query(df: DataFrame, path: str, checkpoint: str, trigger: dict, name: str | None = None,
                fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to a file sink (exactly-once through the checkpoint)."""
    w = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        w = w.queryName(name)
    return w.start(path)


def archive_strict(records: DataFrame, lake_path: str, checkpoint: str,
                   trigger: dict = ARCHIVE_EVERY_5S) -> StreamingQuery:
    """Decode reports and append them to the lake; an undecodable message fails the query.

    The failing micro-batch is not committed, so none of its rows appear in
    the lake, while earlier batches stay. A restart meets the same message
    again and fails again.
    """
    return file_query(messages.strict_reports(records), lake_path, checkpoint, trigger)


def archive_lenient(records: DataFrame, lake_path: str, rejects_path: str, checkpoint: str,
                    trigger: dict = ARCHIVE_EVERY_5S) -> list[StreamingQuery]:
    """Append valid reports to the lake and quarantine undecodable messages with a reason."""
    good = messages.valid_reports(records)
    bad = messages.report_rejects(records)
    return [file_query(good, lake_path, f"{checkpoint}/lake", trigger),
            file_query(bad, rejects_path, f"{checkpoint}/rejects", trigger)]


def archive_by_day(records: DataFrame, lake_path: str, rejects_path: str, checkpoint: str,
                   trigger: dict = ARCHIVE_EVERY_5S) -> list[StreamingQuery]:
    """Like archive_lenient, with the lake partitioned by report day (date of created).

    Readers asking for a time range then open only the folders of those
    days; the file sink commits each micro-batch's files in every day folder
    it touched at once.
    """
    good = messages.valid_reports(records).withColumn("day", F.to_date("created"))
    bad = messages.report_rejects(records)
    lake_q = (good.writeStream.format("parquet").partitionBy("day")
              .option("checkpointLocation", f"{checkpoint}/lake").trigger(**trigger).start(lake_path))
    return [lake_q, file_query(bad, rejects_path, f"{checkpoint}/rejects", trigger)]


def archive_positions_once(records: DataFrame, lake_path: str, rejects_path: str, checkpoint: str,
                           lateness: str = "1 hour", trigger: dict = ARCHIVE_EVERY_5S) -> list[StreamingQuery]:
    """Like archive_lenient, with each topic position (topic, partition, offset) archived once.

    A capture that overlaps delivers some records twice as identical rows;
    the copy arriving within `lateness` of processing time after the first
    is dropped. A report sent again by its producer has a new position and
    is kept, and so is every record without a position. The watermark runs
    on the micro-batch time, so no first arrival is ever dropped as late.
    """
    once = (records.withColumn("_arrival", F.current_timestamp())
            .withColumn("_unplaced", F.when(F.col("offset").isNull(), F.expr("uuid()")))
            .withWatermark("_arrival", lateness)
            .dropDuplicatesWithinWatermark(["topic", "partition", "offset", "_unplaced"]))
    good = messages.valid_reports(once)
    bad = messages.report_rejects(once)
    return [file_query(good, lake_path, f"{checkpoint}/lake", trigger),
            file_query(bad, rejects_path, f"{checkpoint}/rejects", trigger)]


def publish_alerts(records: DataFrame, alert_topic_path: str, rejects_path: str, checkpoint: str,
                   trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Turn report messages into alert messages (unkeyed compact JSON) on the alert topic."""
    out = messages.encode_alerts(alert_ops.build_alerts(messages.valid_reports(records)))
    bad = messages.report_rejects(records)
    return [file_query(out, alert_topic_path, f"{checkpoint}/alerts", trigger),
            file_query(bad, rejects_path, f"{checkpoint}/rejects", trigger)]


def publish_alerts_once(records: DataFrame, alert_topic_path: str, rejects_path: str, checkpoint: str,
                        lateness: str = "10 minutes", trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Like publish_alerts, but a report message sent again (same key and value) raises no second alert.

    Producers resend a report seconds after the first send under a new
    offset. Messages are deduplicated on (key, value) for `lateness` of
    processing time after their first arrival, then forgotten, so the state
    stays bounded. The watermark runs on the micro-batch time, not on broker
    time, so no message is ever dropped as late: a slow topic partition
    cannot lose a first alert.
    """
    once = (records.withColumn("_arrival", F.current_timestamp())
            .withWatermark("_arrival", lateness)
            .dropDuplicatesWithinWatermark(["key", "value"]))
    out = messages.encode_alerts(alert_ops.build_alerts(messages.valid_reports(once)))
    bad = messages.report_rejects(records)
    return [file_query(out, alert_topic_path, f"{checkpoint}/alerts", trigger),
            file_query(bad, rejects_path, f"{checkpoint}/rejects", trigger)]


def notify(alert_records: DataFrame, outbox_path: str, rejects_path: str, checkpoint: str,
           sender: str, recipient: str, trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Append one outbox notification per decodable alert; quarantine the rest."""
    outbox = alert_ops.build_notifications(messages.valid_alerts(alert_records), sender, recipient)
    bad = messages.alert_rejects(alert_records)
    return [file_query(outbox, outbox_path, f"{checkpoint}/outbox", trigger),
            file_query(bad, rejects_path, f"{checkpoint}/rejects", trigger)]


def notify_once(alert_records: DataFrame, outbox_path: str, rejects_path: str, checkpoint: str,
                sender: str, recipient: str, lateness: str = "30 minutes",
                trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Like notify, but an alert published again (all six fields equal) is mailed once.

    Alerts are deduplicated for `lateness` of processing time after their
    first arrival, then forgotten, so the state stays bounded. The watermark
    runs on the micro-batch time, not on broker time, so no alert is ever
    dropped as late and every first publication is mailed.
    """
    alerts = (messages.valid_alerts(alert_records).withColumn("_arrival", F.current_timestamp())
              .withWatermark("_arrival", lateness)
              .dropDuplicatesWithinWatermark(ALERT_COLUMNS)
              .drop("_arrival"))
    outbox = alert_ops.build_notifications(alerts, sender, recipient)
    bad = messages.alert_rejects(alert_records)
    return [file_query(outbox, outbox_path, f"{checkpoint}/outbox", trigger),
            file_query(bad, rejects_path, f"{checkpoint}/rejects", trigger)]


def first_seen_reports(records: DataFrame, out_path: str, checkpoint: str,
                       trigger: dict = AVAILABLE_NOW, salts: int | None = None) -> StreamingQuery:
    """Pass each report id once; later messages with a seen id are dropped for the whole run.

    Deduplication runs in two stages so that one id keying a large share of
    the stream is not handled by one task: first per (id, salt), the salt a
    hash of the topic position (spreading a hot id over `salts` tasks, by
    default as many as there are shuffle partitions), then per id, which then sees at most `salts` rows of any id over the whole
    run. Without a lateness limit the state holds every id seen, so it grows
    with the number of distinct ids; on a cluster, run it with the RocksDB
    state store provider so that state lives on local disk, not the JVM heap.
    """
    salts = salts or int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = (messages.valid_reports(records, extra=("partition", "offset"))
              .withColumn("_salt", F.pmod(F.xxhash64("partition", "offset"), F.lit(salts)))
              .dropDuplicates(["id", "_salt"])
              .dropDuplicates(["id"])
              .select(*REPORT_COLUMNS))
    return file_query(firsts, out_path, checkpoint, trigger)


def aggregate_updates(aggregated: DataFrame, keys: list[str], out_path: str, checkpoint: str,
                      trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Run a streaming aggregate in update mode, keeping its current result as snapshots."""
    return (aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(snapshot_writer(out_path, keys)).trigger(**trigger).start())


def finalized_hourly_counts(records: DataFrame, out_path: str, checkpoint: str, lateness: str = "2 hours",
                            trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Hourly report counts per event type, appended once report time passes the lateness limit.

    The watermark trails the largest report time seen by `lateness`; a
    window is written once the watermark passes its end, and reports
    arriving for an already-finalized window are dropped. As everywhere in
    Structured Streaming, a micro-batch judges late rows by the watermark
    of the batch before it and closes windows with its own.

    A report dated ahead of its arrival at the broker moves the watermark only
    to that arrival, so a drone with a wrong clock closes no window early. Such
    reports are written with the hour they arrived in, apart from the others
    of their window: read the result with `read_finalized_hourly_counts`,
    which adds the parts up.
    """
    # Event-time watermarks need a zoned timestamp: report time is taken as UTC wall-clock.
    arrival = F.coalesce("timestamp", F.current_timestamp())
    valid = (messages.valid_reports(records, extra=("timestamp",))
             .withColumn("clock", F.least(ntz_to_instant("created"), arrival))
             .withColumn("hour_start", ntz_hour_start("created"))
             .withWatermark("clock", lateness))
    counts = (valid.groupBy(F.window("clock", "1 hour"), "hour_start", "event_type")
              .agg(F.count(F.lit(1)).alias("report_count"))
              .select(F.col("hour_start").alias("window_start"),
                      (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                      "event_type", "report_count"))
    return (counts.writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", checkpoint).trigger(**trigger).start(out_path))


def read_finalized_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """The counts written by `finalized_hourly_counts`, one row per window and event type."""
    parts = spark.read.schema("window_start timestamp_ntz, window_end timestamp_ntz, event_type string, "
                              "report_count bigint").parquet(path)
    return parts.groupBy("window_start", "window_end", "event_type").agg(F.sum("report_count").alias("report_count"))


def await_all(queries) -> None:
    """Wait for every query to finish; re-raise the first failure."""
    qs = queries if isinstance(queries, list) else [queries]
    for q in qs:
        q.awaitTermination()

