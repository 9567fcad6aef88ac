"""Command line: start the system's long-running jobs (usable with spark-submit).

    python -m dronewatch archive   --source SRC --lake PATH --rejects PATH --checkpoint PATH [--lenient | --drop-copies]
    python -m dronewatch alert     --source SRC --alerts DST --rejects PATH --checkpoint PATH [--drop-resends]
    python -m dronewatch ledger    --source SRC --out PATH --alerts PATH --checkpoint PATH
    python -m dronewatch notify    --source SRC --outbox PATH --rejects PATH --checkpoint PATH --sender A --recipient B
                                   [--drop-resends]
    python -m dronewatch stats     --lake PATH --out PATH
    python -m dronewatch live      --metric NAME --source SRC --out PATH --checkpoint PATH

SRC and DST are a topic: a Kafka topic name when --kafka-servers is given,
otherwise a folder of Parquet topic records. Streams run until stopped, or
process what is available and stop with --once. The report archive runs
every 5 seconds by default (--every). --drop-copies archives each topic
position once; --drop-resends alerts or mails a message sent again within
minutes only once. ledger archives, quarantines and alerts from one reading of
the topic, so no message falls between the outputs. live keeps a statistic of the report stream current in
--out as snapshots (metrics: event_type_counts, alert_counts, summary,
hourly_counts, cell_alerts, reject_monitor, ingest_delay_by_hour).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from dronewatch.operators import messages
from dronewatch.plans.archive_jobs import statistics_documents
from dronewatch.sources import lake
from dronewatch.sources.topics import stream_topic
from dronewatch.streaming import jobs, ledger, live


def _source(spark: SparkSession, args, starting: str):
    if args.kafka_servers:
        return stream_topic(spark, args.source, "kafka", {"kafka.bootstrap.servers": args.kafka_servers,
                                                          "startingOffsets": args.starting_offsets or starting})
    return stream_topic(spark, args.source)


def _trigger(args, default: dict) -> dict:
    if args.once:
        return jobs.AVAILABLE_NOW
    return {"processingTime": args.every} if args.every else default


def _alert_sink(spark: SparkSession, args, records):
    """Alerts go to a Kafka topic or a Parquet topic folder."""
    from dronewatch.operators import alerts
    if args.drop_resends:
        records = (records.withColumn("_arrival", F.current_timestamp()).withWatermark("_arrival", "10 minutes")
                   .dropDuplicatesWithinWatermark(["key", "value"]))
    out = messages.encode_alerts(alerts.build_alerts(messages.valid_reports(records)))
    bad = messages.report_rejects(records)
    trigger = _trigger(args, {"processingTime": "0 seconds"})
    if args.kafka_servers:
        q = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", args.kafka_servers)
             .option("topic", args.alerts).option("checkpointLocation", f"{args.checkpoint}/alerts")
             .trigger(**trigger).start())
    else:
        q = jobs.file_query(out, args.alerts, f"{args.checkpoint}/alerts", trigger)
    return [q, jobs.file_query(bad, args.rejects, f"{args.checkpoint}/rejects", trigger)]


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="dronewatch", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("command", choices=["archive", "alert", "ledger", "notify", "stats", "live"])
    p.add_argument("--metric", choices=sorted(live.METRICS))
    p.add_argument("--source")
    p.add_argument("--kafka-servers")
    p.add_argument("--starting-offsets")
    p.add_argument("--lake")
    p.add_argument("--rejects")
    p.add_argument("--alerts")
    p.add_argument("--outbox")
    p.add_argument("--out")
    p.add_argument("--checkpoint")
    p.add_argument("--sender")
    p.add_argument("--recipient")
    p.add_argument("--lenient", action="store_true")
    p.add_argument("--drop-copies", action="store_true")
    p.add_argument("--drop-resends", action="store_true")
    p.add_argument("--once", action="store_true")
    p.add_argument("--every")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"dronewatch-{args.command}").getOrCreate()

    if args.command == "stats":
        docs = statistics_documents(lake.scan(spark, args.lake))
        docs.repartition("section").write.mode("overwrite").partitionBy("section").text(args.out)
        return 0
    if args.command == "live":
        aggregated, keys = live.METRICS[args.metric](_source(spark, args, "earliest"))
        queries = [jobs.aggregate_updates(aggregated, keys, args.out, args.checkpoint,
                                          _trigger(args, {"processingTime": "0 seconds"}))]
    elif args.command == "archive":
        records = _source(spark, args, "latest")
        trigger = _trigger(args, jobs.ARCHIVE_EVERY_5S)
        if args.drop_copies:
            queries = jobs.archive_positions_once(records, args.lake, args.rejects, args.checkpoint, trigger=trigger)
        elif args.lenient:
            queries = jobs.archive_lenient(records, args.lake, args.rejects, args.checkpoint, trigger)
        else:
            queries = [jobs.archive_strict(records, args.lake, args.checkpoint, trigger)]
    elif args.command == "ledger":
        trigger = _trigger(args, jobs.ARCHIVE_EVERY_5S)
        queries = [ledger.store_outcomes(_source(spark, args, "earliest"), args.out, f"{args.checkpoint}/records", trigger)]
        if args.once:  # the alerts of all that is stored by then
            jobs.await_all(queries)
        queries.append(ledger.publish_stored_alerts(spark, args.out, args.alerts, f"{args.checkpoint}/alerts", trigger))
    elif args.command == "alert":
        queries = _alert_sink(spark, args, _source(spark, args, "earliest"))
    else:
        send = jobs.notify_once if args.drop_resends else jobs.notify
        queries = send(_source(spark, args, "earliest"), args.outbox, args.rejects, args.checkpoint,
                       args.sender, args.recipient, trigger=_trigger(args, {"processingTime": "0 seconds"}))
    jobs.await_all(queries)
    return 0


if __name__ == "__main__":
    sys.exit(main())
