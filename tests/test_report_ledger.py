"""One reading of the report stream: lake, quarantine, alerts and ledger agree, also after stops."""

import os

from pyspark.sql import functions as F

from dronewatch.__main__ import main
from dronewatch.operators import messages
from dronewatch.operators.alerts import build_alerts
from dronewatch.plans import streams
from dronewatch.sources.tables import report_feed
from dronewatch.sources.workdir import make_folder, new_run_folder
from dronewatch.streaming import ledger


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def check(spark, run, feed, got):
    stored = f"{run}/records"
    alerts = messages.valid_alerts(spark.read.schema("key string, value string").parquet(f"{run}/alert_topic"))
    assert same(ledger.archived_reports(spark, stored), messages.valid_reports(feed))
    assert same(ledger.quarantine(spark, stored), messages.report_rejects(feed))
    assert same(alerts, build_alerts(messages.valid_reports(feed)))
    copies = {r["outcome"]: r["n"] for r in got.groupBy("outcome").agg(F.sum("copies").alias("n")).collect()}
    assert sum(copies.values()) == feed.count()
    assert copies["rejected"] == messages.report_rejects(feed).count()
    assert copies["alerted"] == alerts.count()
    assert got.count() == feed.select("partition", "offset").distinct().count()


def test_outputs_agree_after_stops(spark, data_dir):
    run = new_run_folder(spark, "test_ledger")
    feed = report_feed(spark, f"{data_dir}/odd")
    half = F.col("offset") % 2 == 0
    feed.where(half).write.parquet(f"{run}/in/report_feed.parquet")
    check(spark, run, feed.where(half), streams.stream_report_ledger(spark, f"{run}/in", run))
    # The test takes back the note that the first batch was finished, as if the job had been stopped just before it.
    for query in ("records", "alerts"):
        for name in ("0", ".0.crc"):
            os.remove(f"{run}/checkpoint/{query}/commits/{name}".removeprefix("file:"))
    feed.where(~half).write.mode("append").parquet(f"{run}/in/report_feed.parquet")
    check(spark, run, feed, streams.stream_report_ledger(spark, f"{run}/in", run))


def test_an_empty_topic_gives_an_empty_ledger(spark, data_dir):
    run = new_run_folder(spark, "test_ledger_empty")
    report_feed(spark, f"{data_dir}/odd").limit(0).write.parquet(f"{run}/in/report_feed.parquet")
    assert streams.stream_report_ledger(spark, f"{run}/in", run).count() == 0


def test_command_line(spark, data_dir):
    run = new_run_folder(spark, "test_ledger_command")
    feed = report_feed(spark, f"{data_dir}/odd")
    feed.write.parquet(f"{run}/topic")
    main(["ledger", "--source", f"{run}/topic", "--out", f"{run}/records", "--alerts", f"{run}/alert_topic",
          "--checkpoint", f"{run}/checkpoint", "--once"])
    check(spark, run, feed, ledger.ledger(ledger.read_outcomes(spark, f"{run}/records")))


def test_a_topic_without_files(spark):
    run = new_run_folder(spark, "test_ledger_no_files")
    make_folder(spark, f"{run}/in/report_feed.parquet")
    assert streams.stream_report_ledger(spark, f"{run}/in", run).count() == 0
