"""Streams over a topic folder that receives files over time."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from dronewatch.operators import messages
from dronewatch.schemas import REPORT
from dronewatch.sources.tables import report_feed
from dronewatch.sources.topics import stream_topic
from dronewatch.sources.workdir import new_run_folder
from dronewatch.streaming import jobs

ONE_FILE = {"maxFilesPerTrigger": "1"}


def _add_file(df, topic):
    """Append one file; the pause gives each file its own modification time, which orders the batches."""
    df.coalesce(1).write.mode("append").parquet(topic)
    time.sleep(1.1)


def test_restart_reads_only_new_files(spark, data_dir):
    run = new_run_folder(spark, "test_restart")
    topic = f"{run}/topic"
    feed = report_feed(spark, f"{data_dir}/odd")
    parts = [feed.filter(F.col("partition") % 4 == i) for i in range(4)]
    for p in parts[:3]:
        _add_file(p, topic)

    def drain():
        jobs.await_all(jobs.archive_lenient(stream_topic(spark, topic, options=ONE_FILE), f"{run}/lake",
                                            f"{run}/rejects", f"{run}/ckpt", jobs.AVAILABLE_NOW))
        return spark.read.schema(REPORT).parquet(f"{run}/lake")

    first = drain().count()
    assert first == messages.valid_reports(parts[0].unionByName(parts[1]).unionByName(parts[2])).count()
    assert drain().count() == first
    _add_file(parts[3], topic)
    lake = drain()
    assert lake.count() == messages.valid_reports(feed).count()
    assert lake.exceptAll(messages.valid_reports(feed)).count() == 0


def test_strict_archive_keeps_earlier_batches(spark, data_dir):
    run = new_run_folder(spark, "test_strict")
    topic = f"{run}/topic"
    feed = report_feed(spark, f"{data_dir}/odd")
    good = messages.decode_reports(feed).filter(F.col("reason").isNull()).select(*feed.columns)
    bad = messages.decode_reports(feed).filter(F.col("reason").isNotNull()).select(*feed.columns).limit(1)
    _add_file(good.filter(F.col("partition") < 4), topic)
    _add_file(good.filter(F.col("partition") >= 4).unionByName(bad), topic)

    def run_strict():
        jobs.await_all(jobs.archive_strict(stream_topic(spark, topic, options=ONE_FILE), f"{run}/lake",
                                           f"{run}/ckpt", jobs.AVAILABLE_NOW))

    for _ in range(2):
        with pytest.raises(Exception, match="undecodable report message"):
            run_strict()
        lake = spark.read.schema(REPORT).parquet(f"{run}/lake")
        assert lake.count() == messages.valid_reports(good.filter(F.col("partition") < 4)).count()


def _messages(spark, rows, offset0, arrival=dt.datetime(2026, 3, 3)):
    reports = spark.createDataFrame(rows, REPORT)
    return messages.encode_reports(reports).select(
        F.lit("drone-reports").alias("topic"), F.lit(0).alias("partition"),
        (F.monotonically_increasing_id() + offset0).alias("offset"),
        F.lit(arrival).alias("timestamp"), "key", "value")


def test_watermark_drops_stragglers(spark):
    run = new_run_folder(spark, "test_watermark")
    topic = f"{run}/topic"
    t = dt.datetime(2026, 3, 2, 10, 15)
    h = dt.timedelta(hours=1)
    # Made-up reports: two in the 10:00 hour, then time moves on by five hours,
    # which closes the 10:00 window in the next batch; a straggler for 10:00
    # arriving after that is dropped. (Late rows are judged against the
    # previous batch's watermark, windows are closed with the current one.)
    _add_file(_messages(spark, [("a", t, 1.0, 1.0, "flood", 1, 1), ("b", t, 1.0, 1.0, "flood", 1, 1)], 0), topic)
    _add_file(_messages(spark, [("c", t + 5 * h, 1.0, 1.0, "flood", 1, 1)], 10), topic)
    _add_file(_messages(spark, [("e", t + 5 * h, 1.0, 1.0, "flood", 1, 1)], 20), topic)
    _add_file(_messages(spark, [("d", t, 1.0, 1.0, "flood", 1, 1)], 30), topic)
    jobs.await_all(jobs.finalized_hourly_counts(stream_topic(spark, topic, options=ONE_FILE), f"{run}/out",
                                                f"{run}/ckpt", "2 hours"))
    got = {(r["window_start"], r["report_count"]) for r in spark.read.parquet(f"{run}/out").collect()}
    assert got == {(dt.datetime(2026, 3, 2, 10, 0), 2)}


def test_a_clock_set_ahead_closes_no_window(spark):
    run = new_run_folder(spark, "test_clock_ahead")
    topic = f"{run}/topic"
    t = dt.datetime(2026, 3, 2, 10, 15)
    h = dt.timedelta(hours=1)
    # Made-up reports: one drone believes it is 2099. Reports of the same hour that come later still count.
    _add_file(_messages(spark, [("a", t, 1.0, 1.0, "flood", 1, 1),
                                ("x", t.replace(year=2099), 1.0, 1.0, "flood", 1, 1)], 0, t), topic)
    for i in (1, 2):
        _add_file(_messages(spark, [(f"b{i}", t, 1.0, 1.0, "flood", 1, 1)], 10 * i, t), topic)
    for i in (3, 4):
        _add_file(_messages(spark, [(f"c{i}", t + 5 * h, 1.0, 1.0, "flood", 1, 1)], 10 * i, t + 5 * h), topic)
    jobs.await_all(jobs.finalized_hourly_counts(stream_topic(spark, topic, options=ONE_FILE), f"{run}/out",
                                                f"{run}/ckpt", "2 hours"))
    got = {(r["window_start"], r["window_end"], r["report_count"])
           for r in jobs.read_finalized_hourly_counts(spark, f"{run}/out").collect()}
    hour = dt.datetime(2026, 3, 2, 10, 0)
    assert got == {(hour, hour + h, 3), (hour.replace(year=2099), hour.replace(year=2099) + h, 1)}


def test_live_aggregate_snapshots_across_batches(spark, data_dir):
    from dronewatch.operators import analytics
    from dronewatch.streaming.state_sink import latest_snapshot_id, read_current_state
    run = new_run_folder(spark, "test_snapshots")
    topic = f"{run}/topic"
    feed = report_feed(spark, f"{data_dir}/odd")
    for i in range(3):
        _add_file(feed.filter(F.col("partition") % 3 == i), topic)
    valid = messages.valid_reports(stream_topic(spark, topic, options=ONE_FILE))
    for name, agg, keys in (("types", analytics.event_type_counts(valid), ["event_type"]),
                            ("share", analytics.alert_counts(valid), [])):
        jobs.await_all(jobs.aggregate_updates(agg, keys, f"{run}/{name}", f"{run}/ckpt_{name}"))
        assert latest_snapshot_id(spark, f"{run}/{name}") == 2
        got = read_current_state(spark, f"{run}/{name}", agg.schema)
        want = (analytics.event_type_counts if keys else analytics.alert_counts)(messages.valid_reports(feed))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_resent_report_in_a_later_batch_alerts_once(spark):
    run = new_run_folder(spark, "test_alerts_once")
    topic = f"{run}/topic"
    t = dt.datetime(2026, 3, 2, 10, 15)
    # Made-up alerting reports: "a" is resent in a later batch, "b" is new there.
    first = _messages(spark, [("a", t, 1.0, 1.0, "flood", 5, 3)], 0)
    _add_file(first, topic)
    _add_file(first.withColumn("offset", F.col("offset") + 100).unionByName(
        _messages(spark, [("b", t, 2.0, 2.0, "flood", 5, 4)], 200)), topic)
    jobs.await_all(jobs.publish_alerts_once(stream_topic(spark, topic, options=ONE_FILE), f"{run}/alerts",
                                            f"{run}/rejects", f"{run}/ckpt"))
    got = messages.valid_alerts(spark.read.parquet(f"{run}/alerts"))
    assert sorted(r["survivors"] for r in got.collect()) == [3, 4]
