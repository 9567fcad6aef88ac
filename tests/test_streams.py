"""Streams equal their batch transforms and survive restarts."""

import pytest

from dronewatch.operators import alerts, analytics, messages
from dronewatch.plans import streams
from dronewatch.sources.tables import report_feed
from dronewatch.sources.workdir import new_run_folder


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_archive_and_restart(spark, data_dir):
    root = f"{data_dir}/odd"
    run = new_run_folder(spark, "test_archive")
    first = streams.stream_archive_lenient(spark, root, run=run)
    batch = messages.valid_reports(report_feed(spark, root))
    assert _same(first, batch)
    again = streams.stream_archive_lenient(spark, root, run=run)
    assert again.count() == batch.count()
    rejects = spark.read.parquet(f"{run}/rejects")
    assert rejects.count() + batch.count() == report_feed(spark, root).count()


def test_strict_archive_fails_with_reason(spark, data_dir):
    with pytest.raises(Exception, match="undecodable report message"):
        streams.stream_archive(spark, f"{data_dir}/odd")


def test_alert_chain(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    batch = alerts.build_alerts(messages.valid_reports(report_feed(spark, root)))
    assert _same(streams.stream_alerts(spark, root), batch)
    outbox = streams.reports_to_outbox(spark, root, "a@example.org", "b@example.org")
    assert _same(outbox.select("body"), batch.select("message"))


def test_live_aggregates_equal_batch(spark, data_dir):
    root = f"{data_dir}/odd"
    valid = messages.valid_reports(report_feed(spark, root))
    assert _same(streams.stream_event_type_counts(spark, root), analytics.event_type_counts(valid))
    assert _same(streams.stream_alert_share(spark, root), analytics.alert_share(valid))
    run = new_run_folder(spark, "test_cells")
    first = streams.stream_cell_alerts(spark, root, run=run)
    assert _same(first, analytics.cell_alert_counts(valid))
    assert _same(streams.stream_cell_alerts(spark, root, run=run), first)


def test_dedup_by_id_keeps_each_id_once(spark, data_dir):
    root = f"{data_dir}/odd"
    run = new_run_folder(spark, "test_dedup")
    got = streams.stream_dedup_by_id(spark, root, run=run)
    valid = messages.valid_reports(report_feed(spark, root))
    ids = valid.select("id").distinct()
    assert got.count() == ids.count() == got.select("id").distinct().count()
    assert got.exceptAll(valid).count() == 0
    assert streams.stream_dedup_by_id(spark, root, run=run).count() == got.count()


def test_ids_known_in_lake_equals_batch_join(spark, data_dir):
    from pyspark.sql import functions as F
    from dronewatch.sources.tables import report_lake
    root = f"{data_dir}/odd"
    run = new_run_folder(spark, "test_known_ids")
    streams.stream_ids_known_in_lake(spark, root, run=run)
    # A new session may know nothing of the tables the first run registered.
    for t in spark.catalog.listTables():
        if t.name.startswith("dronewatch_counts_"):
            spark.sql(f"DROP TABLE {t.name}")
    got = streams.stream_ids_known_in_lake(spark, root, run=run)
    assert spark.read.parquet(*[f"{run}/lake_ids/hot_*"]).count() > 0
    counts = report_lake(spark, root).groupBy("id").agg(F.count(F.lit(1)).alias("lake_rows"))
    want = (messages.valid_reports(report_feed(spark, root), extra=("partition", "offset"))
            .join(counts, "id").select("partition", "offset", "id", "lake_rows"))
    assert _same(got, want) and got.count() > 0


def test_archive_by_day(spark, data_dir):
    from pyspark.sql import functions as F
    root = f"{data_dir}/odd"
    got = streams.stream_archive_by_day(spark, root)
    batch = messages.valid_reports(report_feed(spark, root))
    assert _same(got, batch.withColumn("day", F.to_date("created")))


def test_alerts_once_drops_resent_messages(spark, data_dir):
    root = f"{data_dir}/odd"
    records = report_feed(spark, root)
    # The whole table arrives in one micro-batch, so every resent copy is dropped.
    once = records.dropDuplicates(["key", "value"])
    want = alerts.build_alerts(messages.valid_reports(once))
    got = streams.stream_alerts_once(spark, root)
    assert _same(got, want)
    assert got.count() < alerts.build_alerts(messages.valid_reports(records)).count()


def test_notifications_once_equals_distinct_outbox(spark, data_dir):
    from dronewatch.plans import resume
    root = f"{data_dir}/odd"
    got = streams.stream_notifications_once(spark, root, "a@example.org", "b@example.org")
    assert _same(got, resume.notifications_distinct(spark, root, "a@example.org", "b@example.org"))


def test_archive_once_drops_capture_copies(spark, data_dir):
    root = f"{data_dir}/odd"
    records = report_feed(spark, root)
    got = streams.stream_archive_once(spark, root)
    want = messages.valid_reports(records.dropDuplicates(["topic", "partition", "offset"]))
    assert _same(got, want)
    assert got.count() < messages.valid_reports(records).count()
