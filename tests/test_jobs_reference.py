"""Jobs without a SQL statement, against brute force, batch equality or exact round trips."""

import collections
import json
import math
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from dronewatch.functions.rules import raises_alert
from dronewatch.operators import alerts, analytics, feed, messages
from dronewatch.plans import archive_jobs, lake_jobs, resume, streams
from dronewatch.schemas import KNOWN_EVENT_TYPES, REPORT_COLUMNS
from dronewatch.sources.tables import alert_feed, consumer_commits, report_feed, report_lake

from .test_decoder_reference import ALERT, REPORT, reference_decode


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_outboxes(spark, odd):
    valid = messages.valid_alerts(alert_feed(spark, odd))
    outbox = streams.stream_notifications(spark, odd, "a@example.org", "b@example.org")
    assert _same(outbox, alerts.build_notifications(valid, "a@example.org", "b@example.org"))
    distinct = resume.notifications_distinct(spark, odd, "a@example.org", "b@example.org")
    decoded = [v for r in alert_feed(spark, odd).collect()
               for reason, v in [reference_decode(r["value"], ALERT)] if reason is None]
    keys = {tuple(v[n] for n, _ in ALERT) for v in decoded}
    assert distinct.count() == len(keys)
    assert collections.Counter(r["body"] for r in distinct.collect()) == collections.Counter(k[5] for k in keys)


def test_notifications_resume(spark, odd):
    latest = {}
    for c in consumer_commits(spark, odd).collect():
        if c["group_id"] == "notifying" and c["topic"] == "drone-alerts":
            k = c["partition"]
            if k not in latest or (c["commit_time"], c["committed_offset"]) > latest[k]:
                latest[k] = (c["commit_time"], c["committed_offset"])
    want = collections.Counter(
        v["message"] for r in alert_feed(spark, odd).collect()
        for reason, v in [reference_decode(r["value"], ALERT)]
        if reason is None and (r["partition"] not in latest or r["offset"] >= latest[r["partition"]][1]))
    got = collections.Counter(r["body"] for r in resume.notifications_resume_from_commits(
        spark, odd, "a@example.org", "b@example.org").collect())
    assert got == want


def test_layout_by_day_cell_round_trip(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    laid = lake_jobs.lake_layout_by_day_cell(spark, root)
    lake = report_lake(spark, root)
    assert _same(laid.select(*REPORT_COLUMNS), lake)
    for r in laid.collect():
        assert r["day"] == r["created"].date()
        assert r["cell_lat"] == math.floor(r["latitude"] / 10) * 10
        assert r["cell_lon"] == math.floor(r["longitude"] / 10) * 10


def test_backfill_and_encode(spark, odd):
    lake = report_lake(spark, odd)
    assert _same(archive_jobs.alerts_backfill_from_lake(spark, odd), alerts.build_alerts(lake))
    encoded = archive_jobs.reports_encode(spark, odd)
    assert _same(messages.valid_reports(encoded), lake)
    first = json.loads(encoded.first()["value"])
    assert list(first) == REPORT_COLUMNS and len(first["created"]) == 26


def test_upsert_against_brute_force(spark, odd):
    """Smallest key wins: latest created, then feed over lake, then the later
    feed position, or for lake rows the most survivors, highest danger and
    smallest type, latitude and longitude."""
    best = {}

    def offer(ident, key, row):
        if ident not in best or key < best[ident][0]:
            best[ident] = (key, row)
    for r in report_lake(spark, odd).collect():
        offer(r["id"], (-r["created"].timestamp(), 1, 0, 0, -r["survivors"], -r["danger_level"],
                        r["event_type"], r["latitude"], r["longitude"]), tuple(r))
    for r in report_feed(spark, odd).collect():
        reason, v = reference_decode(r["value"], REPORT)
        if reason is None:
            offer(v["id"], (-v["created"].timestamp(), 0, -r["partition"], -r["offset"], 0, 0, "", 0.0, 0.0),
                  tuple(v[n] for n, _ in REPORT))
    got = {r["id"]: tuple(r) for r in lake_jobs.lake_upsert_from_feed(spark, odd).collect()}
    assert got.keys() == best.keys()
    for k, (_, row) in best.items():
        assert got[k][:2] == row[:2] and got[k][4:] == row[4:]
        assert abs(got[k][2] - row[2]) <= 1e-4 and abs(got[k][3] - row[3]) <= 1e-4


def test_unknown_event_types(spark, odd):
    counts = collections.Counter(r[0] for r in report_lake(spark, odd).select("event_type").collect())
    got = {r["event_type"]: (r["report_count"], r["cleaned"], r["maps_to_known"])
           for r in analytics.unknown_event_types(report_lake(spark, odd)).collect()}
    want = {}
    for t, n in counts.items():
        if t not in KNOWN_EVENT_TYPES:
            cleaned = unicodedata.normalize("NFKC", t).strip().lower()
            want[t] = (n, cleaned, cleaned in KNOWN_EVENT_TYPES)
    assert got == want and any(m for _, _, m in want.values())


def test_results_json_values(spark, odd):
    lake = report_lake(spark, odd)
    docs = archive_jobs.results_json(spark, odd).collect()
    by = collections.defaultdict(list)
    for r in docs:
        by[r["section"]].append(json.loads(r["json"]))
    counts = {d["event_type"]: d["report_count"] for d in by["event_type_counts"]}
    assert counts == {r[0]: r[1] for r in analytics.event_type_counts(lake).collect()}
    means = {r[0]: r[1] for r in analytics.avg_danger_by_type(lake).collect()}
    assert all(abs(d["avg_danger_level"] - means[d["event_type"]]) <= 1e-9 * abs(means[d["event_type"]])
               for d in by["avg_danger_by_type"])
    assert by["total_survivors"] == [{"total_survivors": analytics.total_survivors(lake).first()[0]}]
    assert {d["summary"] for d in by["summary_stats"]} == {"count", "mean", "stddev", "min", "max"}


def test_live_aggregates_equal_batch(spark, odd):
    records = report_feed(spark, odd)
    valid = messages.valid_reports(records, extra=("partition", "offset", "timestamp"))
    got = {r["summary"]: tuple(r)[1:] for r in streams.stream_summary_stats(spark, odd).collect()}
    want = {r["summary"]: tuple(r)[1:] for r in analytics.summary_stats(valid).collect()}
    assert got.keys() == want.keys()
    assert all(np.allclose(got[k], want[k], rtol=1e-12) for k in got)
    hourly = (valid.groupBy(F.window("created", "1 hour"), "event_type")
              .agg(F.count(F.lit(1)).alias("report_count"), F.count_if(raises_alert()).alias("alert_count"),
                   F.sum(F.col("survivors").cast("long")).alias("total_survivors"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "event_type", "report_count", "alert_count", "total_survivors"))
    assert _same(streams.stream_hourly_counts(spark, odd), hourly)
    assert _same(streams.stream_reject_monitor(spark, odd), feed.rejects_by_hour(messages.decode_reports(records)))
    got = sorted(streams.stream_ingest_delay_by_hour(spark, odd).collect())
    want = sorted(feed.ingest_delay_by_hour(valid).collect())
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[0] == b[0] and a[1] == b[1] and a[4] == b[4]
        assert abs(a[2] - b[2]) < 1e-6 and abs(a[3] - b[3]) < 1e-9
