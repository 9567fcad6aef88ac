"""Warnings about overdue alerts, against all reports and alerts at once in plain Python."""

import os
from datetime import timedelta

import pytest

from dronewatch.operators import messages
from dronewatch.plans import streams
from dronewatch.sources.tables import alert_trace, report_feed
from dronewatch.sources.workdir import new_run_folder

DEADLINE = timedelta(minutes=10)


def plain(feed, trace):
    decoded = messages.decode_reports(feed).collect()
    latest = max((r["timestamp"] for r in decoded), default=None)
    sent = {}
    for a in trace.collect():
        sent.setdefault((a["report_partition"], a["report_offset"]), []).append(a["timestamp"])
    return sorted({(r["partition"], r["offset"], r["timestamp"] + DEADLINE) for r in decoded
                   if r["reason"] is None and (r["danger_level"] > 3 and r["survivors"] > 0 or r["survivors"] > 10)
                   and r["timestamp"] + DEADLINE <= latest
                   and not any(t <= r["timestamp"] + DEADLINE for t in sent.get((r["partition"], r["offset"]), []))})


@pytest.mark.parametrize("order", ["together", "reports first", "alerts first"])
def test_portions_in_any_order(spark, data_dir, order):
    root = f"{data_dir}/odd"
    run = new_run_folder(spark, "test_overdue")
    feed, trace = report_feed(spark, root), alert_trace(spark, root)
    middle = feed.selectExpr("percentile(unix_micros(timestamp), 0.5)").first()[0]
    early = f"unix_micros(timestamp) <= {middle}"
    nothing = "1 = 0"
    steps = {"together": [(early, early), (f"NOT {early}", f"NOT {early}")],
             "reports first": [(early, nothing), (f"NOT {early}", early), (nothing, f"NOT {early}")],
             "alerts first": [(nothing, "1 = 1"), (early, nothing), (f"NOT {early}", nothing)]}[order]
    for i, (reports, alerts) in enumerate(steps):
        feed.where(reports).write.mode("append").parquet(f"{run}/in/report_feed.parquet")
        trace.where(alerts).write.mode("append").parquet(f"{run}/in/alert_trace.parquet")
        rows = [tuple(r) for r in streams.stream_overdue_alerts(spark, f"{run}/in", run=run).collect()]
        seen = [spark.read.parquet(f"{run}/in/{name}.parquet") for name in ("report_feed", "alert_trace")]
        assert sorted(rows) == plain(*seen)
        if i == 0:
            # The test takes back the note that the first batch was finished, as after a stop just before it.
            for name in ("0", ".0.crc"):
                os.remove(f"{run}/checkpoint/commits/{name}".removeprefix("file:"))
    assert rows
