"""Hourly mails, against sorting the alerts of each hour in Python."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from dronewatch.operators import alerts as alert_ops
from dronewatch.operators import messages
from dronewatch.plans import resume
from dronewatch.schemas import ALERT
from dronewatch.sources.tables import alert_feed


def plain(alerts):
    hours = defaultdict(list)
    for r in alerts:
        hours[r.timestamp.replace(minute=0, second=0, microsecond=0)].append((-r.dangerLevel, -r.survivors, r.timestamp, r.message))
    return {h: (len(rows), "\n".join(m for *_, m in sorted(rows))) for h, rows in hours.items()}


def test_most_urgent_first(spark):
    start = datetime(2026, 3, 2, 10)
    # Made-up alerts: equal messages, line breaks, characters beyond 16 bits, extreme numbers, one crowded hour.
    texts = ["same", "same", "b\nc", "\uffee", "\U0001f600", "é", "", "Z"]
    rows = [(start + timedelta(seconds=37 * (i % 90)), i % 6, i % 4, float(i), 0.0, texts[i % 8]) for i in range(400)]
    rows += [(start + timedelta(hours=5), -2**31, 2**31 - 1, 0.0, 0.0, "x"), (start - timedelta(microseconds=1), 5, 1, 0.0, 0.0, "y")]
    df = spark.createDataFrame(rows, ALERT).repartition(4)
    got = alert_ops.hourly_digests(df, "a@x.example", "b@x.example").collect()
    assert {r.hour_start: (r.alert_count, r.body) for r in got} == plain(df.collect())
    assert {(r.sender, r.recipient, r.subject) for r in got} == {("a@x.example", "b@x.example", "Drone Alert")}
    assert alert_ops.hourly_digests(df.limit(0), "a", "b").count() == 0
    with pytest.raises(ValueError):
        alert_ops.hourly_digests(df, "", "b")


def test_feed_digests(spark, data_dir):
    root = f"{data_dir}/odd"
    alerts = alert_ops.distinct_alerts(messages.valid_alerts(alert_feed(spark, root))).collect()
    got = resume.notification_digests(spark, root, "a@x.example", "b@x.example").collect()
    assert len(got) == len({r.hour_start for r in got})
    assert {r.hour_start: (r.alert_count, r.body) for r in got} == plain(alerts)
