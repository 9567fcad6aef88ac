"""Reports near alerts, against comparing every alert with every report."""

import math
import random
from datetime import datetime, timedelta

import pytest

from dronewatch.operators import messages
from dronewatch.operators.geo import EARTH_RADIUS_KM
from dronewatch.operators.site_history import site_history
from dronewatch.plans import alert_control
from dronewatch.sources.tables import alert_feed, report_lake


def km(a, b, c, d):
    p, q = math.radians(a), math.radians(c)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def in_range(lat, lon):
    return -90 <= lat <= 90 and -180 <= lon <= 180


def plain(alerts, reports, radius):
    """(partition, offset) -> report_count, alert_count, nearest_km, last_created."""
    placed = [r for r in reports if in_range(r["latitude"], r["longitude"])]
    out = {}
    for a in alerts:
        near = []
        if in_range(a["latitude"], a["longitude"]):
            for r in placed:
                if r["created"] < a["timestamp"] and abs(r["latitude"] - a["latitude"]) < radius / 111 + 1:
                    d = km(a["latitude"], a["longitude"], r["latitude"], r["longitude"])
                    if d <= radius:
                        near.append((d, r))
        out[a["partition"], a["offset"]] = (
            len(near), sum(r["danger_level"] > 3 and r["survivors"] > 0 or r["survivors"] > 10 for _, r in near),
            round(min(d for d, _ in near), 6) if near else None, max((r["created"] for _, r in near), default=None))
    return out


def result(df):
    rows = df.collect()
    found = {(r.partition, r.offset): (r.report_count, r.alert_count, None if r.nearest_km is None else round(r.nearest_km, 6),
                                       r.last_created) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("radius", [25.0, 400.0, 12_000.0])
def test_near_poles_and_the_180th_meridian(spark, radius):
    rng = random.Random(int(radius))
    start = datetime(2026, 1, 1)

    def place():
        kind = rng.randrange(5)
        lat, lon = [(rng.uniform(-90, 90), rng.uniform(-180, 180)), (rng.uniform(88, 90), rng.uniform(-180, 180)),
                    (-rng.uniform(89.5, 90), rng.uniform(-180, 180)), (rng.uniform(-2, 2), rng.choice([-1, 1]) * rng.uniform(179, 180)),
                    (10.0 + rng.random() / 5, 20.0 + rng.random() / 5)][kind]
        return float(f"{lat:.3f}"), float(f"{lon:.3f}")

    # Doubles throughout, so that Spark and Python compare the same numbers. Half of all reports can share one place.
    places = [*(place() for _ in range(400)), *[(10.0, 20.0)] * 200, (90.0, 5.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0),
              (95.0, 0.0), (0.0, 360.0), (math.nan, 0.0)]
    reports = [(f"r{i}", start + timedelta(hours=rng.randrange(500)), *p, "flood", rng.randrange(6), rng.randrange(15))
               for i, p in enumerate(places)]
    alerts = [(0, i, start + timedelta(hours=rng.randrange(500)), *p) for i, p in
              enumerate([*(place() for _ in range(150)), (90.0, 0.0), (-90.0, 77.0), (0.0, 180.0), (0.0, -180.0), (91.0, 0.0),
                         (math.nan, 1.0), (1.0, math.inf), (10.0, 20.0)])]
    alerts += alerts[:3]
    r = spark.createDataFrame(reports, "id string, created timestamp_ntz, latitude double, longitude double, event_type string, "
                                       "danger_level int, survivors int").repartition(3)
    a = spark.createDataFrame(alerts, "partition int, offset long, timestamp timestamp_ntz, latitude double, longitude double")
    want = plain([x.asDict() for x in a.collect()], [x.asDict() for x in r.collect()], radius)
    assert result(site_history(a, r, radius)) == want
    assert result(site_history(a, r, radius, share=10)) == want  # crowded cells are dealt to parts
    assert result(site_history(a, r.limit(0), radius)) == {k: (0, 0, None, None) for k in want}


def test_odd_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    alerts = messages.valid_alerts(alert_feed(spark, root), extra=("partition", "offset"))
    want = plain([x.asDict() for x in alerts.collect()], [x.asDict() for x in report_lake(spark, root).collect()], 300.0)
    got = result(alert_control.alert_site_history(spark, root, radius_km=300.0))
    assert got == want and any(n for n, *_ in got.values())
