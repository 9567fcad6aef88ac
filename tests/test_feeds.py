"""Feed checks, approximate statistics and incidents, against brute force."""

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from dronewatch.operators import approx, incidents
from dronewatch.plans import archive_jobs, feeds
from dronewatch.schemas import REPORT
from dronewatch.sources.tables import report_feed, report_lake

from .conftest import duck


def test_heavy_keys_match_exact_counts(spark, data_dir):
    feed = report_feed(spark, f"{data_dir}/odd")
    keys = [r[0] for r in feed.filter(F.col("key").isNotNull()).select("key").collect()]
    n = len(keys)
    exact = collections.Counter(keys)
    got = {r["key"]: r["est_count"] for r in approx.heavy_keys(feed, 0.01).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(exact[k] - c) <= 0.005 * n for k, c in got.items())


def test_heavy_keys_with_tiny_summaries(spark):
    # Made-up keys: one hot key among many rare ones, summarized with only 60 counters per task.
    rows = [("hot",)] * 300 + [(f"k{i}",) for i in range(2000)] + [("warm",)] * 60
    df = spark.createDataFrame(rows, "key string").repartition(7)
    got = {r["key"]: r["est_count"] for r in approx.heavy_keys(df, 0.02, capacity=60).collect()}
    assert got == {"hot": 300, "warm": 60}


def test_quantiles_within_rank_error(spark, data_dir):
    lake = report_lake(spark, f"{data_dir}/odd")
    got = {r["event_type"]: r for r in feeds.approx_survivor_quantiles(spark, f"{data_dir}/odd").collect()}
    values = collections.defaultdict(list)
    for r in lake.select("event_type", "survivors").collect():
        values[r[0]].append(r[1])
    for t, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[t][name]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_ids_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = feeds.approx_distinct_ids(spark, root).first()
    lake = {r[0] for r in report_lake(spark, root).select("id").collect()}
    fed = {r[0] for r in feeds.valid_feed_reports(spark, root).select("id").collect()}
    for est, exact in ((got["lake_ids"], len(lake)), (got["feed_ids"], len(fed)), (got["all_ids"], len(lake | fed))):
        assert abs(est - exact) <= 0.05 * exact


def _brute_incidents(rows, gap_seconds=6 * 3600):
    """Union-find over all linked pairs: the definition, evaluated directly."""
    rows = sorted(set(rows))
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i
    for i, a in enumerate(rows):
        for j in range(i + 1, len(rows)):
            b = rows[j]
            if (a[4] == b[4] and abs(math.floor(a[2]) - math.floor(b[2])) <= 1
                    and abs(math.floor(a[3]) - math.floor(b[3])) <= 1
                    and abs((a[1] - b[1]).total_seconds()) <= gap_seconds):
                parent[find(i)] = find(j)
    groups = collections.defaultdict(list)
    for i, r in enumerate(rows):
        groups[find(i)].append(r)
    out = set()
    for g in groups.values():
        if len(g) >= 2:
            first = min(g, key=lambda r: (r[1], r[0]))
            out.add((first[0], first[1], first[4], len(g), max(r[1] for r in g),
                     sum(r[6] for r in g), max(r[5] for r in g)))
    return out


def _alerting(rows):
    return [r for r in rows if ((r[5] > 3 and r[6] > 0) or r[6] > 10)
            and -90 <= r[2] <= 90 and -180 <= r[3] <= 180]


def test_incidents_on_odd_table_match_brute_force(spark, data_dir):
    lake = report_lake(spark, f"{data_dir}/odd")
    got = {tuple(r) for r in incidents.incident_clusters(lake).collect()}
    want = _brute_incidents(_alerting([tuple(r) for r in lake.collect()]))
    assert got == want and len(got) > 0


def test_incident_chains_across_cells_and_buckets(spark):
    t0 = dt.datetime(2024, 1, 1, 5, 0)
    h = dt.timedelta(hours=1)
    # Made-up reports: a chain hopping cells and 6-hour buckets, a same-time pair,
    # a report just over six hours away, and another type in the same place.
    rows = [("a", t0, 10.5, 20.5, "flood", 5, 1), ("b", t0 + 5 * h, 11.5, 21.5, "flood", 5, 2),
            ("c", t0 + 11 * h, 12.9, 22.1, "flood", 5, 3), ("d", t0 + 11 * h, 12.2, 22.9, "flood", 4, 4),
            ("e", t0 + 17 * h + dt.timedelta(seconds=1), 12.5, 22.5, "flood", 5, 5),
            ("f", t0, 10.5, 20.5, "fire", 5, 1), ("g", t0 + h, 10.5, 19.5, "fire", 5, 12),
            ("h", t0, 10.5, 22.5, "flood", 5, 1)]
    df = spark.createDataFrame(rows, REPORT)
    got = {tuple(r) for r in incidents.incident_clusters(df).collect()}
    assert got == _brute_incidents(_alerting(rows))
    assert {r[0] for r in got} == {"a", "f"}


def test_results_json_sections(spark, data_dir):
    got = archive_jobs.results_json(spark, f"{data_dir}/sf0.001")
    counts = {r[0]: r[1] for r in got.groupBy("section").count().collect()}
    types = duck(f"{data_dir}/sf0.001").execute("SELECT count(DISTINCT event_type) FROM report_lake").fetchone()[0]
    assert counts == {"summary_stats": 5, "event_type_counts": types, "avg_danger_by_type": types,
                      "total_survivors": 1}


def test_hotspots_cover_every_alert(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = archive_jobs.alert_hotspots_kmeans(spark, root, k=4).collect()
    lake = report_lake(spark, root)
    from dronewatch.functions.rules import position_in_range, raises_alert
    assert len(got) == 4
    assert sum(r["alert_count"] for r in got) == lake.filter(raises_alert() & position_in_range()).count()
    assert all(-90 <= r["latitude"] <= 90 and -180 <= r["longitude"] <= 180 for r in got)


@pytest.mark.parametrize("scale", ["odd"])
def test_rejects_and_reasons_agree(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    rej = feeds.report_rejects(spark, root)
    by = {(r[0], r[1]): r[2] for r in feeds.feed_reject_reasons(spark, root).collect()}
    assert sum(by.values()) == rej.count()
    assert set(r for _, r in by) <= {"malformed", "missing_field", "bad_timestamp"}


@pytest.mark.parametrize("block", [7, 100])
def test_offset_gaps_do_not_depend_on_block_size(spark, data_dir, block):
    from dronewatch.operators import feed
    records = report_feed(spark, f"{data_dir}/odd")
    assert sorted(feed.offset_gaps(records, block).collect()) == sorted(feed.offset_gaps(records).collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_incidents_on_crowded_random_reports(spark, seed):
    import random
    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    # Made-up reports packed into few cells, types and days, so slots are crowded
    # and chains cross cells, slots and six-hour boundaries.
    rows = [(f"r{i}", t0 + dt.timedelta(seconds=rnd.randrange(0, 2 * 86400)), rnd.uniform(10, 13),
             rnd.uniform(20, 23), rnd.choice(["flood", "fire"]), rnd.choice([4, 5]), rnd.randrange(1, 30))
            for i in range(400)]
    df = spark.createDataFrame(rows, REPORT)
    want = _brute_incidents(_alerting([tuple(r) for r in df.collect()]))
    got = {tuple(r) for r in incidents.incident_clusters(df).collect()}
    assert got == want
    got = {tuple(r) for r in incidents.incident_clusters(df, 20 * 60 * 1_000_000).collect()}
    assert got == _brute_incidents(_alerting([tuple(r) for r in df.collect()]), 20 * 60)
