"""Reports matched with their alerts, against plain Python and SQL; exact quantiles against sorting."""

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from dronewatch.functions.rules import raises_alert
from dronewatch.operators import alert_trace as tracing
from dronewatch.operators import messages
from dronewatch.operators.exact_quantiles import exact_quantile
from dronewatch.plans import alert_control
from dronewatch.sources.tables import alert_trace, report_feed

from .conftest import duck, norm_rows


def plain_findings(spark, root):
    decoded = messages.decode_reports(report_feed(spark, root)).select(
        "partition", "offset", F.coalesce(F.col("reason").isNull() & raises_alert(), F.lit(False)).alias("needs")).collect()
    needs = {(r.partition, r.offset): r.needs for r in decoded}
    sent = collections.defaultdict(set)
    for r in alert_trace(spark, root).collect():
        sent[r.report_partition, r.report_offset].add((r.partition, r.offset))
    found = set()
    for at, need in needs.items():
        n = len(sent.get(at, ()))
        kind = ("missed" if n == 0 else "repeated" if n > 1 else None) if need else "unfounded" if n else None
        if kind:
            found.add((*at, kind, n))
    return found


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_reconciliation(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    got = [tuple(r) for r in alert_control.alert_reconciliation(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_findings(spark, root)
    assert {k for *_, k, _ in got} == {"missed", "repeated", "unfounded"}


def test_missed_reports_are_each_given_once(spark, data_dir):
    root = f"{data_dir}/odd"
    judged = tracing.judged_reports(report_feed(spark, root)).unionByName(tracing.judged_reports(report_feed(spark, root)))
    found = tracing.findings(judged, alert_trace(spark, root))
    missed = tracing.missed_reports(judged, found)
    assert missed.count() == found.where("finding = 'missed'").count() == missed.where(raises_alert()).count() > 0


def test_latency_by_hour(spark, data_dir):
    for size in ("odd", "sf0.01"):
        root = f"{data_dir}/{size}"
        got = norm_rows(alert_control.alert_latency_by_hour(spark, root).collect())
        assert got == norm_rows(duck(root).execute(alert_control.ALERT_LATENCY_BY_HOUR_SQL).fetchall())


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_exact_quantiles(spark, percent):
    rng = random.Random(percent)
    rows = [("even", x) for x in range(101)] + [("one", -5), (None, 3), (None, 4), ("same", 7), ("none", None)] * 2
    rows += [("wide", rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 17))) for _ in range(500)]
    rows += [("hot", rng.randrange(20)) for _ in range(2000)]
    values = collections.defaultdict(list)
    for g, v in rows:
        if v is not None:
            values[g].append(v)
    want = {g: sorted(v)[math.ceil(percent * len(v) / 100) - 1] for g, v in values.items()}
    df = spark.createDataFrame(rows, "name string, x long")
    got = exact_quantile(df, "name", "x", percent)
    assert got.columns == ["name", "x"] and {r["name"]: r["x"] for r in got.collect()} == want
    assert exact_quantile(df.limit(0), "name", "x", percent).count() == 0
