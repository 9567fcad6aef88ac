"""Disasters that follow others, against comparing all pairs."""

import random
import re
from datetime import datetime, timedelta

import pytest

from dronewatch.operators.followups import disaster_followups
from dronewatch.plans import archive
from dronewatch.schemas import REPORT
from tests.conftest import duck, norm_rows


def brute(reports):
    import duckdb
    con = duckdb.connect()
    con.register("report_lake", reports.toArrow())
    return norm_rows(con.execute(archive.DISASTER_FOLLOWUPS_SQL).fetchall())


@pytest.mark.parametrize("share", [1000, 5])
def test_crowds_poles_and_the_180th_meridian(spark, share):
    rng = random.Random(3)
    start = datetime(2026, 1, 1)

    def place():
        return rng.choice([(rng.uniform(-90, 90), rng.uniform(-180, 180)), (rng.uniform(87, 90), rng.uniform(-180, 180)),
                           (rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(178.5, 180)), (10.0, 20.0)])
    # Made-up reports; a quarter share one place, and some are exactly 48 hours apart or repeated.
    rows = [(f"r{i}", start + timedelta(hours=rng.randrange(300)), *place(), rng.choice(["flood", "landslide", "Ä "]), 1, 1)
            for i in range(700)]
    rows += rows[:50] + [("n", start, float("nan"), 0.0, "flood", 1, 1), ("far", start, 10.0, 200.0, "flood", 1, 1)]
    reports = spark.createDataFrame(rows, REPORT).repartition(3)
    got = norm_rows(disaster_followups(reports, share=share).collect())
    assert got and got == brute(reports)
    assert disaster_followups(reports.limit(0)).count() == 0


def test_pairs_are_added_up_where_they_are_found(spark):
    start = datetime(2026, 1, 1)
    rows = [(f"r{i}", start + timedelta(hours=i), 10.0, 20.0, "flood", 1, 1) for i in range(60)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = disaster_followups(spark.createDataFrame(rows, REPORT))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert [r.pair_count for r in found.collect()] == [sum(min(48, 59 - i) for i in range(60))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert shuffles and not any("number#" in s for s in shuffles)


def test_archive(spark, data_dir):
    for folder in ("odd", "sf0.001"):
        want = norm_rows(duck(f"{data_dir}/{folder}").execute(archive.DISASTER_FOLLOWUPS_SQL).fetchall())
        assert norm_rows(archive.disaster_followups(spark, f"{data_dir}/{folder}").collect()) == want
