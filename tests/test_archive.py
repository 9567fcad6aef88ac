"""Archive statistics against SQL oracles, and on small tables built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dronewatch.functions.rules import raises_alert
from dronewatch.operators import analytics, dedup
from dronewatch.plans import archive, feeds
from dronewatch.schemas import REPORT

from .conftest import duck, norm_rows

ORACLES = {
    "summary_stats": (archive.summary_stats, archive.SUMMARY_STATS_SQL),
    "event_type_counts": (archive.event_type_counts, archive.EVENT_TYPE_COUNTS_SQL),
    "avg_danger_by_type": (archive.avg_danger_by_type, archive.AVG_DANGER_BY_TYPE_SQL),
    "total_survivors": (archive.total_survivors, archive.TOTAL_SURVIVORS_SQL),
    "avg_survivors": (archive.avg_survivors, archive.AVG_SURVIVORS_SQL),
    "alert_share": (archive.alert_share, archive.ALERT_SHARE_SQL),
    "most_common_type": (archive.most_common_type, archive.MOST_COMMON_TYPE_SQL),
    "most_dangerous_type": (archive.most_dangerous_type, archive.MOST_DANGEROUS_TYPE_SQL),
    "alert_share_by_type": (archive.alert_share_by_type, archive.ALERT_SHARE_BY_TYPE_SQL),
    "danger_survivor_grid": (archive.danger_survivor_grid, archive.DANGER_SURVIVOR_GRID_SQL),
    "grid_cell_stats": (archive.grid_cell_stats, archive.GRID_CELL_STATS_SQL),
    "top_alert_cells": (archive.top_alert_cells, archive.TOP_ALERT_CELLS_SQL),
    "daily_type_stats": (archive.daily_type_stats, archive.DAILY_TYPE_STATS_SQL),
    "daily_most_common_type": (archive.daily_most_common_type, archive.DAILY_MOST_COMMON_TYPE_SQL),
    "cumulative_survivors_by_day": (archive.cumulative_survivors_by_day, archive.CUMULATIVE_SURVIVORS_BY_DAY_SQL),
    "danger_moving_average": (archive.danger_moving_average, archive.DANGER_MOVING_AVERAGE_SQL),
    "survivor_outliers": (archive.survivor_outliers, archive.SURVIVOR_OUTLIERS_SQL),
    "reports_by_hour_of_day": (archive.reports_by_hour_of_day, archive.REPORTS_BY_HOUR_OF_DAY_SQL),
    "range_violations": (archive.range_violations, archive.RANGE_VIOLATIONS_SQL),
    "duplicate_report_ids": (archive.duplicate_report_ids, archive.DUPLICATE_REPORT_IDS_SQL),
    "exact_duplicate_reports": (archive.exact_duplicate_reports, archive.EXACT_DUPLICATE_REPORTS_SQL),
    "latest_report_per_id": (archive.latest_report_per_id, archive.LATEST_REPORT_PER_ID_SQL),
    "reports_near_point": (archive.reports_near_point, archive.REPORTS_NEAR_POINT_SQL),
    "reports_in_box": (archive.reports_in_box, archive.REPORTS_IN_BOX_SQL),
    "feed_offset_gaps": (feeds.feed_offset_gaps, feeds.FEED_OFFSET_GAPS_SQL),
    "report_replays": (feeds.report_replays, feeds.REPORT_REPLAYS_SQL),
    "latest_commits": (feeds.latest_commits, feeds.LATEST_COMMITS_SQL),
    "consumer_lag": (feeds.consumer_lag, feeds.CONSUMER_LAG_SQL),
    "alerting_reports": (archive.alerting_reports, archive.ALERTING_REPORTS_SQL),
    "lake_scan": (archive.lake_scan, archive.LAKE_SCAN_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql_oracle(spark, data_dir, scale, name):
    """Each job equals its SQL statement run by DuckDB over the same tables."""
    job, sql = ORACLES[name]
    root = f"{data_dir}/{scale}"
    got = norm_rows(job(spark, root).collect())
    want = norm_rows(duck(root).execute(sql).fetchall())
    assert got == want


# Six reports made up for the test, on the alert rule's boundaries.
BOUNDARY_REPORTS = [
    ("r1", dt.datetime(2024, 6, 19, 10, 53, 26, 819089), -43.040367, 72.96771, "flood", 3, 10),
    ("r2", dt.datetime(2024, 6, 19, 10, 53, 26, 819000), 12.0, -0.25, "flood", 3, 11),
    ("r3", dt.datetime(2024, 6, 19, 10, 53, 26), 90.0, 180.0, "wildfire", 4, 0),
    ("r4", dt.datetime(2024, 6, 19, 10, 53), 0.0005, -180.0, "wildfire", 4, 1),
    ("r5", dt.datetime(2024, 6, 20), -90.0, 0.0, "tsunami", 5, 0),
    ("r6", dt.datetime(2024, 3, 31, 2, 30), 48.5, 2.25, "drought", 0, 20),
]


@pytest.fixture()
def boundary(spark):
    return spark.createDataFrame(BOUNDARY_REPORTS, REPORT)


def test_rule_grid(spark):
    grid = spark.range(6).select(F.col("id").cast("int").alias("danger_level")).crossJoin(
        spark.range(21).select(F.col("id").cast("int").alias("survivors")))
    assert grid.count() == 126 and grid.filter(raises_alert()).count() == 80


def test_boundary_statistics(boundary):
    s = {r["summary"]: (r["danger_level"], r["survivors"]) for r in analytics.summary_stats(boundary).collect()}
    assert s["count"] == (6.0, 6.0) and s["min"] == (0.0, 0.0) and s["max"] == (5.0, 20.0)
    assert s["mean"][0] == pytest.approx(3.166667, abs=1e-6) and s["mean"][1] == pytest.approx(7.0)
    assert s["stddev"][0] == pytest.approx(1.722401, abs=1e-6) and s["stddev"][1] == pytest.approx(8.099383, abs=1e-6)
    assert analytics.total_survivors(boundary).first()[0] == 42
    assert tuple(analytics.alert_share(boundary).first()) == (3, 3, 0.5)
    assert tuple(analytics.most_common_type(boundary).first()) == ("flood", 2)
    assert tuple(analytics.most_dangerous_type(boundary).first()) == ("tsunami", 5.0)
    assert sorted(r["id"] for r in boundary.filter(raises_alert()).collect()) == ["r2", "r4", "r6"]


def test_empty_and_single_row(spark, boundary):
    empty = spark.createDataFrame([], REPORT)
    s = {r["summary"]: tuple(r)[1:] for r in analytics.summary_stats(empty).collect()}
    assert s["count"] == (0.0, 0.0) and s["mean"] == (None, None)
    assert analytics.total_survivors(empty).first()[0] is None
    assert tuple(analytics.alert_share(empty).first()) == (0, 0, None)
    assert analytics.most_common_type(empty).count() == 0
    one = {r["summary"]: tuple(r)[1:] for r in analytics.summary_stats(boundary.limit(1)).collect()}
    assert one["stddev"] == (None, None)


def test_latest_per_id_tie_break(spark):
    t = dt.datetime(2024, 1, 1)
    # Made-up versions of one id, tied on created; the most survivors wins.
    rows = [("a", t, 1.0, 1.0, "flood", 1, 5), ("a", t, 1.0, 1.0, "flood", 2, 7),
            ("a", t, 0.5, 1.0, "flood", 2, 7), ("a", t, 1.0, 1.0, "Flood", 2, 7),
            ("a", t - dt.timedelta(days=1), 1.0, 1.0, "flood", 9, 99), ("b", t, 1.0, 1.0, "x", 1, 1),
            ("b", t, 1.0, 1.0, "x", 1, 1)]
    got = {r["id"]: tuple(r) for r in dedup.latest_per_id(spark.createDataFrame(rows, REPORT)).collect()}
    assert got["a"] == ("a", t, 1.0, 1.0, "Flood", 2, 7)
    assert got["b"] == ("b", t, 1.0, 1.0, "x", 1, 1)


def test_upsert_prefers_feed_then_latest_position(spark):
    t = dt.datetime(2024, 1, 1)
    # Made-up lake and feed versions of the same ids, all made at the same time.
    lake = spark.createDataFrame([("a", t, 1.0, 1.0, "lake", 1, 1), ("c", t, 1.0, 1.0, "lake", 1, 1)], REPORT)
    feed = spark.createDataFrame(
        [(0, 5, "a", t, 1.0, 1.0, "feed-early", 1, 1), (1, 2, "a", t, 1.0, 1.0, "feed-late", 1, 1),
         (0, 9, "b", t, 1.0, 1.0, "feed", 1, 1)],
        "partition int, offset bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REPORT.fields))
    got = {r["id"]: r["event_type"] for r in dedup.upsert_latest(lake, feed).collect()}
    assert got == {"a": "feed-late", "b": "feed", "c": "lake"}


def test_layout_matches_sql_oracle(spark, data_dir):
    from dronewatch.plans import lake_jobs
    root = f"{data_dir}/sf0.001"
    got = norm_rows(lake_jobs.lake_layout_by_day_cell(spark, root).collect())
    assert got == norm_rows(duck(root).execute(lake_jobs.LAKE_LAYOUT_BY_DAY_CELL_SQL).fetchall())
