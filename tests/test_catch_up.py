"""Appending what a lake lacks, and reading only the folders that a place and time need."""

import os
from collections import Counter
from datetime import datetime, timedelta

from dronewatch.operators import geo, messages
from dronewatch.schemas import REPORT
from dronewatch.sources import lake
from dronewatch.sources.tables import report_feed, report_lake


def counted(df):
    return Counter(tuple(r) for r in df.collect())


def test_missing_reports_are_appended_once(spark, tmp_path):
    start, path = datetime(2026, 3, 1), f"{tmp_path}/lake"
    # Made-up reports: repeated ones, signed zeros, ids and types that differ in case only, times a microsecond apart.
    rows = [("a", start + timedelta(minutes=i), float(i), 0.0, "flood", 1, 1) for i in range(50)]
    near = [("A", *rows[0][1:]), ("a", rows[0][1] + timedelta(microseconds=1), *rows[0][2:]), (*rows[0][:4], "Flood", 1, 1),
            (*rows[0][:6], 2)]
    spark.createDataFrame(rows + rows[:5], REPORT).repartition(3).write.parquet(path)
    files = {f: os.path.getmtime(f"{path}/{f}") for f in os.listdir(path)}
    same = [("a", start, -0.0, -0.0, "flood", 1, 1)]
    feed = spark.createDataFrame(rows[10:30] + near + near + same, REPORT)
    lake.catch_up(feed, path)
    want = Counter(rows + rows[:5] + near)
    assert counted(lake.scan(spark, path)) == want
    assert all(os.path.getmtime(f"{path}/{f}") == t for f, t in files.items() if not f.startswith(("_", "._")))
    lake.catch_up(feed, path)
    lake.catch_up(feed.limit(0), path)
    assert counted(lake.scan(spark, path)) == want


def test_catch_up_from_the_feed(spark, data_dir, tmp_path):
    root, path = f"{data_dir}/odd", f"{tmp_path}/lake"
    archived = report_lake(spark, root)
    feed = messages.valid_reports(report_feed(spark, root))
    archived.unionByName(feed.where("danger_level = 2")).write.parquet(path)
    before = counted(lake.scan(spark, path))
    lake.catch_up(feed, path)
    assert counted(lake.scan(spark, path)) == before + Counter(set(counted(feed)) - set(before))


def test_places_are_read_from_their_folders(spark, data_dir, tmp_path):
    reports = report_lake(spark, f"{data_dir}/odd").where("created < '2025-12-20'")
    lake.write_by_day_cell(reports, f"{tmp_path}/laid")
    laid = lake.read_by_day_cell(spark, f"{tmp_path}/laid")
    box = (-35.0, 41.5, -120.25, 60.0, "2025-12-03T05:00:00", "2025-12-11T00:00:00")
    found = geo.reports_in_box(laid, *box)
    assert counted(found) == counted(geo.reports_in_box(reports, *box)) != Counter()
    near = geo.reports_near(laid, 12.0, -33.0, 3000.0)
    assert counted(near) == counted(geo.reports_near(reports, 12.0, -33.0, 3000.0)) != Counter()
    for df, columns in ((found, ("day", "cell_lat", "cell_lon")), (near, ("cell_lat", "cell_lon"))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        folders = plan[plan.index("PartitionFilters"):plan.index("PushedFilters")]
        assert all(c in folders for c in columns)
