"""Statistics brought up to date in portions, against all reports at once in plain Python."""

import statistics
from datetime import datetime

import pytest

from dronewatch.operators import messages, moments
from dronewatch.plans import streams
from dronewatch.schemas import REPORT
from dronewatch.sources.tables import report_feed, report_lake
from dronewatch.sources.workdir import new_run_folder


def figures(values):
    """Mean, deviation, least and largest."""
    if not values:
        return (None,) * 4
    return (statistics.fmean(values), statistics.stdev(values) if len(values) > 1 else None, min(values), max(values))


def plain(rows):
    groups = {(True, ""): rows}
    for r in rows:
        groups.setdefault((False, r["event_type"]), []).append(r)
    return {key: (len(g), sum(r["survivors"] for r in g) if g else None, *figures([r["danger_level"] for r in g]),
                  *figures([r["survivors"] for r in g])) for key, g in groups.items()}


def check(result, rows):
    got = {(r[0], r[1]): tuple(r)[2:] for r in result.collect()}
    want = plain(rows)
    assert got.keys() == want.keys()
    for key, values in want.items():
        for value, expected in zip(got[key], values, strict=True):
            assert value == (None if expected is None else pytest.approx(expected, rel=1e-12)), key


def test_portions_and_restarts(spark, data_dir):
    root = f"{data_dir}/odd"
    run = new_run_folder(spark, "test_refresh")
    lake, feed = report_lake(spark, root), report_feed(spark, root)
    lake.write.parquet(f"{run}/in/report_lake.parquet")
    rows = lake.collect()
    for part in (0, 1, 2):
        new = feed.where(f"offset % 3 = {part}")
        new.write.mode("append").parquet(f"{run}/in/report_feed.parquet")
        rows += messages.valid_reports(new).collect()
        check(streams.statistics_refresh(spark, f"{run}/in", run), rows)
    check(streams.statistics_refresh(spark, f"{run}/in", run), rows)


def test_extremes_and_no_reports(spark):
    t = datetime(2026, 1, 1)
    # Made-up reports with the largest and smallest whole numbers, equal values and a single report of a type.
    rows = [("a", t, 0.0, 0.0, kind, danger, survivors) for kind, danger, survivors in
            [("", 2**31 - 1, -2**31), ("", 2**31 - 2, 2**31 - 1), ("x", 3, 7), ("y", 2**31 - 1, 5), ("y", 2**31 - 1, 5),
             ("y", 2**31 - 1, 6), ("Ä ", -1, 0), ("Ä ", -2, 0)]]
    reports = spark.createDataFrame(rows, REPORT)
    check(moments.statistics(moments.type_moments(reports)), reports.collect())
    check(moments.statistics(moments.type_moments(reports.limit(0))), [])
