"""The clean copy of the archive, against judging every row in Python."""

import math
from collections import Counter
from datetime import datetime

from dronewatch.functions.cleanup import clean_text
from dronewatch.operators import curation
from dronewatch.plans import lake_jobs
from dronewatch.schemas import KNOWN_EVENT_TYPES, REPORT
from dronewatch.sources.tables import report_lake


def plain(rows):
    """Distinct clean rows, and the others as stored."""
    clean, others = set(), Counter()
    for r in map(tuple, rows):
        kind = clean_text(r[4])
        sound = (kind in KNOWN_EVENT_TYPES and None not in r and abs(r[2]) <= 90 and abs(r[3]) <= 180 and 0 <= r[5] <= 5 and r[6] >= 0)
        if sound:
            clean.add((*r[:4], kind, *r[5:]))
        else:
            others[tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r)] += 1
    return clean, others


def aside(df):
    return Counter(tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in df.collect())


def test_archive(spark, data_dir):
    for size in ("odd", "sf0.01"):
        reports = report_lake(spark, f"{data_dir}/{size}")
        clean, others = plain(reports.collect())
        got = lake_jobs.lake_curated(spark, f"{data_dir}/{size}")
        assert Counter(map(tuple, got.collect())) == Counter(clean)
        assert aside(curation.set_aside(reports)) == others
        assert curation.curated(got).exceptAll(got).count() == 0 == curation.set_aside(got).count()


def test_odd_values(spark):
    now = datetime(2026, 1, 1)
    # Made-up reports: other cases and widths, outer blanks, values at and beyond the ends, nulls.
    rows = [("a", now, 90.0, -180.0, kind, 5, 0) for kind in ("flood", " Flood　", "ＦＬＯＯＤ", "floods", "", None)]
    rows += [("a", now, lat, lon, "flood", danger, seen) for lat, lon, danger, seen in (
        (90.5, 0.0, 1, 1), (0.0, 181.0, 1, 1), (math.nan, 0.0, 1, 1), (0.0, 0.0, 6, 1), (0.0, 0.0, -1, 1), (0.0, 0.0, 1, -1),
        (None, 0.0, 1, 1), (0.0, 0.0, None, 1), (0.0, 0.0, 1, None))] * 2
    df = spark.createDataFrame(rows, REPORT)
    clean, others = plain(df.collect())
    assert Counter(map(tuple, curation.curated(df).collect())) == Counter(clean) and len(clean) == 1
    assert aside(curation.set_aside(df)) == others
