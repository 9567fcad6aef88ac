"""Repair of single faults in report messages."""

import json
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dronewatch.functions.repair import repaired_report
from dronewatch.operators import messages
from dronewatch.plans import feeds
from dronewatch.sources.tables import report_feed

GOOD = {"id": "aB3dE6gH9j", "created": "2026-03-02T10:15:30.250", "latitude": 1.5, "longitude": -2.0, "event_type": "flood",
        "danger_level": 4, "survivors": 17}


def message(**changes):
    """A made-up report with some values as raw JSON text."""
    fields = {k: json.dumps(v) for k, v in GOOD.items()} | changes
    return "{" + ", ".join(f'"{k}": {v}' for k, v in fields.items() if v is not None) + "}"


SAVED = [message(created='"2026-03-02 10:15:30.250"'), message(created='"2026-03-02T10:15:30.250Z"'),
         message(created='"2026-03-02 10:15:30.250+01:00"'), message(survivors='"17"'), message(survivors="17.0", danger_level='"4"'),
         message(survivors="17.000", note='"the text \\"created\\": \\"2026-03-02 10:15\\" stays"'),
         message(created='"2026-03-02T10:15:30.250-11:30"').replace(", ", ",\n  ").replace(": ", " :\t")]
LOST = [message(created='"2026-03-02"'), message(created='"2026-02-30 10:15"'), message(created='"2026-03-02  10:15"'),
        message(survivors="17.7"), message(survivors='"17.0"'), message(survivors='"many"'), message(survivors='"99999999999"'),
        message(survivors="null"), message(latitude=None), message(survivors='"017"'), message(survivors='"17"')[:-1],
        message(survivors='"17"').replace('"', "'"), "", None]


def test_only_known_faults_are_mended(spark):
    rows = [(0, i, "k", v) for i, v in enumerate([*SAVED, *LOST, message()])]
    df = spark.createDataFrame(rows + rows[:2], "partition int, offset long, key string, value string")
    tried = {r.offset: r for r in messages.mended_reports(df).collect()}
    assert sorted(tried) == list(range(len(SAVED) + len(LOST)))  # the valid message is no matter for repair
    for i, r in tried.items():
        assert (r.reason is None) == (i < len(SAVED)), r.sent
        assert r.sent == rows[i][3] and r.fault is not None
        if i < len(SAVED):
            assert (r.id, r.created, r.survivors, r.danger_level) == (GOOD["id"], datetime(2026, 3, 2, 10, 15, 30, 250_000), 17, 4)


def test_the_rest_of_a_message_stays_as_written(spark):
    text = message(survivors="17.0", note='"17.0, \\"survivors\\": \\"3\\" and 2.0"', battery="3.0")
    got = spark.createDataFrame([(text,)], "v string").select(repaired_report(F.col("v"))).first()[0]
    assert got == text.replace('"survivors": 17.0', '"survivors": 17')


def mend(text):
    """The same repairs, value by value."""
    def created(m):
        value = re.fullmatch(r"(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(Z|[+-]\d\d(:?\d\d)?)?", m[2])
        return m[1] + (f"{value[1]}T{value[2]}" if value else m[2]) + '"'

    text = re.sub(r'("created"\s*:\s*")([^"]*)"', created, text)
    return re.sub(r'("(?:survivors|danger_level)"\s*:\s*)(?:"(-?\d+)"|(-?\d+)\.0+(?!\d))', lambda m: m[1] + (m[2] or m[3]), text)


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_feed(spark, data_dir, size):
    feed = report_feed(spark, f"{data_dir}/{size}")
    rejected = feed.join(messages.report_rejects(feed).select("partition", "offset").distinct(), ["partition", "offset"])
    rows = [(r.partition, r.offset, mend(r.value)) for r in rejected.collect() if r.value]
    valid = messages.valid_reports(spark.createDataFrame(rows, "partition int, offset long, value string"), extra=("partition", "offset"))
    got = [tuple(r) for r in feeds.quarantine_repair(spark, f"{data_dir}/{size}").collect()]
    assert len(got) == len(set(got)) > 0 and set(got) == {tuple(r) for r in valid.collect()}
