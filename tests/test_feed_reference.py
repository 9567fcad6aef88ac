"""Feed and alert jobs against plain-Python computations over the reference decoder."""

import collections
import datetime as dt
import math

import numpy as np
import pytest

from dronewatch.plans import feeds, resume
from dronewatch.sources.tables import alert_feed, consumer_commits, report_feed

from .test_decoder_reference import ALERT, REPORT, reference_decode

EPOCH = dt.datetime(1970, 1, 1)
UTC = dt.timezone.utc


def _alert(d, s):
    return (d > 3 and s > 0) or s > 10


def _micros(ts):
    if ts.tzinfo is not None:
        ts = ts.astimezone(UTC).replace(tzinfo=None)
    return (ts - EPOCH) // dt.timedelta(microseconds=1)


@pytest.fixture(scope="module")
def odd_reports(spark, data_dir):
    rows = []
    for r in report_feed(spark, f"{data_dir}/odd").collect():
        reason, v = reference_decode(r["value"], REPORT)
        rows.append((r, reason, v))
    return rows


@pytest.fixture(scope="module")
def odd_alerts(spark, data_dir):
    rows = []
    for r in alert_feed(spark, f"{data_dir}/odd").collect():
        reason, v = reference_decode(r["value"], ALERT)
        rows.append((r, reason, v))
    return rows


def _delay(r, v):
    return (_micros(r["timestamp"]) - _micros(v["created"])) / 1e6


def test_late_and_delay_stats(spark, data_dir, odd_reports):
    valid = [(r, v) for r, reason, v in odd_reports if reason is None]
    late = {(r["partition"], r["offset"]): _delay(r, v) for r, v in valid if _delay(r, v) > 3600}
    got = {(x["partition"], x["offset"]): x["delay_seconds"] for x in feeds.late_reports(spark, f"{data_dir}/odd").collect()}
    assert got.keys() == late.keys() and all(abs(got[k] - late[k]) < 1e-6 for k in got)
    per = collections.defaultdict(list)
    for r, v in valid:
        per[r["partition"]].append(_delay(r, v))
    for x in feeds.ingest_delay_stats(spark, f"{data_dir}/odd").collect():
        ds = per[x["partition"]]
        assert x["report_count"] == len(ds) and x["late_count"] == sum(d > 3600 for d in ds)
        assert x["ahead_count"] == sum(d < 0 for d in ds) and abs(x["avg_delay"] - sum(ds) / len(ds)) < 1e-6
        assert abs(x["min_delay"] - min(ds)) < 1e-6 and abs(x["max_delay"] - max(ds)) < 1e-6


def test_share_and_reasons_by_partition(spark, data_dir, odd_reports):
    share = collections.defaultdict(lambda: [0, 0])
    reasons = collections.Counter()
    for r, reason, v in odd_reports:
        if reason is None:
            share[r["partition"]][0] += 1
            share[r["partition"]][1] += _alert(v["danger_level"], v["survivors"])
        else:
            reasons[(r["partition"], reason)] += 1
    got = {x["partition"]: (x["report_count"], x["alert_count"])
           for x in feeds.feed_alert_share_by_partition(spark, f"{data_dir}/odd").collect()}
    assert got == {p: tuple(c) for p, c in share.items()}
    got = {(x["partition"], x["reason"]): x["reject_count"] for x in feeds.feed_reject_reasons(spark, f"{data_dir}/odd").collect()}
    assert got == dict(reasons)


def _java_float(x):
    """Shortest text that reads back as the same 32-bit float, Java style."""
    f = np.float32(x)
    a = abs(float(f))
    if a != 0 and (a < 1e-3 or a >= 1e7):
        m, e = np.format_float_scientific(f, unique=True, trim="-", exp_digits=1).split("e")
        return (m if "." in m else m + ".0") + "E" + str(int(e))
    s = np.format_float_positional(f, unique=True, trim="-")
    return s if "." in s else s + ".0"


def _java_time(t):
    s = t.strftime("%Y-%m-%dT%H:%M")
    if t.second or t.microsecond:
        s += f":{t.second:02d}"
        if t.microsecond:
            s += f".{t.microsecond // 1000:03d}" if t.microsecond % 1000 == 0 else f".{t.microsecond:06d}"
    return s


def test_alert_audits(spark, data_dir, odd_alerts):
    valid = [(r, v) for r, reason, v in odd_alerts if reason is None]
    rule = {(r["partition"], r["offset"]) for r, v in valid if not _alert(v["dangerLevel"], v["survivors"])}
    got = {(x["partition"], x["offset"]) for x in feeds.alert_rule_audit(spark, f"{data_dir}/odd").collect()}
    assert got == rule
    wrong = {}
    for r, v in valid:
        expected = (f"Drone detected an event at {_java_time(v['timestamp'])}, coordinates "
                    f"{_java_float(v['latitude'])}, {_java_float(v['longitude'])} with danger level "
                    f"{v['dangerLevel']} and {v['survivors']} survivors.")
        if v["message"] != expected:
            wrong[(r["partition"], r["offset"])] = expected
    got = {(x["partition"], x["offset"]): x["expected"] for x in feeds.alert_message_audit(spark, f"{data_dir}/odd").collect()}
    assert got == wrong


def test_replays_and_hourly_counts(spark, data_dir, odd_alerts):
    valid = [(r, v) for r, reason, v in odd_alerts if reason is None]
    groups = collections.defaultdict(set)
    hours = collections.defaultdict(lambda: [0, 0, -10 ** 9])
    for r, v in valid:
        key = tuple(v[n] for n, _ in ALERT)
        groups[key].add((r["partition"], r["offset"]))
        h = hours[v["timestamp"].replace(minute=0, second=0, microsecond=0)]
        h[0] += 1
        h[1] += v["survivors"]
        h[2] = max(h[2], v["dangerLevel"])
    want = {k: len(p) for k, p in groups.items() if len(p) >= 2}
    got = {}
    for x in feeds.alert_replays(spark, f"{data_dir}/odd").collect():
        got[(x["timestamp"], x["dangerLevel"], x["survivors"], float(np.float32(x["latitude"])),
             float(np.float32(x["longitude"])), x["message"])] = x["copies"]
    assert got == want
    got = {x["hour_start"]: [x["alert_count"], x["total_survivors"], x["max_danger_level"]]
           for x in feeds.hourly_alert_counts(spark, f"{data_dir}/odd").collect()}
    assert got == {k: v for k, v in hours.items()}


def test_resume_from_commits(spark, data_dir, odd_reports):
    latest = {}
    for c in consumer_commits(spark, f"{data_dir}/odd").collect():
        if c["group_id"] == "alerting" and c["topic"] == "drone-reports":
            k = c["partition"]
            if k not in latest or (c["commit_time"], c["committed_offset"]) > latest[k]:
                latest[k] = (c["commit_time"], c["committed_offset"])
    want = sum(1 for r, reason, v in odd_reports
               if reason is None and _alert(v["danger_level"], v["survivors"])
               and (r["partition"] not in latest or r["offset"] >= latest[r["partition"]][1]))
    assert resume.alerts_resume_from_commits(spark, f"{data_dir}/odd").count() == want


def test_delay_percentiles_within_rank_error(spark, data_dir, odd_reports):
    per = collections.defaultdict(list)
    for r, reason, v in odd_reports:
        if reason is None:
            per[r["partition"]].append(_delay(r, v))
    for x in feeds.approx_delay_percentiles(spark, f"{data_dir}/odd").collect():
        ds = sorted(per[x["partition"]])
        n = len(ds)
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            ranks = [i + 1 for i, d in enumerate(ds) if abs(d - x[name]) < 1e-9]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


def test_kafka_starting_offsets_follow_the_latest_commits(spark, data_dir):
    import json
    commits = consumer_commits(spark, f"{data_dir}/odd")
    got = json.loads(resume.kafka_starting_offsets(commits, "alerting", "drone-reports"))
    latest = {}
    for c in commits.collect():
        if c["group_id"] == "alerting" and c["topic"] == "drone-reports":
            k = str(c["partition"])
            if k not in latest or (c["commit_time"], c["committed_offset"]) > latest[k]:
                latest[k] = (c["commit_time"], c["committed_offset"])
    assert got == {"drone-reports": {k: v[1] for k, v in latest.items()}}
