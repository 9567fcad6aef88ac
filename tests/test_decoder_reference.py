"""The Spark decoder agrees row by row with a plain-Python reading of the decode rules."""

import datetime as dt
import json
import re

import numpy as np
import pytest

from dronewatch.operators import messages
from dronewatch.sources.tables import alert_feed, report_feed

TIME = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?")
INT32 = (-(2 ** 31), 2 ** 31 - 1)


def _reject_constant(name):
    raise ValueError(name)


class Written(float):
    """A number that prints as it stands in the message."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number

    def __str__(self):
        return self.text


def _first_object(value):
    text = value.lstrip(" \t\r\n")
    obj, _ = json.JSONDecoder(parse_float=Written, parse_constant=_reject_constant).raw_decode(text)
    if not isinstance(obj, dict):
        raise ValueError("not an object")
    return obj


def _kind_ok(kind, v):
    if kind == "text":
        return isinstance(v, str)
    if kind == "text_or_number":
        return isinstance(v, (str, int, float)) and not isinstance(v, bool)
    if kind == "time":
        return isinstance(v, str)
    if kind == "int":
        return isinstance(v, int) and not isinstance(v, bool) and INT32[0] <= v <= INT32[1]
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _time(text):
    if not TIME.fullmatch(text):
        return None
    date, clock = text.split("T")
    parts = clock.split(":")
    sec, frac = (parts[2].split(".") + [""])[:2] if len(parts) == 3 else ("0", "")
    try:
        y, m, d = map(int, date.split("-"))
        return dt.datetime(y, m, d, int(parts[0]), int(parts[1]), int(sec), int((frac + "000000")[:6]))
    except ValueError:
        return None


def reference_decode(value, fields):
    """(reason, values) for one message under the rules of the quarantine."""
    if value is None or value.strip(" \t\r\n") == "":
        return "missing_field", None
    try:
        obj = _first_object(value)
    except ValueError:
        return "malformed", None
    for name, kind in fields:
        if obj.get(name) is not None and not _kind_ok(kind, obj[name]):
            return "malformed", None
    if any(obj.get(name) is None for name, _ in fields):
        return "missing_field", None
    out = {}
    for name, kind in fields:
        v = obj[name]
        if kind == "time":
            v = _time(v)
            if v is None:
                return "bad_timestamp", None
        elif kind == "text_or_number":
            v = v if isinstance(v, str) else str(v)
        elif kind == "float":
            v = float(np.float32(v))
        out[name] = v
    return None, out


REPORT = [("id", "text_or_number"), ("created", "time"), ("latitude", "float"), ("longitude", "float"),
          ("event_type", "text"), ("danger_level", "int"), ("survivors", "int")]
ALERT = [("timestamp", "time"), ("dangerLevel", "int"), ("survivors", "int"), ("latitude", "float"),
         ("longitude", "float"), ("message", "text")]


def _compare(decoded, fields):
    mismatches = []
    for r in decoded.collect():
        reason, values = reference_decode(r["value"], fields)
        if reason != r["reason"]:
            mismatches.append((r["partition"], r["offset"], r["reason"], reason, r["value"][:80] if r["value"] else None))
        elif values is not None:
            for name, kind in fields:
                got = r[name]
                want = values[name]
                same = (abs(got - want) <= abs(want) * 1e-7) if kind == "float" else got == want
                if not same:
                    mismatches.append((r["partition"], r["offset"], name, got, want))
    return mismatches


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_reports_match_reference(spark, data_dir, scale):
    decoded = messages.decode_reports(report_feed(spark, f"{data_dir}/{scale}"))
    assert _compare(decoded, REPORT) == []


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_alerts_match_reference(spark, data_dir, scale):
    decoded = messages.decode_alerts(alert_feed(spark, f"{data_dir}/{scale}"))
    assert _compare(decoded, ALERT) == []
