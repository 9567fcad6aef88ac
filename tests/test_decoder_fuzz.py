"""Randomly varied messages decode the same in Spark and in the plain-Python reading of the rules."""

import json
import random

import pytest

from dronewatch.operators import messages

from .test_decoder_reference import ALERT, REPORT, _compare

# Building blocks for made-up messages: valid values, then deliberately wrong ones.
VALID = {
    "text": ['"abc"', '"Vq7RkX2mTz"', '"żółw \\u00e9 \\n"', '""', '"flood "', '"\\"quoted\\""'],
    "text_or_number": ['"abc"', '"Vq7RkX2mTz"', "1234567890", "1.5", "1e3", "12345678901234567890"],
    "time": ['"2026-03-02T10:15"', '"2026-03-02T10:15:07"', '"2026-03-02T10:15:07.5"',
             '"2026-03-02T10:15:07.123456789"', '"2024-02-29T23:59:59.999999"'],
    "int": ["0", "-0", "5", "-1", "2147483647", "-2147483648"],
    "float": ["0", "-0.0", "12", "-43.040367", "5.0E-4", "95", "1e-7", "123.456e1"],
}
WRONG = {
    "time": ['"2026-02-30T10:15"', '"2026-03-02 10:15"', '"2026-03-02"', '"2026-03-02T10:15Z"',
             '"2026-03-02T25:00"', '"2026-03-02T10:15:07."', '"2026-3-2T10:15"', "20260302"],
    "int": ["2147483648", "3.0", "1e2", '"3"', "007", "true"],
    "float": ['"NaN"', "NaN", "-Infinity", '"1.5"', "[1]"],
    "text": ["7", "true", "{}", "[]"],
    "text_or_number": ["true", "{}", '[\"a\"]'],
}
WHITES = ["", " ", "\n", "\t", "\r\n  "]


def _message(fields, rnd):
    values = {name: rnd.choice(VALID[kind]) for name, kind in fields}
    for name, kind in rnd.sample(fields, rnd.choice([0, 0, 1, 1, 2])):
        values[name] = rnd.choice(WRONG[kind] + ["null", None])
    order = list(fields)
    if rnd.random() < 0.3:
        rnd.shuffle(order)
    parts = []
    for name, _ in order:
        if values[name] is None:
            continue
        w = rnd.choice(WHITES)
        parts.append(f"{w}{json.dumps(name)}{w}:{w}{values[name]}")
    if rnd.random() < 0.2:
        parts.append('"extra": {"note": "x", "list": [1, 2.5, null]}')
    text = rnd.choice(WHITES) + "{" + ",".join(parts) + "}" + rnd.choice(WHITES)
    roll = rnd.random()
    if roll < 0.05:
        text = text[: rnd.randrange(len(text))]
    elif roll < 0.1:
        text += rnd.choice([" trailing", "}", "{}", "<html>"])
    elif roll < 0.12:
        text = text.replace('"', "'")
    return text


@pytest.mark.parametrize("fields,decode", [(REPORT, messages.decode_reports), (ALERT, messages.decode_alerts)])
def test_fuzzed_messages(spark, fields, decode):
    rnd = random.Random(7)
    rows = [(i, i, _message(fields, rnd)) for i in range(2000)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value string")
    mismatches = _compare(decode(df), fields)
    assert mismatches == []
