"""Decoding, quarantine reasons, encoding and the text of times and floats."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dronewatch.functions.text import alert_sentence, local_datetime_text
from dronewatch.operators import alerts, messages
from dronewatch.sources.tables import report_lake

VALID = ('{"id": "6969696969", "created": "2024-06-19T10:53:26.819089", "latitude": -43.040367, '
         '"longitude": 72.96771, "event_type": "earthquake", "danger_level": 3, "survivors": 3}')


def _with(field, raw):
    """VALID with one field's JSON text replaced (raw=None drops the field)."""
    import json
    d = json.loads(VALID)
    parts = []
    for k in d:
        if k == field:
            if raw is not None:
                parts.append(f'"{k}": {raw}')
        else:
            parts.append(f'"{k}": {json.dumps(d[k])}')
    return "{" + ", ".join(parts) + "}"


# Messages made up for the test; each changes one thing in a valid report.
CASES = [
    ("\n{\n " + VALID[1:-1].replace(", ", ",\n ") + "\n}\n       ", None),
    (VALID[:-1] + ', "battery": 0.75, "note": "żółw \\u00e9"}', None),
    (_with("latitude", "12"), None),
    (_with("latitude", "5.0E-4"), None),
    (_with("latitude", "95"), None),
    (_with("danger_level", "9"), None),
    (_with("created", '"2024-06-19T10:53"'), None),
    (_with("created", '"2024-06-19T10:53:26.123456789"'), None),
    (_with("id", "1234567890"), None),
    (VALID + " trailing text", None),
    (VALID[:40], "malformed"),
    (VALID.replace('"', "'"), "malformed"),
    (_with("latitude", '"NaN"'), "malformed"),
    (_with("latitude", "NaN"), "malformed"),
    (_with("survivors", '"3"'), "malformed"),
    (_with("survivors", "3.0"), "malformed"),
    (_with("survivors", "3.7"), "malformed"),
    (_with("survivors", "3000000000"), "malformed"),
    (_with("event_type", "7"), "malformed"),
    (_with("id", "true"), "malformed"),
    (_with("created", "20240619"), "malformed"),
    ("<html><body>502 Bad Gateway</body></html>", "malformed"),
    ("[1, 2]", "malformed"),
    (_with("survivors", None), "missing_field"),
    (_with("survivors", "null"), "missing_field"),
    (_with("id", "null"), "missing_field"),
    (_with("latitude", "null"), "missing_field"),
    ("", "missing_field"),
    (None, "missing_field"),
    (_with("created", '"2024-06-19"'), "bad_timestamp"),
    (_with("created", '"2024-06-19 10:53:26"'), "bad_timestamp"),
    (_with("created", '"2024-06-19T10:53:26Z"'), "bad_timestamp"),
    (_with("created", '"2024-06-19T10:53:26+02:00"'), "bad_timestamp"),
    (_with("created", '"2024-02-30T10:53:26"'), "bad_timestamp"),
    (_with("created", '"2024-06-19T24:00"'), "bad_timestamp"),
]


def test_report_reasons(spark):
    df = spark.createDataFrame([(i, i, v) for i, (v, _) in enumerate(CASES)],
                               "partition int, offset bigint, value string")
    got = {r["offset"]: r["reason"] for r in messages.decode_reports(df).select("offset", "reason").collect()}
    assert [got[i] for i in range(len(CASES))] == [reason for _, reason in CASES]


def test_valid_plus_rejects_is_input_and_strict_raises(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/odd/report_feed.parquet")
    n = feed.count()
    good = messages.valid_reports(feed).count()
    bad = messages.report_rejects(feed).count()
    assert good + bad == n and bad > 0
    with pytest.raises(Exception, match="undecodable report message"):
        messages.strict_reports(feed).count()


def test_decoded_values(spark):
    df = spark.createDataFrame([(CASES[7][0],), (CASES[8][0],), (CASES[3][0],)], "value string")
    rows = messages.valid_reports(df).collect()
    assert rows[0]["created"] == dt.datetime(2024, 6, 19, 10, 53, 26, 123456)
    assert rows[1]["id"] == "1234567890"
    assert rows[2]["latitude"] == pytest.approx(0.0005, rel=1e-6)


def test_one_parse_per_decoder(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/report_feed.parquet")
    out = alerts.build_alerts(messages.valid_reports(feed))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_report_round_trip(spark, data_dir):
    lake = report_lake(spark, f"{data_dir}/odd")
    back = messages.valid_reports(messages.encode_reports(lake))
    assert back.exceptAll(lake).count() == 0 and lake.exceptAll(back).count() == 0
    assert messages.report_rejects(messages.encode_reports(lake)).count() == 0


def test_alert_round_trip(spark, data_dir):
    built = alerts.build_alerts(report_lake(spark, f"{data_dir}/odd"))
    back = messages.valid_alerts(messages.encode_alerts(built))
    assert back.exceptAll(built).count() == 0 and built.exceptAll(back).count() == 0


TIMES = [
    ("2024-06-19 10:53:26.819089", "2024-06-19T10:53:26.819089"),
    ("2024-06-19 10:53:26.819000", "2024-06-19T10:53:26.819"),
    ("2024-06-19 10:53:26.100000", "2024-06-19T10:53:26.100"),
    ("2024-06-19 10:00:00.000100", "2024-06-19T10:00:00.000100"),
    ("2024-06-19 10:00:00.001000", "2024-06-19T10:00:00.001"),
    ("2024-06-19 10:53:26", "2024-06-19T10:53:26"),
    ("2024-06-19 10:53:00", "2024-06-19T10:53"),
    ("2024-06-19 00:00:00", "2024-06-19T00:00"),
    ("2024-03-31 02:30:00", "2024-03-31T02:30"),
]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris"])
def test_local_datetime_text(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIMES], "s string").select(
            F.col("s").cast("timestamp_ntz").alias("t"))
        got = [r[0] for r in df.select(local_datetime_text("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [text for _, text in TIMES]


def test_sentence_for_small_coordinates(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 19, 10, 53), 0.0005, -180.0, 4, 1)],
                               "created timestamp_ntz, latitude float, longitude float, d int, s int")
    got = df.select(alert_sentence("created", "latitude", "longitude", "d", "s")).first()[0]
    assert got == ("Drone detected an event at 2024-06-19T10:53, coordinates 5.0E-4, -180.0 "
                   "with danger level 4 and 1 survivors.")


def test_alert_reasons(spark):
    ok = ('{"timestamp":"2024-01-01T00:06:29.165275","dangerLevel":3,"survivors":17,"latitude":-36.25,'
          '"longitude":14.25,"message":"Drone detected an event at 2024-01-01T00:06:29.165275, coordinates '
          '-36.25, 14.25 with danger level 3 and 17 survivors."}')
    # Made-up alert messages: a valid one and faulty variants.
    cases = [(ok, None), (ok.replace('"dangerLevel"', '"danger_level"'), "missing_field"),
             (ok[:50], "malformed"), (ok.replace("T00:06", " 00:06", 1), "bad_timestamp"),
             (None, "missing_field"), (ok.replace('"message":"Drone', '"message":7, "x":"Drone'), "malformed")]
    df = spark.createDataFrame([(i, i, v) for i, (v, _) in enumerate(cases)],
                               "partition int, offset bigint, value string")
    got = {r["offset"]: r["reason"] for r in messages.decode_alerts(df).collect()}
    assert [got[i] for i in range(len(cases))] == [r for _, r in cases]
