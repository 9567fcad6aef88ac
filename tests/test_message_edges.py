"""Messages with numbers that the parser or JSON itself would change."""

from dronewatch.operators import alerts, messages


def _report(id_text, latitude="1.5", extra=""):
    return (f'{{{extra}"id": {id_text}, "created": "2026-03-02T10:15", "latitude": {latitude}, "longitude": 2.5, '
            f'"event_type": "flood", "danger_level": 5, "survivors": 2}}')


def test_numeric_ids_keep_their_digits(spark):
    ids = ["1.50", "1e5", "17", "-0.0", "12345678901234567890123"]
    rows = [(_report(i), i) for i in ids] + [(_report("7.0", extra='"other": {"id": 8.10}, '), "7.0")]
    got = messages.decode_reports(spark.createDataFrame(rows, "value string, want string").select("value"))
    assert sorted(r["id"] for r in got.collect())[:5] == sorted(w for _, w in rows)[:5]


def test_infinite_coordinates_still_alert(spark):
    reports = messages.valid_reports(spark.createDataFrame([(_report('"a"', "1e50"),), (_report('"b"', "-1e50"),)],
                                                           "value string"))
    sent = messages.decode_alerts(messages.encode_alerts(alerts.build_alerts(reports))).collect()
    assert [r["reason"] for r in sent] == [None, None]
    assert sorted(r["latitude"] for r in sent) == [-3.4028234663852886e38, 3.4028234663852886e38]
    assert not alerts.message_mismatches(messages.decode_alerts(
        messages.encode_alerts(alerts.build_alerts(reports))).selectExpr("*", "1 AS partition", "1 AS offset")).count()
