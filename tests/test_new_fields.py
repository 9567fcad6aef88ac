"""Reports with the fields of newer drones in one lake with older reports."""

import json

from dronewatch.operators import messages
from dronewatch.schemas import REPORT, REPORT_COLUMNS
from dronewatch.sources import lake
from dronewatch.sources.tables import report_feed, report_lake
from dronewatch.sources.workdir import new_run_folder

# A made-up report without its closing brace.
HEAD = ('{"id":"a","created":"2026-01-01T10:00","latitude":1,"longitude":2,"event_type":"flood","danger_level":1,'
        '"survivors":2')


def extras(spark, tails):
    run = new_run_folder(spark, "test_new_fields")
    rows = spark.createDataFrame([(0, i, HEAD + tail) for i, tail in enumerate(tails)], "partition int, offset long, value string")
    lake.append_extended(rows.coalesce(1), f"{run}/lake", f"{run}/rejects")
    assert spark.read.parquet(f"{run}/rejects").count() == 0
    return [tuple(r)[7:] for r in lake.scan_extended(spark, f"{run}/lake").collect()]


def test_values_and_wrong_types(spark):
    long = "Ünï " * 50_000
    cases = {
        "}": (None, None, None),
        ',"battery":4.35,"fw":" V1 ","note":"\\u00e9\\n\\"q\\""}': (4.35, " V1 ", 'é\n"q"'),
        ',"battery":0.30000000000000004,"fw":"","note":null}': (0.30000000000000004, "", None),
        ',"battery":"5","fw":12,"note":["a"]}': (None, None, None),
        ',"battery":true,"fw":{"a":1,"a":2},"note":"n"}': (None, None, "n"),
        ',"Battery":5,"FW":"x","Note":"y"}': (None, None, None),
        ',"battery":123456789012345678901234567890}': (1.2345678901234568e+29, None, None),
        f',"note":{json.dumps(long, ensure_ascii=False)}}}': (None, None, long),
    }
    assert sorted(extras(spark, list(cases)), key=repr) == sorted(cases.values(), key=repr)


def test_old_files_stay_and_all_rows_are_there(spark, data_dir):
    root = f"{data_dir}/odd"
    run = new_run_folder(spark, "test_new_fields")
    old, feed = report_lake(spark, root), report_feed(spark, root)
    old.write.parquet(f"{run}/lake")
    before = set(spark.read.schema(REPORT).parquet(f"{run}/lake").inputFiles())
    lake.append_extended(feed, f"{run}/lake", f"{run}/rejects")
    got = lake.scan_extended(spark, f"{run}/lake")
    assert before < set(got.inputFiles())
    want = old.unionByName(messages.valid_reports(feed))
    for read in (got.select(*REPORT_COLUMNS), lake.scan(spark, f"{run}/lake")):
        assert read.exceptAll(want).count() == 0 and want.exceptAll(read).count() == 0
    rejects = spark.read.parquet(f"{run}/rejects")
    assert rejects.count() == messages.report_rejects(feed).count()

    def extra(value):
        fields = json.JSONDecoder().raw_decode(value.lstrip())[0]
        battery, *texts = (fields.get(k) for k in ("battery", "fw", "note"))
        number = isinstance(battery, int | float) and not isinstance(battery, bool)
        return (float(battery) if number else None, *[t if isinstance(t, str) else None for t in texts])
    sent = [extra(r["value"]) for r in messages.decode_reports(feed).where("reason IS NULL").collect()]
    new = [tuple(r)[7:] for r in got.collect()]
    assert sorted(new, key=repr) == sorted(sent + [(None, None, None)] * old.count(), key=repr)
    assert any(any(r) for r in new)
