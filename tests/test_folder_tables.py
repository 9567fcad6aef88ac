"""Tables stored as folders of several files, and messages at the edges of the decoding rules."""

import datetime as dt
import json

import pytest

from dronewatch.operators import messages
from dronewatch.operators.approx import heavy_keys
from dronewatch.schemas import MESSAGE
from dronewatch.sources import lake, tables
from dronewatch.streaming import jobs


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("folders"))
    for name in tables.SCHEMAS:
        one = tables.read_table(spark, f"{data_dir}/sf0.001", name)
        one.repartition(3).write.parquet(tables.table_path(root, name))
    return root


@pytest.mark.parametrize("name", sorted(tables.SCHEMAS))
def test_a_folder_holds_the_same_rows_as_a_file(spark, data_dir, folders, name):
    one, many = (tables.read_table(spark, r, name) for r in (f"{data_dir}/sf0.001", folders))
    assert one.count() == many.count() and one.exceptAll(many).count() == 0


def test_a_stream_reads_each_record_once(spark, data_dir, folders, tmp_path):
    for i, root in enumerate((f"{data_dir}/sf0.001", folders)):
        out = str(tmp_path / str(i))
        (tables.stream_table(spark, root, "report_feed").writeStream.format("parquet")
         .option("checkpointLocation", f"{out}-state").trigger(availableNow=True).start(out).awaitTermination())
        assert spark.read.parquet(out).count() == tables.report_feed(spark, root).count()


def _record(i, created="2026-03-02T10:15", offset=None):
    # A report made up for the test.
    value = {"id": f"r{i}", "created": created, "latitude": 1.5, "longitude": 2.5, "event_type": "flood",
             "danger_level": 1, "survivors": 0}
    return ("t", None if offset is None else 0, offset, dt.datetime(2026, 3, 2), None, json.dumps(value))


def test_a_time_followed_by_a_newline_is_rejected(spark):
    df = spark.createDataFrame([_record(1), _record(2, "2026-03-02T10:15\n")], MESSAGE)
    assert [r.id for r in messages.valid_reports(df).collect()] == ["r1"]


def test_records_without_a_position_are_all_archived(spark, tmp_path):
    rows = [_record(i) for i in range(5)] + [_record(7, offset=3)] * 2
    spark.createDataFrame(rows, MESSAGE).write.parquet(f"{tmp_path}/topic")
    stream = spark.readStream.schema(MESSAGE).parquet(f"{tmp_path}/topic")
    jobs.await_all(jobs.archive_positions_once(stream, f"{tmp_path}/lake", f"{tmp_path}/bad", f"{tmp_path}/state",
                                               trigger=jobs.AVAILABLE_NOW))
    assert sorted(r.id for r in spark.read.parquet(f"{tmp_path}/lake").collect()) == ["r0", "r1", "r2", "r3", "r4", "r7"]


def test_a_position_beyond_any_cell_has_none(spark, data_dir):
    one = tables.report_lake(spark, f"{data_dir}/sf0.001").limit(1).selectExpr(
        "id", "created", "float(1e30) AS latitude", "float(15) AS longitude", "event_type", "danger_level", "survivors")
    row = lake.with_day_cell(one).first()
    assert row.cell_lat is None and row.cell_lon == 10


def test_heavy_keys_refuses_an_unbounded_candidate_list(spark):
    with pytest.raises(ValueError):
        heavy_keys(spark.createDataFrame([], "key string"), min_share=0.01, capacity=50)
