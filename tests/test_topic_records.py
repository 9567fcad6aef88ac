"""Records of folder topics: positions, order, appending and reading them back."""

from datetime import datetime, timedelta

import pytest

from dronewatch.operators import feed, messages
from dronewatch.plans import archive_jobs
from dronewatch.sources.tables import report_lake
from dronewatch.sources.topics import read_topic, write_topic


def check_positions(records, partitions):
    """Offsets without gap or repeat, times that never fall, one partition per key."""
    placed, keys = {}, {}
    for r in records:
        placed.setdefault(r.partition, {})[r.offset] = r
        if r.key is not None:
            assert keys.setdefault(r.key, r.partition) == r.partition
    assert set(placed) <= set(range(partitions)) and sum(map(len, placed.values())) == len(records)
    for rows in placed.values():
        assert sorted(rows) == list(range(len(rows)))
        times = [rows[i].timestamp for i in range(len(rows))]
        assert times == sorted(times)
    return placed


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_replayed_archive(spark, data_dir, size):
    lake = report_lake(spark, f"{data_dir}/{size}")
    replay = archive_jobs.archive_replay_to_topic(spark, f"{data_dir}/{size}")
    decoded = messages.valid_reports(replay, extra=("partition", "offset"))
    assert {r.topic for r in replay.select("topic").distinct().collect()} == {"drone-reports"}
    check_positions(replay.collect(), 8)
    again = decoded.select(*lake.columns)
    assert again.exceptAll(lake).count() == 0 and lake.exceptAll(again).count() == 0
    latest = {}
    for r in decoded.orderBy("partition", "offset").select("id", "created").collect():
        assert latest.get(r.id, r.created) <= r.created
        latest[r.id] = r.created


def test_a_replay_resumes_from_commits(spark, data_dir):
    replay = archive_jobs.archive_replay_to_topic(spark, f"{data_dir}/odd")
    ends = {r.partition: r["count"] for r in replay.groupBy("partition").count().collect()}
    commits = spark.createDataFrame([("alerting", "drone-reports", p, n - 2, datetime(2026, 1, 1)) for p, n in ends.items()],
                                    "group_id string, topic string, partition int, committed_offset long, commit_time timestamp")
    unread = feed.resume_positions(replay, commits, "alerting", "drone-reports")
    assert {(r.partition, r.offset) for r in unread.collect()} == {(p, n - i) for p, n in ends.items() for i in (1, 2)}


def test_appending_goes_on_from_the_last_offset(spark, tmp_path):
    start = datetime(2026, 1, 1)
    # A hot key with a third of all messages, messages without a key, and one without text.
    rows = [("hot" if i % 3 == 0 else None if i % 3 == 1 else f"k{i}", f"m{i}" if i else None, start + timedelta(minutes=-i % 700))
            for i in range(900)]
    df = spark.createDataFrame(rows, "key string, value string, at timestamp_ntz").repartition(5)
    path = f"{tmp_path}/topic"
    write_topic(df, path, name="t", partitions=4, order_by="at")
    first = check_positions(read_topic(spark, path).collect(), 4)
    when = {v: t for _, v, t in rows}
    for held in first.values():
        times = [when[held[i].value] for i in range(len(held))]
        assert times == sorted(times)
    write_topic(df.limit(0), path, partitions=4)
    write_topic(df, path, name="t", partitions=4)
    records = read_topic(spark, path).collect()
    second = check_positions(records, 4)
    assert len(records) == 1800 and all(second[p][i] == r for p, held in first.items() for i, r in held.items())
    assert read_topic(spark, path).where("key IS NULL").select("partition").distinct().count() == 4
