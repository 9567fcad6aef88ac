"""A lake that is archived into, appended to and compacted in turn holds every row once."""

from pyspark.sql import functions as F

from dronewatch.operators import messages
from dronewatch.sources import live_lake
from dronewatch.sources.tables import report_feed, report_lake
from dronewatch.sources.topics import stream_topic
from dronewatch.sources.workdir import new_run_folder
from dronewatch.streaming import jobs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_archive_append_and_compact_in_turn(spark, data_dir):
    run = new_run_folder(spark, "test_live_lake")
    lake, topic = f"{run}/lake", f"{run}/topic"
    feed, old = report_feed(spark, f"{data_dir}/odd"), report_lake(spark, f"{data_dir}/odd")
    live_lake.create(spark, "test_live", lake)
    live_lake.compact(spark, "test_live", lake)
    assert spark.table("test_live").count() == 0

    def deliver(third, checkpoint=f"{run}/checkpoint"):
        feed.filter(F.col("partition") % 3 == third).write.mode("append").parquet(topic)
        drain(checkpoint)

    def drain(checkpoint=f"{run}/checkpoint"):
        jobs.await_all(live_lake.archive(stream_topic(spark, topic), "test_live", lake, checkpoint,
                                         jobs.AVAILABLE_NOW))

    deliver(0)
    live_lake.compact(spark, "test_live", lake)
    # As after a failure before the batch was committed: it runs again under its number and adds nothing.
    drain(f"{run}/lost_checkpoint")
    live_lake.append(old, "test_live", lake)
    deliver(1)
    some = messages.valid_reports(feed.filter(F.col("partition") % 3 < 2)).unionByName(old)
    assert _same(spark.table("test_live"), some)
    live_lake.compact(spark, "test_live", lake)
    assert _same(spark.table("test_live"), some)
    deliver(2)
    want = messages.valid_reports(feed).unionByName(old)
    assert _same(spark.table("test_live"), want)
    for _ in range(2):
        live_lake.compact(spark, "test_live", lake)
        assert _same(spark.table("test_live"), want)
    rejects = spark.read.parquet(f"{lake}/rejects")
    assert rejects.drop("part").exceptAll(messages.report_rejects(feed)).count() == 0
    assert rejects.count() == messages.report_rejects(feed).count()
