"""Warnings about reports that still wait for their alert.

The state keeps, per report that needs an alert, when it and its first alert
came to the topics. Whether an alert is overdue also depends on how far the
report topic has got, so each micro-batch hands on the reports that still wait:
those of the last few minutes, not the whole stream.

The state holds one small row for every report that needs an alert or has one.
On a cluster, keep it in the RocksDB state store.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dronewatch.functions.rules import raises_alert
from dronewatch.operators.messages import decode_reports
from dronewatch.streaming.jobs import AVAILABLE_NOW

KEYS = ["partition", "offset"]
WAITING = "partition int, offset bigint, due bigint"


def waits(records: DataFrame, trace: DataFrame) -> DataFrame:
    """Per report position: when the report and its first alert came, and when this job first and last read of it.

    All times are microseconds. Reports that need no alert share one row, without a position; they only show how far
    the topic has got (`clock`).
    """
    needs = F.coalesce(F.col("reason").isNull() & raises_alert(), F.lit(False))
    at, none = F.unix_micros("timestamp"), F.lit(None).cast("bigint")
    reports = decode_reports(records).select(
        *[F.when(needs, F.col(c)).alias(c) for c in KEYS], F.when(needs, at).alias("reported"), none.alias("alerted"),
        at.alias("clock"))
    alerts = trace.where("report_partition IS NOT NULL AND report_offset IS NOT NULL").select(
        F.col("report_partition").alias("partition"), F.col("report_offset").alias("offset"), none.alias("reported"),
        at.alias("alerted"), none.alias("clock"))
    return (reports.unionByName(alerts).withColumn("now", F.current_timestamp()).groupBy(*KEYS)
            .agg(F.min("reported").alias("reported"), F.min("alerted").alias("alerted"), F.max("clock").alias("clock"),
                 F.min(F.when(F.col("reported").isNotNull(), F.col("now"))).alias("first_read"),
                 F.max("now").alias("last_read")))


def warn_overdue(records: DataFrame, trace: DataFrame, path: str, checkpoint: str, deadline_minutes: int = 10,
                 trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Write a warning as soon as the report topic has passed a report's deadline and no alert was sent by then.

    An alert that was sent in time but is read only after its warning withdraws it. A micro-batch that runs again
    after a stop writes the same files again.
    """
    def warn(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession

        def write(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(f"{path}/{name}/batch_id={batch_id}")

        waiting, passed = spark.createDataFrame([], WAITING), None
        if batch_id > 0:
            waiting = spark.read.schema(WAITING).parquet(f"{path}/waiting/batch_id={batch_id - 1}")
            passed = spark.read.schema("clock bigint").parquet(f"{path}/clock/batch_id={batch_id - 1}").first()["clock"]
        changed = changed.withColumn("due", F.col("reported") + deadline_minutes * 60_000_000).persist()
        try:
            clock = max((c for c in (passed, changed.agg(F.max("clock")).first()[0]) if c is not None), default=None)
            reports = changed.where("reported IS NOT NULL")
            late = F.col("alerted").isNull() | (F.col("alerted") > F.col("due"))
            judged = (F.col("first_read") < F.col("last_read")) & F.coalesce(F.col("due") <= F.lit(passed), F.lit(False))
            waiting = (waiting.join(reports, KEYS, "left_anti")
                       .unionByName(reports.where(late & ~judged).select(*KEYS, "due")).persist())
            overdue = F.coalesce(F.col("due") <= F.lit(clock), F.lit(False))
            write(waiting.where(overdue), "warnings")
            write(reports.where(~late & judged).select(*KEYS), "withdrawn")
            write(waiting.where(~overdue), "waiting")
            write(spark.createDataFrame([(clock,)], "clock bigint").coalesce(1), "clock")
            waiting.unpersist()
        finally:
            changed.unpersist()

    return (waits(records, trace).writeStream.outputMode("update").foreachBatch(warn)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_warnings(spark: SparkSession, path: str) -> DataFrame:
    """Warnings that stand: partition and offset of the report, and when its alert was due."""
    try:
        given = spark.read.schema(WAITING).parquet(f"{path}/warnings")
        withdrawn = spark.read.schema("partition int, offset bigint").parquet(f"{path}/withdrawn")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        given = withdrawn = spark.createDataFrame([], WAITING)
    return given.join(withdrawn, KEYS, "left_anti").select(*KEYS, F.timestamp_micros("due").alias("due_time"))
