"""Archive, quarantine and alerts from one reading of the report stream.

One query decodes each message once and appends it to one table, in a folder
per outcome. A micro-batch is committed to the table as a whole, so at any
moment the lake and the quarantine hold the same records of the topic, and no
record is in neither. A second query publishes the alerts; it reads the stored
reports, not the messages, and goes on from them after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dronewatch.functions.rules import raises_alert
from dronewatch.operators import messages
from dronewatch.operators.alerts import build_alerts
from dronewatch.schemas import REJECT_COLUMNS, REPORT, REPORT_COLUMNS
from dronewatch.sources.workdir import make_folder
from dronewatch.streaming.jobs import ARCHIVE_EVERY_5S, AVAILABLE_NOW, file_query

REJECTED, ALERTED, ARCHIVED = "rejected", "alerted", "archived"

#: A record of the table: its place on the topic, the report if it is one, else the message and what is wrong with it.
OUTCOME = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), *REPORT.fields,
    T.StructField("value", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("outcome", T.StringType())])


def outcomes(records: DataFrame) -> DataFrame:
    """Each message with what became of it; only rejected ones keep their text."""
    bad = F.col("reason").isNotNull()
    outcome = F.when(bad, REJECTED).when(raises_alert(), ALERTED).otherwise(ARCHIVED)
    return messages.decode_reports(records).select(
        "partition", "offset", *[F.when(~bad, F.col(c)).alias(c) for c in REPORT_COLUMNS],
        F.when(bad, F.col("value")).alias("value"), "reason", outcome.alias("outcome"))


def store_outcomes(records: DataFrame, path: str, checkpoint: str, trigger: dict = ARCHIVE_EVERY_5S) -> StreamingQuery:
    """Append every message of a report stream to the table under `path`."""
    return (outcomes(records).writeStream.format("parquet").partitionBy("outcome")
            .option("checkpointLocation", checkpoint).trigger(**trigger).start(path))


def publish_stored_alerts(spark: SparkSession, path: str, alert_topic_path: str, checkpoint: str,
                          trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Publish an alert for each stored report that raises one, as unkeyed compact JSON."""
    make_folder(spark, path)
    stored = spark.readStream.schema(OUTCOME).parquet(path).where(F.col("outcome") == ALERTED)
    return file_query(messages.encode_alerts(build_alerts(stored.select(*REPORT_COLUMNS))), alert_topic_path,
                      checkpoint, trigger)


def read_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """The table of all messages; the folder must exist."""
    return spark.read.schema(OUTCOME).parquet(path)


def archived_reports(spark: SparkSession, path: str) -> DataFrame:
    """The lake: every valid report. The folder of rejected messages is not read."""
    return read_outcomes(spark, path).where(F.col("outcome").isin(ALERTED, ARCHIVED)).select(*REPORT_COLUMNS)


def quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected messages with their reason."""
    return read_outcomes(spark, path).where(F.col("outcome") == REJECTED).select(*REJECT_COLUMNS)


def ledger(stored: DataFrame) -> DataFrame:
    """One row per topic position: what became of its record, and how many copies of it the stream delivered."""
    return (stored.groupBy("partition", "offset")
            .agg(F.min("outcome").alias("outcome"), F.count(F.lit(1)).alias("copies")))
