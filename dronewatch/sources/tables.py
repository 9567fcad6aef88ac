"""The five tables of a drone-report system, stored as Parquet under one folder.

A table named NAME lives at ``<root>/NAME.parquet``, either a single file
or a folder of Parquet files; both are read alike.

* report_feed: records of the report topic (topic, partition, offset,
  timestamp, key, value);
* report_lake: the archive of typed reports;
* alert_feed: records of the alert topic;
* consumer_commits: committed read positions of the consumer groups;
* alert_trace: alerts sent by a job that also names the report behind each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dronewatch.schemas import COMMIT, MESSAGE, REPORT, TRACED_ALERT

REPORT_FEED = "report_feed"
REPORT_LAKE = "report_lake"
ALERT_FEED = "alert_feed"
CONSUMER_COMMITS = "consumer_commits"
ALERT_TRACE = "alert_trace"

SCHEMAS = {REPORT_FEED: MESSAGE, ALERT_FEED: MESSAGE, REPORT_LAKE: REPORT, CONSUMER_COMMITS: COMMIT,
           ALERT_TRACE: TRACED_ALERT}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """Pattern that matches the table once, whether it is one file or a folder of files.

    A stream takes a plain path for a folder; a pattern may also name a single file.
    """
    return table_path(root, name)[:-1] + "[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read with the table's declared schema (no footer inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a streaming source: each new file is a new batch of records."""
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(table_glob(root, name))


def report_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REPORT_FEED)


def report_lake(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REPORT_LAKE)


def alert_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ALERT_FEED)


def consumer_commits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CONSUMER_COMMITS)


def alert_trace(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ALERT_TRACE)
