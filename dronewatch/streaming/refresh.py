"""Stored statistics of the archive that newly arrived reports are added to.

The archive is read once, for the first figures. Each micro-batch of new reports
then makes the next version from the last one and its own reports. A micro-batch
that runs again after a stop writes the same version again, so each record
counts once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dronewatch.operators import messages, moments
from dronewatch.streaming.jobs import AVAILABLE_NOW
from dronewatch.streaming.state_sink import latest_snapshot_id


def start_from(reports: DataFrame, path: str) -> None:
    """Store the figures of the archive under `path`, unless they are there already."""
    try:
        reports.sparkSession.read.parquet(f"{path}/started")
        return
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    moments.type_moments(reports).write.mode("overwrite").parquet(f"{path}/archive")
    # One small file, written last: without it the figures are taken anew.
    reports.sparkSession.range(1).coalesce(1).write.mode("overwrite").parquet(f"{path}/started")


def _version(spark: SparkSession, path: str, batch_id: int | None) -> DataFrame:
    """Figures after a micro-batch; those of the archive before the first."""
    none = batch_id is None or batch_id < 0
    return spark.read.schema(moments.SCHEMA).parquet(f"{path}/archive" if none else f"{path}/new/batch_id={batch_id}")


def add_new_reports(records: DataFrame, path: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Add the valid reports of a stream to the figures under `path`."""
    def add(batch: DataFrame, batch_id: int) -> None:
        new = moments.type_moments(messages.valid_reports(batch))
        (moments.add_moments(_version(batch.sparkSession, path, batch_id - 1), new)
         .write.mode("overwrite").parquet(f"{path}/new/batch_id={batch_id}"))

    return records.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def current_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Statistics of the archive and of all reports added since."""
    return moments.statistics(_version(spark, path, latest_snapshot_id(spark, f"{path}/new")))
