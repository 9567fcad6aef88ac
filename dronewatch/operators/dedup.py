"""Duplicates and current versions of reports.

Every step here is a hash aggregate with a map-side partial step. A hot
id (one drone that never renews its id can key a tenth of all rows) is
reduced to one partial row per task before the shuffle, so no single task
ever receives that id's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dronewatch.functions.text import ntz_micros
from dronewatch.schemas import REPORT_COLUMNS


def exact_duplicates(reports: DataFrame) -> DataFrame:
    """Full rows stored two or more times, with `copies`."""
    return (reports.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def duplicate_ids(reports: DataFrame) -> DataFrame:
    """Ids on two or more rows: row_count, and distinct_rows (different full rows)."""
    per_row = reports.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("id").agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("row_count") >= 2))


def _lake_rank() -> Column:
    """Ascending sort key: the smallest key is the current version of an id.

    Greatest created, then greatest survivors, then greatest danger_level,
    then smallest event_type, latitude and longitude.
    """
    return F.struct(
        (-F.col("_created_us")).alias("k1"),
        (-F.col("survivors").cast("long")).alias("k2"),
        (-F.col("danger_level").cast("long")).alias("k3"),
        F.col("event_type").alias("k4"),
        F.col("latitude").alias("k5"),
        F.col("longitude").alias("k6"),
    )


def _with_created_us(df: DataFrame) -> DataFrame:
    return df.withColumn("_created_us", ntz_micros("created"))


def latest_per_id(reports: DataFrame) -> DataFrame:
    """One row per id: the latest by created, with a full tie-break.

    Implemented as min(struct(sort key, row)) per id, which Spark computes
    partially in every task; identical copies collapse to one row.
    """
    r = _with_created_us(reports)
    best = r.groupBy("id").agg(F.min(F.struct(_lake_rank().alias("k"), F.struct(*REPORT_COLUMNS).alias("row")))
                               .alias("m"))
    return best.select("m.row.*")


def upsert_latest(lake: DataFrame, feed_reports: DataFrame) -> DataFrame:
    """Merge decoded feed reports into the lake by id, keeping the latest version.

    `feed_reports` carries partition and offset. On equal created a feed row
    beats a lake row; among feed rows the greatest (partition, offset) wins;
    among lake rows the tie-break of latest_per_id applies.
    """
    lake_c = _with_created_us(lake).select(
        "id", F.struct(
            (-F.col("_created_us")).alias("k1"), F.lit(1).alias("k2"),
            F.lit(0).cast("long").alias("k3"), F.lit(0).cast("long").alias("k4"),
            _lake_rank().alias("k5")).alias("k"),
        F.struct(*REPORT_COLUMNS).alias("row"))
    feed_c = _with_created_us(feed_reports).select(
        "id", F.struct(
            (-F.col("_created_us")).alias("k1"), F.lit(0).alias("k2"),
            (-F.col("partition").cast("long")).alias("k3"), (-F.col("offset")).alias("k4"),
            F.lit(None).cast(_lake_rank_type()).alias("k5")).alias("k"),
        F.struct(*REPORT_COLUMNS).alias("row"))
    both = lake_c.unionByName(feed_c)
    return both.groupBy("id").agg(F.min(F.struct("k", "row")).alias("m")).select("m.row.*")


def _lake_rank_type() -> str:
    return ("struct<k1:bigint,k2:bigint,k3:bigint,k4:string,k5:float,k6:float>")
