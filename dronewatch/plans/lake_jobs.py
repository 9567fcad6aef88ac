"""Rewrites of the archive: layout by day and cell, merge of feed reports by id, and a clean copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dronewatch.operators import curation, dedup, messages
from dronewatch.sources import lake
from dronewatch.sources.tables import report_feed, report_lake
from dronewatch.sources.workdir import new_run_folder


def lake_layout_by_day_cell(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the archive partitioned by day and ten-degree cell; returns it read back.

    Readers filtering on day, cell_lat or cell_lon then only list and open
    the matching folders (partition pruning).
    """
    out = new_run_folder(spark, "lake_by_day_cell")
    lake.write_by_day_cell(report_lake(spark, root), out)
    return lake.read_by_day_cell(spark, out)


LAKE_LAYOUT_BY_DAY_CELL_SQL = """
SELECT *, CAST(created AS DATE) AS day,
       CASE WHEN isnan(latitude) THEN NULL ELSE (floor(latitude / 10) * 10)::INT END AS cell_lat,
       CASE WHEN isnan(longitude) THEN NULL ELSE (floor(longitude / 10) * 10)::INT END AS cell_lon
FROM report_lake
"""


def lake_upsert_from_feed(spark: SparkSession, root: str, table: str = "drone_lake_current") -> DataFrame:
    """Merge valid feed reports into the archive by id, keeping the latest version of each.

    The merged version is written as a new folder and the catalog table is
    switched to it in one step; undecodable feed messages go to a
    quarantine folder beside it.
    """
    run = new_run_folder(spark, "lake_upsert")
    feed = report_feed(spark, root)
    merged = dedup.upsert_latest(report_lake(spark, root),
                                 messages.valid_reports(feed, extra=("partition", "offset")))
    messages.report_rejects(feed).write.parquet(f"{run}/rejects")
    merged.write.parquet(f"{run}/lake")
    lake.register(spark, table, f"{run}/lake")
    return spark.table(table)


def lake_curated(spark: SparkSession, root: str) -> DataFrame:
    """Write a clean copy of the archive beside it, for statistics; unsound reports go to a quarantine folder."""
    run = new_run_folder(spark, "lake_curated")
    reports = report_lake(spark, root)
    curation.curated(reports).write.parquet(f"{run}/lake")
    curation.set_aside(reports).write.parquet(f"{run}/quarantine")
    return lake.scan(spark, f"{run}/lake")
