"""What the archive holds about the surroundings of each alert: a join by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dronewatch.functions.rules import position_in_range, raises_alert
from dronewatch.operators.geo import CellGrid, haversine_km

#: A cell is crowded with one in so many of all reports or more, so there are at most that many crowded cells.
CROWDED_SHARE = 1000


def crowded_cells(placed: DataFrame, total: int, share: int = CROWDED_SHARE) -> DataFrame:
    """(cell, parts): cells with 1/share of all reports or more, and in how many parts to join them."""
    least = max(2.0, total / share)
    return (placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
            .select("cell", F.ceil(F.col("n") / least).cast("int").alias("parts")))


def site_history(alerts: DataFrame, reports: DataFrame, radius_km: float = 25.0, share: int = CROWDED_SHARE) -> DataFrame:
    """Per alert (partition, offset): earlier reports within radius_km, how many raise an alert, nearest and latest.

    Reports lie in cells of a grid; an alert is sent to the few cells that its circle meets and compared there.
    The reports of a crowded cell are dealt to several parts, and alerts go to all parts, so no task meets all
    reports of one place. Counts are added up before they are shuffled.

    An alert whose position is out of range is near nothing, and so is such a report. Repeated records of an
    alert count once, repeated reports each time.
    """
    grid = CellGrid(radius_km)
    latitude, longitude = (F.col(c).cast("double") for c in ("latitude", "longitude"))
    placed = reports.where(position_in_range()).select(
        grid.cell(latitude, longitude).alias("cell"), latitude.alias("r_lat"), longitude.alias("r_lon"), "created",
        raises_alert().alias("raises"), F.monotonically_increasing_id().alias("number"))
    crowded = F.broadcast(crowded_cells(placed, reports.count(), share))
    dealt = placed.join(crowded, "cell", "left").withColumn(
        "part", F.pmod("number", F.coalesce("parts", F.lit(1))).cast("int")).drop("parts", "number")
    # An alert without a place keeps one row, in a cell that no report has.
    around = F.when(position_in_range(), grid.cells_around(latitude, longitude)).otherwise(F.array(-1 - F.abs("offset")))
    sent = (alerts.dropDuplicates(["partition", "offset"])
            .select("partition", "offset", "timestamp", latitude.alias("a_lat"), longitude.alias("a_lon"),
                    F.explode(around).alias("cell"))
            .join(crowded, "cell", "left")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).drop("parts"))
    distance = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("r_lat"), F.col("r_lon"))
    near = ((sent["cell"] == dealt["cell"]) & (sent["part"] == dealt["part"]) & (F.col("created") < F.col("timestamp"))
            & (F.abs(F.col("a_lat") - F.col("r_lat")) <= grid.degrees) & (distance <= radius_km))
    return sent.join(dealt, near, "left").groupBy("partition", "offset").agg(
        F.count("created").alias("report_count"), F.count_if("raises").alias("alert_count"),
        F.min(F.when(F.col("r_lat").isNotNull(), distance)).alias("nearest_km"), F.max("created").alias("last_created"))
