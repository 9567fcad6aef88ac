"""Which kinds of disaster follow which in the same area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dronewatch.functions.rules import position_in_range
from dronewatch.functions.text import ntz_micros
from dronewatch.operators.geo import CellGrid, haversine_km
from dronewatch.operators.site_history import CROWDED_SHARE, crowded_cells
from dronewatch.schemas import REPORT_COLUMNS
from dronewatch.sources.workdir import new_run_folder

MICROS_PER_HOUR = 3_600_000_000
#: A cell lasts so many times `hours`: longer cells mean fewer copies of reports, but more comparisons.
SLOT_SPANS = 2


def disaster_followups(reports: DataFrame, radius_km: float = 200.0, hours: int = 48, share: int = CROWDED_SHARE) -> DataFrame:
    """Per ordered pair of event types: how often a report of the second follows one of the first, and how soon.

    A report follows another if it was made later by at most `hours` and within `radius_km`. Repeated reports count
    once; those without a real position are left out.

    Each report lies in one cell of place and time, about as large as radius and `hours`, and is sent to the few cells
    around it that can hold reports it follows. The reports of a crowded cell are dealt to several parts. All that follow a
    report thus meet it in one task, which adds up its pairs; they are neither stored nor shuffled.
    """
    spark = reports.sparkSession
    grid, span = CellGrid(radius_km), hours * MICROS_PER_HOUR
    path = new_run_folder(spark, "followups")
    (reports.where(position_in_range()).select(*REPORT_COLUMNS).distinct()
     .select("event_type", F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"),
             ntz_micros("created").alias("at"), F.monotonically_increasing_id().alias("number")).write.parquet(path))
    stored = spark.read.parquet(path)  # so that every later step sees the same numbers

    cell = ["place", "slot"]

    def slot(at: Column) -> Column:
        return F.floor(at / (SLOT_SPANS * span))

    placed = stored.withColumns({"place": grid.cell(F.col("lat"), F.col("lon")), "slot": slot(F.col("at"))})
    crowded = F.broadcast(crowded_cells(placed.withColumn("cell", F.struct(*cell)), stored.count(), share)
                          .select("cell.*", "parts"))
    parts = F.coalesce("parts", F.lit(1))
    earlier = placed.join(crowded, cell, "left").select(
        *cell, F.pmod("number", parts).cast("int").alias("part"), F.col("event_type").alias("first_type"), "lat", "lon",
        "at", "number")
    later = (stored.withColumn("place", F.explode(grid.cells_around(F.col("lat"), F.col("lon"))))
             .withColumn("slot", F.explode(F.sequence(slot(F.col("at") - span), slot(F.col("at"))))).join(crowded, cell, "left")
             .select(*cell, F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.col("event_type").alias("next_type"),
                     F.col("lat").alias("next_lat"), F.col("lon").alias("next_lon"), F.col("at").alias("next_at")))
    gap = F.col("next_at") - F.col("at")
    follows = (gap > 0) & (gap <= span) & (F.abs(F.col("lat") - F.col("next_lat")) <= grid.degrees) & (
        haversine_km(F.col("lat"), F.col("lon"), F.col("next_lat"), F.col("next_lon")) <= radius_km)
    # Grouped by the keys of the join too, the pairs stay in the task that found them.
    per_report = (earlier.join(later, [*cell, "part"]).where(follows)
                  .groupBy(*cell, "part", "number", "first_type", "next_type")
                  .agg(F.count(F.lit(1)).alias("pairs"), F.sum(gap.cast("decimal(20,0)")).alias("micros")))
    pairs = per_report.groupBy("first_type", "next_type").agg(
        F.sum("pairs").alias("pair_count"), F.count(F.lit(1)).alias("followed_count"), F.sum("micros").alias("micros"))
    totals = stored.groupBy(F.col("event_type").alias("first_type")).agg(F.count(F.lit(1)).alias("reports"))
    return pairs.join(totals, "first_type").select(
        "first_type", "next_type", "pair_count", "followed_count",
        (F.col("followed_count") / F.col("reports")).alias("followed_share"),
        (F.col("micros").cast("double") / F.col("pair_count") / float(MICROS_PER_HOUR)).alias("avg_hours"))
