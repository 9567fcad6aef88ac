"""Rescue-base placement: k-means centres of alert positions on the sphere.

Positions are turned into 3-D unit vectors so that Euclidean k-means
measures chord distance on the globe (no seam at longitude 180). Spark
ML's KMeans (k-means|| start, Lloyd iterations) does the distributed
refinement; each base's position is the normalized mean vector of the
alerts it serves, computed by a Spark aggregate.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dronewatch.functions.rules import position_in_range, raises_alert


def _unit_vectors(df: DataFrame) -> DataFrame:
    lat, lon = F.radians(F.col("latitude").cast("double")), F.radians(F.col("longitude").cast("double"))
    return df.select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"),
                     F.sin(lat).alias("z"))


def alert_hotspots(reports: DataFrame, k: int = 8, max_iter: int = 50, seed: int = 7) -> DataFrame:
    """k bases: base, latitude, longitude of the centre, alert_count, total_survivors, mean_distance_km."""
    pts = _unit_vectors(reports.filter(raises_alert() & position_in_range()))
    feats = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features",
                   predictionCol="base").fit(feats)
    assigned = model.transform(feats)
    agg = assigned.groupBy("base").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.sum(F.col("survivors").cast("long")).alias("total_survivors"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"), F.avg("z").alias("mz"))
    norm = F.sqrt(F.col("mx") ** 2 + F.col("my") ** 2 + F.col("mz") ** 2)
    centres = agg.select(
        "base", F.degrees(F.asin(F.col("mz") / norm)).alias("latitude"),
        F.degrees(F.atan2(F.col("my"), F.col("mx"))).alias("longitude"), "alert_count", "total_survivors",
        "mx", "my", "mz")
    # Mean great-circle distance of the alerts to their base, from the same assignment.
    # There are k centres, so they are sent to the alerts and not the alerts to k tasks.
    dist = (assigned.join(F.broadcast(centres.select(
                "base", (F.col("mx") / norm).alias("cx"), (F.col("my") / norm).alias("cy"),
                (F.col("mz") / norm).alias("cz"))), "base")
            .groupBy("base").agg(F.avg(F.lit(6371.0) * F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                F.col("x") * F.col("cx") + F.col("y") * F.col("cy") + F.col("z") * F.col("cz")))))
                .alias("mean_distance_km")))
    return (centres.drop("mx", "my", "mz").join(dist, "base")
            .select(F.col("base").cast("int").alias("base"), "latitude", "longitude", "alert_count",
                    "total_survivors", "mean_distance_km"))
