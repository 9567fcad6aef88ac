"""Exact quantiles per group, without sorting or gathering a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dronewatch.sources.workdir import new_run_folder

BUCKETS = 4096


def exact_quantile(values: DataFrame, group: str, value: str, percent: int) -> DataFrame:
    """(group, value): the smallest value of each group that at least `percent` % of its rows do not exceed.

    `value` holds whole numbers. Each pass counts the values of every group in equal ranges, finds the range
    with the wanted row and goes on with that range alone, from its least to its greatest value, until those
    are equal. Ranges shrink by BUCKETS times a pass, so six passes settle any 64-bit numbers. Rows with a null
    value are left out. `values` is read once per pass: hand in a stored table.
    """
    spark = values.sparkSession
    rows = values.select(F.col(group).alias("g"), F.col(value).alias("v")).where("v IS NOT NULL")
    ranges = rows.groupBy("g").agg(F.min("v").alias("low"), F.max("v").alias("high"),
                                   F.ceil(F.count(F.lit(1)) * percent / 100).alias("rank"))
    upto = Window.partitionBy("g").orderBy("bucket")
    while True:
        path = new_run_folder(spark, "quantile_ranges")
        ranges.write.parquet(path)
        ranges = spark.read.parquet(path)
        open_ranges = ranges.where("low < high")
        if open_ranges.isEmpty():
            return ranges.select(F.col("g").alias(group), F.col("low").alias(value))
        width = F.floor((F.col("high") - F.col("low")) / BUCKETS) + 1
        counted = (rows.join(open_ranges.withColumnRenamed("g", "_g"), F.col("g").eqNullSafe(F.col("_g")))
                   .where("v BETWEEN low AND high")
                   .groupBy("g", "rank", F.floor((F.col("v") - F.col("low")) / width).alias("bucket"))
                   .agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count(F.lit(1)).alias("n"))
                   .withColumn("upto", F.sum("n").over(upto)))
        found = counted.where("upto >= rank AND upto - n < rank").select(
            "g", "low", "high", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"))
        ranges = ranges.where("low = high").unionByName(found)
