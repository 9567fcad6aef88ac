"""Statistics that can be added up: kept per event type as whole numbers, brought up to date with new reports only.

Counts, sums and sums of squares are exact, so any portions in any order give the same figures as all reports at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("danger_level", "survivors")
WHOLE = "decimal(38,0)"

SCHEMA = "event_type string, n bigint, " + ", ".join(
    f"{m}_sum {WHOLE}, {m}_squares {WHOLE}, {m}_min int, {m}_max int" for m in MEASURES)


def type_moments(reports: DataFrame) -> DataFrame:
    """Count, sums, sums of squares and extremes of the reports of each event type."""
    sums = []
    for m in MEASURES:
        x = F.col(m).cast("decimal(10,0)")
        sums += [F.sum(x).cast(WHOLE).alias(f"{m}_sum"), F.sum(x * x).cast(WHOLE).alias(f"{m}_squares"),
                 F.min(m).alias(f"{m}_min"), F.max(m).alias(f"{m}_max")]
    return reports.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"), *sums)


def _added_up() -> list[Column]:
    sums = [F.coalesce(F.sum("n"), F.lit(0)).alias("n")]
    for m in MEASURES:
        sums += [F.sum(f"{m}_sum").cast(WHOLE).alias(f"{m}_sum"), F.sum(f"{m}_squares").cast(WHOLE).alias(f"{m}_squares"),
                 F.min(f"{m}_min").alias(f"{m}_min"), F.max(f"{m}_max").alias(f"{m}_max")]
    return sums


def add_moments(first: DataFrame, second: DataFrame) -> DataFrame:
    """The moments of two sets of reports together."""
    return first.unionByName(second).groupBy("event_type").agg(*_added_up())


def _deviation(m: str) -> Column:
    """Sample standard deviation; null for one report.

    Squares are taken from the whole number just below the mean, so that no large numbers of nearly equal size
    are subtracted after rounding.
    """
    n, total = F.col("n").cast("decimal(20,0)"), F.col(f"{m}_sum")
    near = F.floor(total / n).cast("decimal(11,0)")
    rest = (total - (near * n).cast(WHOLE)).cast("double")
    squares = (F.col(f"{m}_squares") - (near * total.cast("decimal(26,0)")).cast(WHOLE) * 2
               + (near * near * n.cast("decimal(15,0)")).cast(WHOLE)).cast("double")
    return F.when(F.col("n") > 1, F.sqrt(F.greatest(F.lit(0.0), squares - rest * rest / F.col("n")) / (F.col("n") - 1)))


def statistics(moments: DataFrame) -> DataFrame:
    """A row per event type, and one for all reports together (is_total, with event_type '')."""
    total = moments.agg(*_added_up()).select(F.lit(True).alias("is_total"), F.lit("").alias("event_type"), "*")
    rows = total.unionByName(moments.withColumn("is_total", F.lit(False)))
    figures = []
    for m in MEASURES:
        figures += [F.try_divide(F.col(f"{m}_sum").cast("double"), F.col("n").cast("double")).alias(f"avg_{m}"),
                    _deviation(m).alias(f"stddev_{m}"), F.col(f"{m}_min").alias(f"min_{m}"), F.col(f"{m}_max").alias(f"max_{m}")]
    return rows.select("is_total", "event_type", F.col("n").alias("report_count"),
                       F.col("survivors_sum").cast("bigint").alias("total_survivors"), *figures)
