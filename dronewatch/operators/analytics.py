"""Statistics over a table of typed reports (the archive, or decoded feed rows).

All are exact. Each is one aggregate with a map-side partial step, so a
hot group (one event type or one id holding a large share of the rows)
sends one partial row per task through the shuffle, never its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dronewatch.functions.rules import (is_known_event_type, latitude_in_range,
                                        longitude_in_range, position_in_range, raises_alert)
from dronewatch.functions.cleanup import clean_event_type
from dronewatch.schemas import KNOWN_EVENT_TYPES, REPORT_COLUMNS
from dronewatch.sources.workdir import shared_root

#: Statistics of at most so many event types are broadcast.
BROADCAST_TYPES = 10_000

_STATS = ("count", "mean", "stddev", "min", "max")


def summary_aggregates(reports: DataFrame, columns=("danger_level", "survivors")) -> DataFrame:
    """One row: count, mean, sample deviation, min and max of every column, as doubles.

    A single aggregate computes all statistics, so a stream can keep it as
    state and a batch scans the data once.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).cast("double").alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    return reports.agg(*aggs)


def summary_rows(one: DataFrame, columns=("danger_level", "survivors")) -> DataFrame:
    """Turn the one-row aggregate into five rows (summary, column...) with stack()."""
    args = ", ".join(f"'{s}', " + ", ".join(f"`{c}__{s}`" for c in columns) for s in _STATS)
    return one.selectExpr(f"stack({len(_STATS)}, {args}) as (summary, {', '.join(columns)})")


def summary_stats(reports: DataFrame, columns=("danger_level", "survivors")) -> DataFrame:
    """Count, mean, sample deviation, min and max of `columns`, five rows as doubles."""
    return summary_rows(summary_aggregates(reports, columns), columns)


def alert_counts(reports: DataFrame) -> DataFrame:
    """One row: alert_count and non_alert_count."""
    p = raises_alert()
    return reports.agg(F.count_if(p).alias("alert_count"), F.count_if(~p).alias("non_alert_count"))


def with_alert_share(counts: DataFrame) -> DataFrame:
    """Adds alert_share = alert_count / all rows, null when there are none."""
    return counts.select("alert_count", "non_alert_count",
                         F.try_divide(F.col("alert_count").cast("double"),
                                      (F.col("alert_count") + F.col("non_alert_count")).cast("double"))
                         .alias("alert_share"))


def event_type_counts(reports: DataFrame) -> DataFrame:
    return reports.groupBy("event_type").agg(F.count(F.lit(1)).alias("report_count"))


def avg_danger_by_type(reports: DataFrame) -> DataFrame:
    return reports.groupBy("event_type").agg(F.avg(F.col("danger_level").cast("double")).alias("avg_danger_level"))


def total_survivors(reports: DataFrame) -> DataFrame:
    return reports.agg(F.sum(F.col("survivors").cast("long")).alias("total_survivors"))


def avg_survivors(reports: DataFrame) -> DataFrame:
    return reports.agg(F.avg(F.col("survivors").cast("double")).alias("avg_survivors"))


def alert_share(reports: DataFrame) -> DataFrame:
    """alert_count, non_alert_count and alert_share (null with no rows)."""
    return with_alert_share(alert_counts(reports))


def alert_share_by_type(reports: DataFrame) -> DataFrame:
    return (reports.groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("report_count"), F.count_if(raises_alert()).alias("alert_count"))
            .withColumn("alert_share", F.col("alert_count") / F.col("report_count")))


def _first_by(df: DataFrame, value: str, label: str = "event_type") -> DataFrame:
    """The row with the largest `value`; ties go to the smallest `label`.

    orderBy + limit(1) plans as TakeOrderedAndProject: each task keeps its
    best row and the final step merges one row per task.
    """
    return df.orderBy(F.col(value).desc(), F.col(label).asc()).limit(1)


def most_common_type(reports: DataFrame) -> DataFrame:
    return _first_by(event_type_counts(reports), "report_count")


def most_dangerous_type(reports: DataFrame) -> DataFrame:
    return _first_by(avg_danger_by_type(reports), "avg_danger_level")


def danger_survivor_grid(reports: DataFrame) -> DataFrame:
    return (reports.groupBy("danger_level", "survivors").agg(F.count(F.lit(1)).alias("report_count"))
            .withColumn("raises_alert", F.coalesce(raises_alert(), F.lit(False))))


def type_stats_by_type_and_day(reports: DataFrame) -> DataFrame:
    """Daily reports, mean danger, total survivors and alerts per event type."""
    return (reports.groupBy(F.to_date("created").alias("day"), "event_type")
            .agg(F.count(F.lit(1)).alias("report_count"),
                 F.avg(F.col("danger_level").cast("double")).alias("avg_danger_level"),
                 F.sum(F.col("survivors").cast("long")).alias("total_survivors"),
                 F.count_if(raises_alert()).alias("alert_count")))


def daily_most_common_type(reports: DataFrame) -> DataFrame:
    """Per day, the event type with most reports (ties: smallest type by code points).

    The choice is a min over (-count, type) structs per day: an aggregate
    with a partial step rather than a window over each day's rows.
    """
    counts = reports.groupBy(F.to_date("created").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("report_count"))
    best = counts.groupBy("day").agg(
        F.min(F.struct((-F.col("report_count")).alias("neg"), F.col("event_type"))).alias("b"))
    return best.select("day", F.col("b.event_type").alias("event_type"),
                       (-F.col("b.neg")).alias("report_count"))


def cumulative_survivors_by_day(reports: DataFrame) -> DataFrame:
    """Survivors per day and the running total up to that day.

    The window runs over one row per day (thousands of rows for decades),
    after the aggregate has shrunk the data, so a single ordered partition
    is small and bounded by the number of days.
    """
    daily = reports.groupBy(F.to_date("created").alias("day")).agg(
        F.sum(F.col("survivors").cast("long")).alias("day_survivors"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_survivors", F.sum("day_survivors").over(w))


def danger_moving_average(reports: DataFrame, days: int = 7) -> DataFrame:
    """Per event type and day, the mean danger over that day and the six before.

    Rows are first summed per (type, day); the moving window then runs over
    those daily sums, partitioned by type, with a range frame in days, so
    gaps between days are handled exactly and the mean is row-weighted.
    """
    daily = (reports.groupBy("event_type", F.to_date("created").alias("day"))
             .agg(F.count(F.lit(1)).alias("report_count"),
                  F.sum(F.col("danger_level").cast("long")).alias("danger_sum")))
    w = (Window.partitionBy("event_type").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), Window.currentRow))
    return daily.select("event_type", "day", "report_count",
                        (F.sum("danger_sum").over(w) / F.sum("report_count").over(w)).alias("avg_danger_7d"))


def survivor_outliers(reports: DataFrame, z: float = 3.0) -> DataFrame:
    """Reports whose survivors exceed their type's mean by more than `z` sample deviations.

    The per-type mean and deviation come from a partial aggregate and are
    stored. Up to BROADCAST_TYPES types they are sent to the reports, so that
    the few types that hold nearly all rows do not gather in a task each. With
    more types, the join shuffles by type.
    """
    stats = reports.groupBy("event_type").agg(F.avg(F.col("survivors").cast("double")).alias("_mean"),
                                               F.stddev_samp(F.col("survivors").cast("double")).alias("_sd"))
    shared_root(reports.sparkSession)  # the statistics are checkpointed there
    stats = stats.filter(F.col("_sd") > 0).checkpoint()
    if stats.count() <= BROADCAST_TYPES:
        stats = F.broadcast(stats)
    return (reports.join(stats, "event_type")
            .filter(F.col("survivors") - F.col("_mean") > F.lit(z) * F.col("_sd"))
            .select(*REPORT_COLUMNS, ((F.col("survivors") - F.col("_mean")) / F.col("_sd")).alias("z_score")))


def reports_by_hour_of_day(reports: DataFrame) -> DataFrame:
    return (reports.groupBy(F.hour("created").alias("hour"))
            .agg(F.count(F.lit(1)).alias("report_count"), F.count_if(raises_alert()).alias("alert_count"),
                 F.avg(F.col("survivors").cast("double")).alias("avg_survivors")))


def range_violations(reports: DataFrame) -> DataFrame:
    """Rows breaking each documented value range; five rows, zero counts included."""
    one = reports.agg(
        F.count_if(~latitude_in_range()).alias("latitude"),
        F.count_if(~longitude_in_range()).alias("longitude"),
        F.count_if(~F.col("danger_level").between(0, 5)).alias("danger_level"),
        F.count_if(F.col("survivors") < 0).alias("survivors"),
        F.count_if(~is_known_event_type()).alias("event_type"),
    )
    return one.selectExpr("stack(5, 'latitude', latitude, 'longitude', longitude, "
                          "'danger_level', danger_level, 'survivors', survivors, "
                          "'event_type', event_type) as (rule, violation_count)")


def cells(reports: DataFrame, size_deg: int = 1) -> DataFrame:
    """Reports with an in-range position and their (cell_lat, cell_lon) grid cell."""
    return (reports.filter(position_in_range())
            .withColumn("cell_lat", F.floor(F.col("latitude") / size_deg).cast("int") * size_deg)
            .withColumn("cell_lon", F.floor(F.col("longitude") / size_deg).cast("int") * size_deg))


def grid_cell_stats(reports: DataFrame) -> DataFrame:
    return (cells(reports).groupBy("cell_lat", "cell_lon")
            .agg(F.count(F.lit(1)).alias("report_count"), F.count_if(raises_alert()).alias("alert_count"),
                 F.avg(F.col("danger_level").cast("double")).alias("avg_danger_level"),
                 F.sum(F.col("survivors").cast("long")).alias("total_survivors")))


def top_alert_cells(reports: DataFrame, n: int = 10) -> DataFrame:
    """The n cells with most alerting reports, ranked by count, then cell_lat, cell_lon."""
    counts = (cells(alerting(reports)).groupBy("cell_lat", "cell_lon")
              .agg(F.count(F.lit(1)).alias("alert_count")))
    top = counts.orderBy(F.col("alert_count").desc(), "cell_lat", "cell_lon").limit(n)
    w = Window.orderBy(F.col("alert_count").desc(), "cell_lat", "cell_lon")
    return top.select(F.row_number().over(w).alias("rank"), "cell_lat", "cell_lon", "alert_count")


def alerting(reports: DataFrame) -> DataFrame:
    return reports.filter(raises_alert())


def cell_alert_counts(reports: DataFrame) -> DataFrame:
    return (cells(alerting(reports)).groupBy("cell_lat", "cell_lon")
            .agg(F.count(F.lit(1)).alias("alert_count"),
                 F.sum(F.col("survivors").cast("long")).alias("total_survivors")))


def unknown_event_types(reports: DataFrame, known=None) -> DataFrame:
    """Spellings outside the known types, and whether a light cleanup maps them onto one.

    Rows are counted per stored spelling first; the cleanup (Unicode NFKC,
    trimming white space at both ends, lower case) then runs as an Arrow
    batched pandas function over the distinct spellings only, since Spark
    has no NFKC expression.
    """
    known = tuple(known or KNOWN_EVENT_TYPES)
    counts = (reports.filter(~F.col("event_type").isin(*known))
              .groupBy("event_type").agg(F.count(F.lit(1)).alias("report_count")))
    cleaned = clean_event_type(F.col("event_type"))
    return (counts.withColumn("cleaned", cleaned)
            .withColumn("maps_to_known", F.coalesce(F.col("cleaned").isin(*known), F.lit(False))))
