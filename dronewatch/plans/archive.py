"""Statistics and checks over the whole archive (report_lake)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dronewatch.operators import analytics, dedup, followups, geo
from dronewatch.sources.tables import report_lake

_ALERT = "((danger_level > 3 AND survivors > 0) OR survivors > 10)"
_IN_RANGE = ("(NOT isnan(latitude) AND latitude BETWEEN -90 AND 90 "
             "AND NOT isnan(longitude) AND longitude BETWEEN -180 AND 180)")


def lake_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole archive with its declared report schema."""
    return report_lake(spark, root)


LAKE_SCAN_SQL = "SELECT * FROM report_lake"


def alerting_reports(spark: SparkSession, root: str) -> DataFrame:
    """Archived reports that meet the alert rule (the rule reaches the Parquet scan)."""
    return analytics.alerting(report_lake(spark, root))


ALERTING_REPORTS_SQL = f"SELECT * FROM report_lake WHERE {_ALERT}"


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of danger_level and survivors."""
    return analytics.summary_stats(report_lake(spark, root))


SUMMARY_STATS_SQL = """
SELECT 'count' AS summary, count(danger_level)::DOUBLE AS danger_level, count(survivors)::DOUBLE AS survivors FROM report_lake
UNION ALL SELECT 'mean', avg(danger_level), avg(survivors) FROM report_lake
UNION ALL SELECT 'stddev', stddev_samp(danger_level), stddev_samp(survivors) FROM report_lake
UNION ALL SELECT 'min', min(danger_level)::DOUBLE, min(survivors)::DOUBLE FROM report_lake
UNION ALL SELECT 'max', max(danger_level)::DOUBLE, max(survivors)::DOUBLE FROM report_lake
"""


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reports per event type, grouped exactly as stored."""
    return analytics.event_type_counts(report_lake(spark, root))


EVENT_TYPE_COUNTS_SQL = "SELECT event_type, count(*)::BIGINT AS report_count FROM report_lake GROUP BY event_type"


def avg_danger_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Mean danger level per event type."""
    return analytics.avg_danger_by_type(report_lake(spark, root))


AVG_DANGER_BY_TYPE_SQL = ("SELECT event_type, avg(danger_level)::DOUBLE AS avg_danger_level "
                          "FROM report_lake GROUP BY event_type")


def total_survivors(spark: SparkSession, root: str) -> DataFrame:
    """Sum of survivors as a 64-bit integer (null with no rows)."""
    return analytics.total_survivors(report_lake(spark, root))


TOTAL_SURVIVORS_SQL = "SELECT sum(survivors)::BIGINT AS total_survivors FROM report_lake"


def avg_survivors(spark: SparkSession, root: str) -> DataFrame:
    """Mean survivors per report."""
    return analytics.avg_survivors(report_lake(spark, root))


AVG_SURVIVORS_SQL = "SELECT avg(survivors)::DOUBLE AS avg_survivors FROM report_lake"


def alert_share(spark: SparkSession, root: str) -> DataFrame:
    """Reports that raise an alert, those that do not, and the share that does."""
    return analytics.alert_share(report_lake(spark, root))


ALERT_SHARE_SQL = f"""
SELECT count(*) FILTER (WHERE {_ALERT})::BIGINT AS alert_count,
       count(*) FILTER (WHERE NOT {_ALERT})::BIGINT AS non_alert_count,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE {_ALERT}))::DOUBLE / count(*) END AS alert_share
FROM report_lake
"""


def most_common_type(spark: SparkSession, root: str) -> DataFrame:
    """The event type with most reports; ties go to the first type by code points."""
    return analytics.most_common_type(report_lake(spark, root))


MOST_COMMON_TYPE_SQL = (f"SELECT event_type, count(*)::BIGINT AS report_count FROM report_lake "
                        f"GROUP BY event_type ORDER BY report_count DESC, event_type LIMIT 1")


def most_dangerous_type(spark: SparkSession, root: str) -> DataFrame:
    """The event type with the highest mean danger; ties go to the first type."""
    return analytics.most_dangerous_type(report_lake(spark, root))


MOST_DANGEROUS_TYPE_SQL = ("SELECT event_type, avg(danger_level)::DOUBLE AS avg_danger_level FROM report_lake "
                           "GROUP BY event_type ORDER BY avg_danger_level DESC, event_type LIMIT 1")


def alert_share_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Reports, alerts and alert share per event type."""
    return analytics.alert_share_by_type(report_lake(spark, root))


ALERT_SHARE_BY_TYPE_SQL = f"""
SELECT event_type, count(*)::BIGINT AS report_count,
       count(*) FILTER (WHERE {_ALERT})::BIGINT AS alert_count,
       (count(*) FILTER (WHERE {_ALERT}))::DOUBLE / count(*) AS alert_share
FROM report_lake GROUP BY event_type
"""


def danger_survivor_grid(spark: SparkSession, root: str) -> DataFrame:
    """Reports per (danger_level, survivors) pair and whether the pair raises an alert."""
    return analytics.danger_survivor_grid(report_lake(spark, root))


DANGER_SURVIVOR_GRID_SQL = f"""
SELECT danger_level, survivors, count(*)::BIGINT AS report_count, {_ALERT} AS raises_alert
FROM report_lake GROUP BY danger_level, survivors
"""


def grid_cell_stats(spark: SparkSession, root: str) -> DataFrame:
    """Reports, alerts, mean danger and survivors per one-degree cell."""
    return analytics.grid_cell_stats(report_lake(spark, root))


GRID_CELL_STATS_SQL = f"""
SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, count(*)::BIGINT AS report_count,
       count(*) FILTER (WHERE {_ALERT})::BIGINT AS alert_count, avg(danger_level)::DOUBLE AS avg_danger_level,
       sum(survivors)::BIGINT AS total_survivors
FROM report_lake WHERE {_IN_RANGE} GROUP BY 1, 2
"""


def top_alert_cells(spark: SparkSession, root: str) -> DataFrame:
    """The ten one-degree cells with most alerting reports."""
    return analytics.top_alert_cells(report_lake(spark, root), 10)


TOP_ALERT_CELLS_SQL = f"""
SELECT (row_number() OVER (ORDER BY alert_count DESC, cell_lat, cell_lon))::INT AS rank, cell_lat, cell_lon, alert_count
FROM (SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, count(*)::BIGINT AS alert_count
      FROM report_lake WHERE {_IN_RANGE} AND {_ALERT} GROUP BY 1, 2)
ORDER BY alert_count DESC, cell_lat, cell_lon LIMIT 10
"""


def daily_type_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per day and event type: reports, mean danger, total survivors, alerts."""
    return analytics.type_stats_by_type_and_day(report_lake(spark, root))


DAILY_TYPE_STATS_SQL = f"""
SELECT CAST(created AS DATE) AS day, event_type, count(*)::BIGINT AS report_count,
       avg(danger_level)::DOUBLE AS avg_danger_level, sum(survivors)::BIGINT AS total_survivors,
       count(*) FILTER (WHERE {_ALERT})::BIGINT AS alert_count
FROM report_lake GROUP BY 1, 2
"""


def daily_most_common_type(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the event type with most reports."""
    return analytics.daily_most_common_type(report_lake(spark, root))


DAILY_MOST_COMMON_TYPE_SQL = """
SELECT day, event_type, report_count FROM (
  SELECT day, event_type, report_count,
         row_number() OVER (PARTITION BY day ORDER BY report_count DESC, event_type) AS rn
  FROM (SELECT CAST(created AS DATE) AS day, event_type, count(*)::BIGINT AS report_count
        FROM report_lake GROUP BY 1, 2)) WHERE rn = 1
"""


def cumulative_survivors_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Survivors per day and the running total."""
    return analytics.cumulative_survivors_by_day(report_lake(spark, root))


CUMULATIVE_SURVIVORS_BY_DAY_SQL = """
SELECT day, day_survivors, (sum(day_survivors) OVER (ORDER BY day))::BIGINT AS cumulative_survivors
FROM (SELECT CAST(created AS DATE) AS day, sum(survivors)::BIGINT AS day_survivors FROM report_lake GROUP BY 1)
"""


def danger_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day moving mean of danger per event type."""
    return analytics.danger_moving_average(report_lake(spark, root), 7)


DANGER_MOVING_AVERAGE_SQL = """
SELECT a.event_type, a.day, a.report_count,
       (SELECT sum(b.danger_sum)::DOUBLE / sum(b.report_count) FROM daily b
        WHERE b.event_type = a.event_type AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day) AS avg_danger_7d
FROM daily a
"""
DANGER_MOVING_AVERAGE_SQL = ("WITH daily AS (SELECT event_type, CAST(created AS DATE) AS day, "
                             "count(*)::BIGINT AS report_count, sum(danger_level)::BIGINT AS danger_sum "
                             "FROM report_lake GROUP BY 1, 2) " + DANGER_MOVING_AVERAGE_SQL)


def survivor_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Reports whose survivors exceed their type's mean by more than three sample deviations."""
    return analytics.survivor_outliers(report_lake(spark, root), 3.0)


SURVIVOR_OUTLIERS_SQL = """
WITH s AS (SELECT event_type, avg(survivors) AS m, stddev_samp(survivors) AS sd FROM report_lake GROUP BY 1)
SELECT r.*, (r.survivors - s.m) / s.sd AS z_score FROM report_lake r JOIN s USING (event_type)
WHERE s.sd IS NOT NULL AND s.sd > 0 AND r.survivors - s.m > 3 * s.sd
"""


def reports_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Reports, alerts and mean survivors by hour of day (0 to 23)."""
    return analytics.reports_by_hour_of_day(report_lake(spark, root))


REPORTS_BY_HOUR_OF_DAY_SQL = f"""
SELECT hour(created)::INT AS hour, count(*)::BIGINT AS report_count,
       count(*) FILTER (WHERE {_ALERT})::BIGINT AS alert_count, avg(survivors)::DOUBLE AS avg_survivors
FROM report_lake GROUP BY 1
"""


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each documented value range."""
    return analytics.range_violations(report_lake(spark, root))


RANGE_VIOLATIONS_SQL = """
SELECT 'latitude' AS rule, count(*) FILTER (WHERE isnan(latitude) OR latitude NOT BETWEEN -90 AND 90)::BIGINT AS violation_count FROM report_lake
UNION ALL SELECT 'longitude', count(*) FILTER (WHERE isnan(longitude) OR longitude NOT BETWEEN -180 AND 180)::BIGINT FROM report_lake
UNION ALL SELECT 'danger_level', count(*) FILTER (WHERE danger_level NOT BETWEEN 0 AND 5)::BIGINT FROM report_lake
UNION ALL SELECT 'survivors', count(*) FILTER (WHERE survivors < 0)::BIGINT FROM report_lake
UNION ALL SELECT 'event_type', count(*) FILTER (WHERE event_type NOT IN ('earthquake', 'tsunami', 'wildfire', 'flood',
    'attack', 'landslide', 'tornado', 'drought', 'cyclone', 'avalanche'))::BIGINT FROM report_lake
"""


def unknown_event_types(spark: SparkSession, root: str) -> DataFrame:
    """Event type spellings outside the known ten, and whether a light cleanup maps them onto one."""
    return analytics.unknown_event_types(report_lake(spark, root))


def duplicate_report_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids used by more than one archived row."""
    return dedup.duplicate_ids(report_lake(spark, root))


DUPLICATE_REPORT_IDS_SQL = """
SELECT id, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows
FROM (SELECT id, created, latitude, longitude, event_type, danger_level, survivors, count(*) AS n
      FROM report_lake GROUP BY ALL) GROUP BY id HAVING sum(n) >= 2
"""


def exact_duplicate_reports(spark: SparkSession, root: str) -> DataFrame:
    """Full rows stored more than once."""
    return dedup.exact_duplicates(report_lake(spark, root))


EXACT_DUPLICATE_REPORTS_SQL = """
SELECT id, created, latitude, longitude, event_type, danger_level, survivors, count(*)::BIGINT AS copies
FROM report_lake GROUP BY ALL HAVING count(*) >= 2
"""


def latest_report_per_id(spark: SparkSession, root: str) -> DataFrame:
    """One current row per id: the latest by created, with a full tie-break."""
    return dedup.latest_per_id(report_lake(spark, root))


LATEST_REPORT_PER_ID_SQL = """
SELECT id, created, latitude, longitude, event_type, danger_level, survivors FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY created DESC, survivors DESC, danger_level DESC,
                               event_type, latitude, longitude) AS rn FROM report_lake) WHERE rn = 1
"""

# Default search parameters of the retrieval jobs.
NEAR_POINT = {"lat": 35.0, "lon": 139.0, "radius_km": 1500.0}
BOX = {"lat_min": 30.0, "lat_max": 60.0, "lon_min": -20.0, "lon_max": 40.0,
       "t_from": "2026-01-01 00:00:00", "t_to": "2026-02-01 00:00:00"}


def reports_near_point(spark: SparkSession, root: str, lat: float = NEAR_POINT["lat"],
                       lon: float = NEAR_POINT["lon"], radius_km: float = NEAR_POINT["radius_km"]) -> DataFrame:
    """Archived reports within radius_km of a point, nearest first."""
    return geo.reports_near(report_lake(spark, root), lat, lon, radius_km)


REPORTS_NEAR_POINT_SQL = f"""
SELECT * FROM (
  SELECT *, 2 * 6371.0 * asin(sqrt(least(1.0,
      pow(sin((radians(latitude::DOUBLE) - radians({NEAR_POINT['lat']})) / 2), 2)
      + cos(radians({NEAR_POINT['lat']})) * cos(radians(latitude::DOUBLE))
        * pow(sin((radians(longitude::DOUBLE) - radians({NEAR_POINT['lon']})) / 2), 2)))) AS distance_km
  FROM report_lake WHERE {_IN_RANGE}) WHERE distance_km <= {NEAR_POINT['radius_km']}
"""


def reports_in_box(spark: SparkSession, root: str, lat_min: float = BOX["lat_min"], lat_max: float = BOX["lat_max"],
                   lon_min: float = BOX["lon_min"], lon_max: float = BOX["lon_max"],
                   t_from: str = BOX["t_from"], t_to: str = BOX["t_to"]) -> DataFrame:
    """Archived reports inside a latitude/longitude box during [t_from, t_to)."""
    return geo.reports_in_box(report_lake(spark, root), lat_min, lat_max, lon_min, lon_max, t_from, t_to)


REPORTS_IN_BOX_SQL = f"""
SELECT * FROM report_lake
WHERE NOT isnan(latitude) AND NOT isnan(longitude)
  AND latitude BETWEEN {BOX['lat_min']} AND {BOX['lat_max']} AND longitude BETWEEN {BOX['lon_min']} AND {BOX['lon_max']}
  AND created >= TIMESTAMP '{BOX['t_from']}' AND created < TIMESTAMP '{BOX['t_to']}'
"""


def disaster_followups(spark: SparkSession, root: str, radius_km: float = 200.0, hours: int = 48) -> DataFrame:
    """Which kinds of disaster follow which within two days and 200 km, how often and how soon."""
    return followups.disaster_followups(report_lake(spark, root), radius_km, hours)


DISASTER_FOLLOWUPS_SQL = f"""
WITH placed AS (
  SELECT row_number() OVER () AS number, event_type, created, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon
  FROM (SELECT DISTINCT * FROM report_lake WHERE {_IN_RANGE})),
pairs AS (
  SELECT a.number, a.event_type AS first_type, b.event_type AS next_type, epoch_us(b.created) - epoch_us(a.created) AS gap
  FROM placed a JOIN placed b ON b.created > a.created AND b.created <= a.created + INTERVAL 48 HOURS
  WHERE 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((b.lat - a.lat) / 2), 2)
        + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) <= 200)
SELECT first_type, next_type, count(*) AS pair_count, count(DISTINCT number) AS followed_count,
       count(DISTINCT number) / (SELECT count(*) FROM placed WHERE event_type = first_type) AS followed_share,
       avg(gap) / 3.6e9 AS avg_hours
FROM pairs GROUP BY first_type, next_type
"""
