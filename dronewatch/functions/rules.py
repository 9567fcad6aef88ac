"""The alert rule and value-range rules, as Column predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dronewatch.schemas import KNOWN_EVENT_TYPES

# Thresholds of the alert rule; every comparison is strict.
DANGER_ABOVE = 3
SURVIVORS_ABOVE = 0
MANY_SURVIVORS_ABOVE = 10


def raises_alert(danger: Column | str = "danger_level",
                 survivors: Column | str = "survivors",
                 danger_above: int = DANGER_ABOVE,
                 survivors_above: int = SURVIVORS_ABOVE,
                 many_survivors_above: int = MANY_SURVIVORS_ABOVE) -> Column:
    """(danger > 3 and survivors > 0) or survivors > 10.

    Type, place and time play no part. Plain comparisons keep the predicate
    inside whole-stage codegen and let Parquet push it into the scan.
    """
    d = F.col(danger) if isinstance(danger, str) else danger
    s = F.col(survivors) if isinstance(survivors, str) else survivors
    return ((d > danger_above) & (s > survivors_above)) | (s > many_survivors_above)


def latitude_in_range(lat: Column | str = "latitude") -> Column:
    """-90 <= latitude <= 90; NaN is out of range (NaN compares false)."""
    c = F.col(lat) if isinstance(lat, str) else lat
    return (~F.isnan(c)) & c.between(-90.0, 90.0)


def longitude_in_range(lon: Column | str = "longitude") -> Column:
    c = F.col(lon) if isinstance(lon, str) else lon
    return (~F.isnan(c)) & c.between(-180.0, 180.0)


def position_in_range(lat: Column | str = "latitude", lon: Column | str = "longitude") -> Column:
    return latitude_in_range(lat) & longitude_in_range(lon)


def is_known_event_type(event_type: Column | str = "event_type") -> Column:
    c = F.col(event_type) if isinstance(event_type, str) else event_type
    return c.isin(*KNOWN_EVENT_TYPES)
