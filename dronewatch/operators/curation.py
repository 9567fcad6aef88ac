"""A clean set of reports for statistics, and the reports that are set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dronewatch.functions.cleanup import clean_event_type
from dronewatch.functions.rules import is_known_event_type, position_in_range
from dronewatch.schemas import REPORT_COLUMNS


def judged(reports: DataFrame) -> DataFrame:
    """The reports as stored, with `clean_type` and whether all values are `sound`.

    Only event types outside the known ones are cleaned, in Python workers; the others are clean already.
    """
    known = F.coalesce(is_known_event_type(), F.lit(False))
    stored = reports.select(*REPORT_COLUMNS)
    cleaned = stored.where(known).withColumn("clean_type", F.col("event_type")).unionByName(
        stored.where(~known).withColumn("clean_type", clean_event_type(F.col("event_type"))))
    sound = (is_known_event_type("clean_type") & position_in_range() & F.col("danger_level").between(0, 5)
             & (F.col("survivors") >= 0))
    return cleaned.withColumn("sound", F.coalesce(sound, F.lit(False)))


def curated(reports: DataFrame) -> DataFrame:
    """Sound reports with one spelling per event type, each distinct report once."""
    return (judged(reports).where("sound").withColumn("event_type", F.col("clean_type")).select(*REPORT_COLUMNS)
            .distinct())


def set_aside(reports: DataFrame) -> DataFrame:
    """All other reports, as they are stored and as often."""
    return judged(reports).where(~F.col("sound")).select(*REPORT_COLUMNS)
