"""Incidents: chains of same-type alerting reports close in place and time.

Two reports link when their event types are equal, their one-degree cells
(floor of latitude and longitude) differ by at most one in each direction,
and their times differ by at most `max_gap`. An incident is a connected
component of two or more reports.

Linking every pair of nearby reports would emit all pairs inside a busy
cell. Instead time is cut into slots of max_gap / 64. Reports of one cell
and one slot are all linked to each other, so each such group is joined to
its smallest member only. Beyond that a report links to

* the smallest member of the same slot in each of the eight cells around
  it (all of them are linked to it), and
* in each of the nine cells (its own included), the latest report of an
  earlier slot, if that one is close enough.

These edges keep exactly the components of the full link relation: if u
and v link and u comes first, the latest report w of u's cell before v's
slot lies between u and v in time, so w links to v, and u reaches w through
the reports of its cell between them, whose consecutive gaps are no larger
than w - u. Every step is an aggregate or a join against one row per
(type, cell, slot); the only window runs over those slot rows of a cell,
so no task ever sorts the reports of a crowded cell or slot.

The incidents are the connected components of these edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dronewatch.functions.rules import position_in_range, raises_alert
from dronewatch.functions.text import ntz_micros
from dronewatch.operators.components import connected_components
from dronewatch.schemas import REPORT_COLUMNS
from dronewatch.sources.workdir import shared_root

SIX_HOURS_US = 6 * 3600 * 1_000_000


def incident_vertices(reports: DataFrame) -> DataFrame:
    """Distinct alerting reports with an in-range position, each with a numeric vertex id."""
    shared_root(reports.sparkSession)  # checkpoints go to the shared checkpoint folder
    v = reports.filter(raises_alert() & position_in_range()).select(*REPORT_COLUMNS).distinct()
    v = v.checkpoint()  # fixes rows and partitions, so the ids below are the same on every recomputation
    return (v.withColumn("vid", F.monotonically_increasing_id())
            .withColumn("t", ntz_micros("created"))
            .withColumn("cl", F.floor("latitude").cast("int"))
            .withColumn("co", F.floor("longitude").cast("int")))


SLOTS_PER_GAP = 64


def link_edges(vertices: DataFrame, max_gap_us: int = SIX_HOURS_US) -> DataFrame:
    """Edges (src, dst) whose connected components equal those of the full link relation.

    Every report sends nine probes, one per cell around it, keyed by
    (type, cell, slot). One table holds, per such key, the smallest member
    of the slot group (rep) and the latest report of an earlier slot of
    that cell (prev); a single join of probes with it gives all edges.
    """
    slot_us = max(1, max_gap_us // SLOTS_PER_GAP)
    key = ["event_type", "cl", "co", "s"]
    v = vertices.select("event_type", "cl", "co", "t", "vid", F.floor(F.col("t") / F.lit(slot_us)).alias("s"))
    shifts = F.explode(F.array(*[F.struct(F.lit(dl).alias("dl"), F.lit(do).alias("do"))
                                 for dl in (-1, 0, 1) for do in (-1, 0, 1)]))
    probes = (v.select("*", shifts.alias("d"))
              .select("event_type", (F.col("cl") + F.col("d.dl")).alias("cl"), (F.col("co") + F.col("d.do")).alias("co"),
                      "s", F.col("vid").alias("src"), F.col("t").alias("src_t")))
    last_type = "struct<t:bigint,vid:bigint>"
    slots = (v.select(*key, F.col("vid").alias("rep"), F.struct("t", "vid").alias("last"))
             .unionByName(probes.select(*key, F.lit(None).cast("bigint").alias("rep"),
                                        F.lit(None).cast(last_type).alias("last")))
             .groupBy(*key).agg(F.min("rep").alias("rep"), F.max("last").alias("last")))
    # The window runs over slot rows of one (type, cell): bounded by time, not by reports.
    w = Window.partitionBy("event_type", "cl", "co").orderBy("s").rangeBetween(Window.unboundedPreceding, -1)
    table = slots.select(*key, "rep", F.last("last", ignorenulls=True).over(w).alias("prev"))
    hits = probes.join(table, key)
    same_slot = hits.filter(F.col("rep").isNotNull() & (F.col("rep") != F.col("src"))).select(
        "src", F.col("rep").alias("dst"))
    earlier = hits.filter(F.col("prev").isNotNull() & (F.col("src_t") - F.col("prev.t") <= max_gap_us)).select(
        "src", F.col("prev.vid").alias("dst"))
    return same_slot.unionByName(earlier)


def incident_clusters(reports: DataFrame, max_gap_us: int = SIX_HOURS_US) -> DataFrame:
    """One row per incident of two or more linked alerting reports."""
    vertices = incident_vertices(reports)
    labels = connected_components(link_edges(vertices, max_gap_us))
    members = vertices.join(labels, "vid")
    return (members.groupBy("label")
            .agg(F.min(F.struct("created", "id")).alias("first"),
                 F.first("event_type").alias("event_type"),
                 F.count(F.lit(1)).alias("report_count"),
                 F.max("created").alias("last_created"),
                 F.sum(F.col("survivors").cast("long")).alias("total_survivors"),
                 F.max("danger_level").alias("max_danger_level"))
            .filter(F.col("report_count") >= 2)
            .select(F.col("first.id").alias("first_id"), F.col("first.created").alias("first_created"),
                    "event_type", "report_count", "last_created", "total_survivors", "max_danger_level"))
