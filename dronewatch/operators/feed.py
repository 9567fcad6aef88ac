"""Health of a topic feed: delays, gaps, replays and consumer positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dronewatch.functions.rules import raises_alert
from dronewatch.functions.text import delay_seconds, utc_hour_start

LATE_AFTER_SECONDS = 3600.0


def with_delay(decoded: DataFrame) -> DataFrame:
    """Adds delay_seconds = broker time - created (created read as UTC wall-clock)."""
    return decoded.withColumn("delay_seconds", delay_seconds("timestamp", "created"))


def late_reports(valid: DataFrame, late_after: float = LATE_AFTER_SECONDS) -> DataFrame:
    return (with_delay(valid).filter(F.col("delay_seconds") > late_after)
            .select("partition", "offset", "id", "created", "timestamp", "delay_seconds")
            .dropDuplicates(["partition", "offset"]))


def ingest_delay_stats(valid: DataFrame, late_after: float = LATE_AFTER_SECONDS) -> DataFrame:
    d = F.col("delay_seconds")
    return (with_delay(valid).groupBy("partition")
            .agg(F.count(F.lit(1)).alias("report_count"), F.min(d).alias("min_delay"),
                 F.max(d).alias("max_delay"), F.avg(d).alias("avg_delay"),
                 F.count_if(d > late_after).alias("late_count"), F.count_if(d < 0).alias("ahead_count")))


def ingest_delay_by_hour(valid: DataFrame, late_after: float = LATE_AFTER_SECONDS) -> DataFrame:
    d = F.col("delay_seconds")
    return (with_delay(valid).groupBy(utc_hour_start("timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("report_count"), F.avg(d).alias("avg_delay"),
                 F.max(d).alias("max_delay"), F.count_if(d > late_after).alias("late_count")))


def alert_share_by_partition(valid: DataFrame) -> DataFrame:
    return (valid.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("report_count"), F.count_if(raises_alert()).alias("alert_count"))
            .withColumn("alert_share", F.col("alert_count") / F.col("report_count")))


def reject_reasons(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("partition", "reason").agg(F.count(F.lit(1)).alias("reject_count"))


def rejects_by_hour(decoded: DataFrame) -> DataFrame:
    return (decoded.filter(F.col("reason").isNotNull())
            .groupBy(utc_hour_start("timestamp").alias("hour_start"), "reason")
            .agg(F.count(F.lit(1)).alias("reject_count")))


def offset_gaps(records: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Runs of missing offsets strictly between consecutive present offsets of a partition.

    A topic partition can hold a large share of all records (one drone that
    never renews its id fills one partition), so offsets are not sorted per
    partition. They are cut into blocks of `block` consecutive offsets:
    gaps inside a block come from lag() over that block's distinct offsets
    (at most `block` values per window group), and gaps between blocks from
    lag() over one (min, max) summary row per non-empty block.
    """
    offs = (records.select("partition", "offset").distinct()
            .withColumn("blk", F.floor(F.col("offset") / F.lit(block))))
    inner_w = Window.partitionBy("partition", "blk").orderBy("offset")
    inner = (offs.withColumn("prev", F.lag("offset").over(inner_w))
             .filter(F.col("offset") - F.col("prev") > 1)
             .select("partition", "prev", "offset"))
    ends = offs.groupBy("partition", "blk").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    outer_w = Window.partitionBy("partition").orderBy("blk")
    across = (ends.withColumn("prev", F.lag("hi").over(outer_w))
              .filter(F.col("lo") - F.col("prev") > 1)
              .select("partition", "prev", F.col("lo").alias("offset")))
    return (inner.unionByName(across)
            .select("partition", (F.col("prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"))
            .withColumn("missing_count", F.col("gap_end") - F.col("gap_start") + 1))


def report_replays(records: DataFrame) -> DataFrame:
    """(partition, key, value) groups found at two or more distinct offsets.

    Messages are grouped by their SHA-256 digest and length instead of the
    text itself, so the shuffle carries 40 bytes per record rather than
    the message (up to tens of kilobytes). Equal digests of different
    texts would need a SHA-256 collision, which is not known to exist.
    """
    r = records.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    pos = r.select("partition", "key", F.sha2(F.col("value"), 256).alias("_digest"),
                   F.length("value").alias("_len"), "offset").distinct()
    return (pos.groupBy("partition", "key", "_digest", "_len")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("partition", "key", "first_offset", "last_offset", "copies"))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition) the commit with the greatest time, then offset."""
    return (commits.groupBy("group_id", "topic", "partition")
            .agg(F.max(F.struct("commit_time", "committed_offset")).alias("m"))
            .select("group_id", "topic", "partition", F.col("m.committed_offset").alias("committed_offset"),
                    F.col("m.commit_time").alias("commit_time")))


def consumer_lag(latest: DataFrame, feeds: DataFrame) -> DataFrame:
    """Lag per (group, topic, partition) against the feed records of that topic.

    `feeds` holds (topic, partition, offset) of every record. Per-partition
    end offsets are a small aggregate; unread rows count the distinct
    offsets at or above each committed position with a join on the
    partition (one row per commit, so this side stays small).
    """
    offs = feeds.select("topic", "partition", "offset").distinct()
    ends = offs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    # One row per (group, topic, partition): bounded by the partition count, so it is broadcast.
    positions = F.broadcast(latest.select("group_id", "topic", "partition", "committed_offset"))
    unread = (offs.join(positions, ["topic", "partition"])
              .groupBy("group_id", "topic", "partition")
              .agg(F.count_if(F.col("offset") >= F.col("committed_offset")).alias("unread_rows")))
    return (latest.join(ends, ["topic", "partition"], "left")
            .join(unread, ["group_id", "topic", "partition"], "left")
            .select("group_id", "topic", "partition", "committed_offset", "end_offset",
                    (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
                    F.coalesce(F.col("unread_rows"), F.lit(0).cast("long")).alias("unread_rows")))


def resume_positions(records: DataFrame, commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Records at or after the group's latest committed position of their partition.

    A partition with no commit is read from its first record.
    """
    pos = (latest_commits(commits.filter((F.col("group_id") == group_id) & (F.col("topic") == topic)))
           .select("partition", F.col("committed_offset").alias("_start")))
    # One row per topic partition, a bound known in advance: broadcast, so no
    # topic partition's records are gathered in one task by a shuffle join.
    return (records.join(F.broadcast(pos), "partition", "left")
            .filter(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
            .drop("_start"))
