"""Topics: where messages (key, value) are read from and published to.

In production a topic is a Kafka topic (``format="kafka"``), which needs
the spark-sql-kafka package on the cluster. A topic can also be a folder
of Parquet files holding the same record columns, which is how tests and
offline replays run; the two behave the same for every job here.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from dronewatch.schemas import MESSAGE
from dronewatch.sources.workdir import new_run_folder, remove_run_folder


def read_topic(spark: SparkSession, path_or_topic: str, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Batch read of a topic's records as (topic, partition, offset, timestamp, key, value)."""
    if fmt == "kafka":
        df = spark.read.format("kafka").options(**(options or {})).option("subscribe", path_or_topic).load()
        return _kafka_records(df)
    return spark.read.schema(MESSAGE).options(**(options or {})).parquet(path_or_topic)


def stream_topic(spark: SparkSession, path_or_topic: str, fmt: str = "parquet",
                 options: dict | None = None) -> DataFrame:
    """Streaming read of a topic's records; for Kafka pass startingOffsets in options."""
    if fmt == "kafka":
        df = (spark.readStream.format("kafka").options(**(options or {}))
              .option("subscribe", path_or_topic).load())
        return _kafka_records(df)
    return spark.readStream.schema(MESSAGE).options(**(options or {})).parquet(path_or_topic)


def _kafka_records(df: DataFrame) -> DataFrame:
    return df.select("topic", "partition", "offset", "timestamp",
                     F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def write_topic(messages: DataFrame, path_or_topic: str, fmt: str = "parquet", options: dict | None = None,
                name: str | None = None, partitions: int = 8, order_by: str | None = None) -> None:
    """Publish (key, value) messages in one batch; Parquet topics are appended to.

    A Parquet topic gets full records, as a broker would store them; see `append_records`.
    """
    if fmt == "kafka":
        (messages.select("key", "value").write.format("kafka").options(**(options or {}))
         .option("topic", path_or_topic).save())
        return
    append_records(messages, path_or_topic, name or path_or_topic.rstrip("/").rsplit("/", 1)[-1], partitions, order_by)


def append_records(messages: DataFrame, path: str, name: str, partitions: int = 8, order_by: str | None = None) -> None:
    """Append messages to a folder topic as records with partition, offset and time.

    Messages of one key share a partition; those without a key are spread. In each partition offsets go on
    from the last one, without gaps, and time never falls. With `order_by`, a column of `messages`, offsets
    rise with it in every partition. One writer at a time may append.

    No task handles a whole partition: the messages are stored in slices, a slice knows its own order, and
    its first offset follows from how many messages the slices before it hold.
    """
    spark = messages.sparkSession
    tie = F.monotonically_increasing_id()
    place = F.pmod(F.when(F.col("key").isNull(), tie).otherwise(F.xxhash64("key")), F.lit(partitions)).cast("int")
    rows = messages.select(place.alias("partition"), "key", "value",
                           *([F.col(order_by).alias("_order"), tie.alias("_tie")] if order_by else []))
    order = ["partition", "_order", "_tie"] if order_by else ["partition"]
    if order_by:
        rows = rows.repartitionByRange(*order)
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    staged = new_run_folder(spark, "topic_slices")
    (rows.sortWithinPartitions(*order).select("partition", "key", "value", F.spark_partition_id().alias("slice"),
                                              within.alias("at")).write.parquet(staged))
    slices = spark.read.parquet(staged)
    before = Window.partitionBy("partition").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slices.groupBy("partition", "slice").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("partition", "slice", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    ends = [(r["partition"], r["end"], r["last"]) for r in _ends(spark, path)]
    held = spark.createDataFrame(ends, "partition int, end long, last timestamp")
    # One row per partition and slice: bounded by the number of write tasks, not by the messages.
    starts = F.broadcast(starts.join(F.broadcast(held), "partition", "left"))
    (slices.join(starts, ["partition", "slice"])
     .select(F.lit(name).alias("topic"), "partition", (F.coalesce("end", F.lit(0)) + F.col("shift") + F.col("at")).alias("offset"),
             F.greatest(F.current_timestamp(), "last").alias("timestamp"), "key", "value")
     .write.mode("append").parquet(path))
    remove_run_folder(spark, staged)


def _ends(spark: SparkSession, path: str) -> list[Row]:
    """Next offset and last time of each partition of a folder topic; none if it has not been written yet."""
    try:
        records = read_topic(spark, path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return (records.where("offset IS NOT NULL").groupBy("partition")
            .agg((F.max("offset") + 1).alias("end"), F.max("timestamp").alias("last")).collect())
