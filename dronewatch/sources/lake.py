"""The Parquet lake of typed reports: append, scan, compaction, layout and merge.

The lake is a folder of Parquet files with the report schema. Rewrites
(compaction, merge) never touch the files a reader may be using: they
write a complete new version of the lake to a new folder and then switch
a catalog table to that folder in one metadata operation
(ALTER TABLE .. SET LOCATION), so a reader resolving the table sees either
the old files or the new ones, never a mix or nothing. Old versions are
left in place for readers still running; removing them is a separate,
later housekeeping step owned by whoever manages retention.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dronewatch.operators import messages
from dronewatch.operators.geo import CELL_DEGREES
from dronewatch.schemas import EXTENDED_REPORT, REPORT, REPORT_COLUMNS

#: An id with one in so many of the lake's rows is hot; its reports are spread over so many join keys.
HOT_ID_SHARE = 1000
HOT_ID_SPREAD = 64
#: Bits of the table that marks reports looked for; with a tenth of so many reports it sorts out nine in ten others.
FILTER_BITS = 26


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Set SQL settings for the duration of a block, then restore them."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def scan(spark: SparkSession, path: str) -> DataFrame:
    """The whole lake, read with the declared report schema."""
    return spark.read.schema(REPORT).parquet(path)


def append(reports: DataFrame, path: str) -> None:
    """Append a batch of reports as new files; existing files are never rewritten.

    Not for a folder that a stream writes to: readers of such a folder see the
    stream's own files only. `live_lake` takes both.
    """
    reports.select(*REPORT_COLUMNS).write.mode("append").parquet(path)


def append_extended(records: DataFrame, path: str, rejects_path: str) -> None:
    """Append the reports of a batch of messages with the extra fields of newer drones; rejects go to a quarantine.

    The lake's older files stay as they are: `scan_extended` reads the new fields as null there, and `scan` reads all
    files without them. Messages are decoded once. An extra field never makes a report invalid, not even an object
    that names a field twice.
    """
    with session_settings(records.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        decoded = messages.decode_extended_reports(records).persist()
        try:
            messages.rejects(decoded).write.mode("append").parquet(rejects_path)
            (decoded.where(F.col("reason").isNull()).select(*EXTENDED_REPORT.fieldNames())
             .write.mode("append").parquet(path))
        finally:
            decoded.unpersist()


def scan_extended(spark: SparkSession, path: str) -> DataFrame:
    """The whole lake with the fields of newer drones."""
    return spark.read.schema(EXTENDED_REPORT).parquet(path)


def missing_reports(reports: DataFrame, lake: DataFrame) -> DataFrame:
    """Each distinct report that the lake does not hold; two reports are the same if all seven columns are equal.

    The lake is not shuffled: of its rows, only those from the time span of `reports` are read, and of these
    only those go on whose hash is marked in a bit table of all reports looked for. The table has 2 ** FILTER_BITS
    bits at most, so it can be broadcast whatever the number of reports.
    """
    def place(df: DataFrame) -> DataFrame:
        # Adding 0 makes -0.0 and 0.0 one value, as they are in a comparison.
        same = [F.col(c) + F.lit(0).cast("float") if c in ("latitude", "longitude") else F.col(c) for c in REPORT_COLUMNS]
        bit = F.pmod(F.xxhash64(*same), F.lit(1 << FILTER_BITS))
        return df.select(*REPORT_COLUMNS, F.shiftright(bit, 6).alias("_word"), F.pmod(bit, F.lit(64)).cast("int").alias("_bit"))

    wanted = reports.select(*REPORT_COLUMNS).distinct()
    first, last = wanted.agg(F.min("created"), F.max("created")).first()
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bit"))
    marks = place(wanted).groupBy("_word").agg(F.bit_or(mark).alias("_marks"))
    held = (place(lake.where(F.col("created").between(F.lit(first), F.lit(last)))).join(F.broadcast(marks), "_word")
            .where(F.getbit("_marks", F.col("_bit")) == 1).select(*REPORT_COLUMNS).distinct())
    return wanted.join(held, REPORT_COLUMNS, "left_anti")


def catch_up(reports: DataFrame, path: str) -> None:
    """Append the reports that the lake lacks, each once; running it again adds nothing."""
    append(missing_reports(reports, scan(reports.sparkSession, path)), path)


def register(spark: SparkSession, table: str, path: str) -> None:
    """Create (or point) a catalog table over a lake folder."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet", schema=REPORT)


def write_packed(rows: DataFrame, path: str, target_file_bytes: int) -> None:
    """Write rows read from files as files of about `target_file_bytes`, without a shuffle.

    Spark packs files into read splits of up to
    spark.sql.files.maxPartitionBytes. Here that is the target, files are
    packed by their bytes (no per-file open cost) and splits are not made
    smaller to spread work over cores, so each read task writes one file of
    about the target size.
    """
    with session_settings(rows.sparkSession, {"spark.sql.files.maxPartitionBytes": str(target_file_bytes),
                                              "spark.sql.files.openCostInBytes": "1",
                                              "spark.sql.files.minPartitionNum": "1"}):
        rows.write.mode("errorifexists").parquet(path)


def compact(spark: SparkSession, table: str, new_path: str, target_file_bytes: int = 512 * 1024 * 1024) -> None:
    """Rewrite the table's files toward `target_file_bytes` each and switch the table to them.

    Rows are copied unchanged (same multiset, same values bit for bit). Use it
    on a lake that no stream writes to; `live_lake` is for the others.
    """
    write_packed(spark.table(table), new_path, target_file_bytes)
    register(spark, table, new_path)


def known_ids(spark: SparkSession, reports: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Row counts per report id, stored under `path` on the first call and reused on later ones.

    Returns (id, spread, lake_rows), bucketed by id and spread, and (id, hot)
    for the hot ids. An id is hot with 1/HOT_ID_SHARE of all rows or more, so
    there are at most HOT_ID_SHARE of them, whatever the size of the lake. Hot
    ids have HOT_ID_SPREAD rows, numbered by `spread`, other ids one.

    The list of hot ids and the number of buckets are written last; without
    them the counts are taken anew, in a new folder.
    """
    try:
        about = spark.read.parquet(f"{path}/about").first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        about = None
    name = about["counts"] if about else f"counts_{uuid.uuid4().hex}"
    table = f"dronewatch_{name}"
    if about is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        hot_rows = F.greatest(F.lit(2), F.lit(reports.count() / HOT_ID_SHARE))
        counts = reports.groupBy("id").agg(F.count(F.lit(1)).alias("lake_rows"))
        last = F.when(F.col("lake_rows") >= hot_rows, HOT_ID_SPREAD - 1).otherwise(0)
        (counts.select("id", F.explode(F.sequence(F.lit(0), last)).alias("spread"), "lake_rows")
         .write.bucketBy(buckets, "id", "spread").sortBy("id", "spread").option("path", f"{path}/{name}")
         .saveAsTable(table))
        hot = spark.table(table).filter(F.col("spread") == 1).select("id", F.lit(True).alias("hot"))
        hot.write.parquet(f"{path}/hot_{name}")
        spark.createDataFrame([(name, buckets)], "counts string, buckets int").coalesce(1).write.parquet(f"{path}/about")
    elif not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} (id STRING, spread INT, lake_rows BIGINT) USING parquet "
                  f"CLUSTERED BY (id, spread) SORTED BY (id, spread) INTO {about['buckets']} BUCKETS "
                  f"LOCATION '{path}/{name}'")
    return spark.table(table), spark.read.schema("id string, hot boolean").parquet(f"{path}/hot_{name}")


def with_day_cell(reports: DataFrame, cell_deg: int = CELL_DEGREES) -> DataFrame:
    """Adds day (date of created) and coarse cell (cell_deg-degree floor), null cells for NaN and for values no int holds."""
    def cell(c):
        return F.when(F.isnan(c), F.lit(None)).otherwise(
            F.try_multiply(F.floor(F.col(c) / cell_deg), F.lit(cell_deg)).try_cast("int"))
    return reports.select(*REPORT_COLUMNS, F.to_date("created").alias("day"),
                          cell("latitude").alias("cell_lat"), cell("longitude").alias("cell_lon"))


def write_by_day_cell(reports: DataFrame, path: str, cell_deg: int = CELL_DEGREES) -> None:
    """Write the lake partitioned by day, cell_lat and cell_lon.

    Rows are clustered by the partition values with a REBALANCE, so each
    folder is written by as few tasks as possible, and adaptive execution
    splits a crowded (day, cell) over several tasks. Merging of small
    shuffle partitions is switched off for this write only: its cost is per
    file, not per byte, so many folders of few rows still need parallel
    writers.
    """
    laid = with_day_cell(reports, cell_deg)
    with session_settings(reports.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        (laid.hint("rebalance", "day", "cell_lat", "cell_lon")
         .write.mode("errorifexists").partitionBy("day", "cell_lat", "cell_lon").parquet(path))


def read_by_day_cell(spark: SparkSession, path: str) -> DataFrame:
    """Read a day/cell layout back; partition values keep their types."""
    schema = T.StructType(REPORT.fields + [T.StructField("day", T.DateType()),
                                          T.StructField("cell_lat", T.IntegerType()),
                                          T.StructField("cell_lon", T.IntegerType())])
    return spark.read.schema(schema).option("basePath", path).parquet(path)
