"""A sink that keeps the current result of a streaming aggregate as a table.

Aggregates run in update mode: each micro-batch emits only the groups it
changed. foreachBatch merges those rows into the previous snapshot (latest
row per key) and writes the whole result to ``<out>/batch_id=<n>``,
replacing that folder, so a batch replayed after a failure rewrites the
same snapshot and nothing is counted twice. Micro-batch ids run without
gaps (Spark runs a batch only when there is input and numbers each run
batch), so the previous snapshot is always ``batch_id=<n-1>``.

Readers open only the newest snapshot, so reading costs the size of the
result, not the length of the stream's history; each batch costs one pass
over the result (one row per group). Older snapshots stay in place for
readers still using them.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _snapshot(out_path: str, batch_id: int) -> str:
    return f"{out_path}/batch_id={batch_id}"


def snapshot_writer(out_path: str, keys: list[str]):
    """foreachBatch function merging a micro-batch's updated groups into a new snapshot."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cols = batch.columns
        if batch_id == 0:
            merged = batch
        else:
            prev = spark.read.schema(batch.schema).parquet(_snapshot(out_path, batch_id - 1))
            if keys:
                tagged = (prev.withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1))))
                others = [c for c in cols if c not in keys]
                merged = (tagged.groupBy(*keys)
                          .agg(F.max(F.struct("_new", F.struct(*others).alias("r"))).alias("_m"))
                          .select(*keys, *[F.col(f"_m.r.{c}").alias(c) for c in others]).select(*cols))
            else:
                merged = batch if not batch.isEmpty() else prev
        merged.write.mode("overwrite").parquet(_snapshot(out_path, batch_id))
    return write


def latest_snapshot_id(spark: SparkSession, out_path: str) -> int | None:
    """Id of the newest snapshot, from the folder names (a listing, no data is read)."""
    try:
        files = spark.read.option("basePath", out_path).parquet(f"{out_path}/batch_id=*").inputFiles()
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise
    ids = [int(m.group(1)) for f in files for m in [re.search(r"/batch_id=(\d+)/", f)] if m]
    return max(ids) if ids else None


def read_current_state(spark: SparkSession, out_path: str, schema: T.StructType,
                       batch_id: int | None = None) -> DataFrame:
    """The newest snapshot, or the one of `batch_id`; empty when no batch ran."""
    if batch_id is None:
        batch_id = latest_snapshot_id(spark, out_path)
    if batch_id is None or batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_snapshot(out_path, batch_id))
