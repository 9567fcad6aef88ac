"""Approximate statistics with bounded error, for tables too large to count exactly."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle

from dronewatch.sources.workdir import shared_root

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_ids(lake: DataFrame, feed_reports: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ids in the lake, in the feed and in both together.

    One pass over the union: each row carries its side, and the three
    HyperLogLog sketches (lake only, feed only, all) are built in the same
    aggregate, merged across tasks without a shuffle of the ids themselves.
    """
    both = (lake.select("id", F.lit(True).alias("_lake"))
            .unionByName(feed_reports.select("id", F.lit(False).alias("_lake"))))
    return both.agg(
        F.approx_count_distinct(F.when(F.col("_lake"), F.col("id")), rsd).alias("lake_ids"),
        F.approx_count_distinct(F.when(~F.col("_lake"), F.col("id")), rsd).alias("feed_ids"),
        F.approx_count_distinct("id", rsd).alias("all_ids"),
    )


def quantiles_by(df: DataFrame, group: str, value: str, probs: dict[str, float],
                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of `value` per `group` (Greenwald-Khanna sketches, merged per task)."""
    ps = list(probs.values())
    q = F.percentile_approx(F.col(value), ps, accuracy)
    out = df.groupBy(group).agg(q.alias("_q"))
    return out.select(group, *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Per-task heavy-hitter summary of the `key` column (Misra-Gries, merged per Arrow batch).

    Every key with more than n_task / (capacity + 1) rows in the task keeps
    a counter; each counter undercounts by at most n_task / (capacity + 1).
    Counters are a pandas Series indexed by key, so merging a batch is one
    aligned addition and trimming is one selection, never a loop over keys.
    """
    counts = pd.Series(dtype="int64")
    n = 0
    for b in batches:
        n += len(b)
        counts = counts.add(b["key"].value_counts(), fill_value=0).astype("int64")
        if len(counts) > capacity:
            cut = counts.nlargest(capacity + 1).iloc[-1]
            counts = counts[counts > cut] - cut
    # The task's row count travels as the one row with a null key.
    yield pd.DataFrame({"key": pd.Series([None] + list(counts.index), dtype="object"),
                        "count": np.concatenate([[n], counts.to_numpy(dtype="int64")])})


def heavy_keys(records: DataFrame, min_share: float = 0.01, capacity: int = 1000) -> DataFrame:
    """Keys holding at least `min_share` of the non-null-key records, with their counts.

    1. Each task summarizes its keys with Misra-Gries (at most `capacity`
       counters, Arrow batches through mapInPandas) and reports its row
       count; summaries are added up per key and stored once. A key's
       summed counter is at most n / (capacity + 1) below its true count,
       so every key with min_share * n rows keeps a sum of at least
       (min_share - 1/(capacity+1)) * n.
    2. Only keys reaching that bound are candidates; there are at most
       1 / (min_share - 1/(capacity+1)) of them, so they are broadcast.
    3. Candidates are counted exactly in a second pass and filtered.
    """
    if min_share * (capacity + 1) <= 1:
        raise ValueError("capacity + 1 must exceed 1 / min_share, else the number of candidates has no bound")
    shared_root(records.sparkSession)  # the summed summaries are checkpointed there
    keys = records.filter(F.col("key").isNotNull()).select("key")
    summaries = keys.mapInPandas(lambda it: _misra_gries(it, capacity), "key string, count bigint")
    summed = summaries.groupBy("key").agg(F.sum("count").alias("s")).checkpoint()
    n = summed.filter(F.col("key").isNull()).select("s").first()
    n = int(n["s"]) if n and n["s"] else 0
    if n == 0:
        return records.sparkSession.createDataFrame([], "key string, est_count bigint")
    bound = (min_share - 1.0 / (capacity + 1)) * n
    cands = summed.filter(F.col("key").isNotNull() & (F.col("s") >= bound)).select("key")
    exact = (keys.join(F.broadcast(cands), "key")
             .groupBy("key").agg(F.count(F.lit(1)).alias("est_count")))
    return exact.filter(F.col("est_count") >= F.lit(min_share * n))
