"""Connected components of a graph, without a task that meets all of a large component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dronewatch.sources.workdir import new_run_folder, remove_run_folder

#: A key with one in so many of all rows is hot, so there are at most that many; its rows are joined in so many parts.
HOT_SHARE = 1000
HOT_PARTS = 64


def spread_join(rows: DataFrame, values: DataFrame, key: str, spread_by: str, total: int) -> DataFrame:
    """`rows` joined with one row of `values` per key, where any share of the rows may have the same key.

    Rows with a hot key are dealt to parts by the hash of `spread_by`, and their value is copied to each part.
    `total` is the number of rows, or about that.
    """
    hot = F.broadcast(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= max(2.0, total / HOT_SHARE))
                      .select(key, F.lit(HOT_PARTS).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(hot, key, "left").withColumn("_part", F.pmod(F.xxhash64(spread_by), parts).cast("int")).drop("_parts")
    copied = (values.join(hot, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
              .drop("_parts"))
    return dealt.join(copied, [key, "_part"]).drop("_part")


def connected_components(edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """(vid, label) for every vertex on an edge; label is the smallest vid of its component.

    Each round takes, for every vertex, the smallest label among itself and
    its neighbours, then jumps each label to its own label (pointer
    jumping), which halves chain lengths. Rounds stop when nothing changes;
    the round limit only guards against a non-terminating loop and raises.

    In the end all vertices of a component have one label, and a vertex may be
    the neighbour of all others, so both lookups spread the rows of hot keys.
    Every step is stored, and removed once the next round has been.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> tuple[DataFrame, str]:
        path = new_run_folder(spark, "components")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path), path

    und, _ = stored(edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
                    .unionByName(edges.select(F.col("dst").alias("u"), F.col("src").alias("v")))
                    .filter(F.col("u") != F.col("v")).distinct())
    labels, last = stored(und.select(F.col("u").alias("vid")).distinct().withColumn("label", F.col("vid")))
    n_edges, n_vertices = und.count(), labels.count()
    for _ in range(max_rounds):
        nearest = (spread_join(und, labels.withColumnRenamed("vid", "v"), "v", "u", n_edges)
                   .groupBy("u").agg(F.min("label").alias("m")))
        stepped, step = stored(labels.join(nearest, F.col("vid") == F.col("u"))
                               .select("vid", F.col("label").alias("old"), F.least("label", "m").alias("label")))
        parents = stepped.select(F.col("vid").alias("label"), F.col("label").alias("parent"))
        jumped, path = stored(spread_join(stepped, parents, "label", "vid", n_vertices)
                              .select("vid", "old", F.least("label", "parent").alias("label")))
        for done in (last, step):
            remove_run_folder(spark, done)
        labels, last = jumped.select("vid", "label"), path
        # The previous label travels with each row, so the check reads this one table.
        if jumped.filter(F.col("label") != F.col("old")).isEmpty():
            return labels
    raise RuntimeError("connected components did not converge")
