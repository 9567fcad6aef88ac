"""Exact Jaccard join of documents by their word shingles, as a join in a metric space.

Two documents link when |A and B| / |A or B| of their shingle sets is at
least a threshold t. The Jaccard distance 1 - t is a metric, so distances to
a pivot tell which documents can be near each other:

1. Nearly all documents of a corpus have the greatest possible distance to
   any pivot, so regions cannot start from arbitrary pivots. Documents that
   agree in a band of min-hashes meet first, and are tied where signatures of
   all their min-hashes are alike enough. The tied groups are the Voronoi
   regions, each around its member of least hash. Documents that merely share
   a template meet but are not tied. A linked pair is in one region but for a
   chance of 1 in 10 million.
2. The documents of a small region are compared with each other. In a large
   one they are compared with the pivot first: those linked with it are
   connected, and need no comparison among themselves. The others lie in rings
   as wide as the link distance. By the triangle inequality a linked pair lies
   in one ring or in two neighbouring ones; documents are copied to the
   neighbours that exist, and to no others.
3. Rings are cut in blocks of bounded size, pairs of blocks are joined exactly
   in separate tasks, and only as many links leave a task as keep its
   documents connected.

Documents with equal sets are one vertex throughout, however many there are.

A text shorter than a shingle is one shingle; a null text or one without
words has no shingles and links with nothing. Null ids are never chosen to
name a group while another id is there. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dronewatch.llm import shingles
from dronewatch.llm.pieces import in_parts, texts_of
from dronewatch.operators.components import connected_components, spread_join
from dronewatch.sources.workdir import new_run_folder, shared_root

BAND_ROWS = 5
#: Chance that a pair exactly at the threshold agrees in no band, and that its signatures are not alike.
MISSED = 5e-8
#: A block holds about so many documents, and so many shingles, at most.
BLOCK = 512
BLOCK_SHINGLES = 500_000
#: A band shared by more documents is cut in blocks.
BUCKET = 4096
#: Equal sets are reported once per task, among the last so many.
SEEN_LIMIT = 1_000_000


def n_bands(percent: int) -> int:
    return int(log(MISSED) / log(1 - (percent / 100) ** BAND_ROWS)) + 1


def least_agreement(percent: int) -> int:
    """Minima of two linked documents that agree in two bits, at least, but for a chance of MISSED."""
    count, share = n_bands(percent) * BAND_ROWS, percent / 100 + (1 - percent / 100) / 4
    fewer, least = (1 - share) ** count, 0
    while fewer <= MISSED:
        least += 1
        fewer += comb(count, least) * share ** least * (1 - share) ** (count - least)
    return least


def sketch(docs: DataFrame, width: int, percent: int, key: str, text: str) -> DataFrame:
    """Per document: key, text_hash, n_shingles, set_hash, bands and signature (null where the task had the set before)."""
    count = n_bands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in in_parts(batches):
            sets = [shingles.shingles(t, width) for t in texts_of(batch)]
            hashes = [shingles.set_hash(s) if len(s) else None for s in sets]
            seen = seen if len(seen) < SEEN_LIMIT else set()
            new = [h is not None and h not in seen and not seen.add(h) for h in hashes]
            fresh = [s for s, n in zip(sets, new) if n]
            found = zip(*shingles.bands(fresh, count, BAND_ROWS)) if fresh else iter(())
            made = [next(found) if n else (None, None) for n in new]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["text_hash"], pa.array(map(len, sets), pa.int64()), pa.array(hashes, pa.int64()),
                 pa.array([b for b, _ in made], pa.list_(pa.int64())),
                 pa.array([s if s is None else s.tobytes() for _, s in made], pa.binary())],
                names=["key", "text_hash", "n_shingles", "set_hash", "bands", "signature"])
        shingles.forget_words()

    chosen = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"),
                         F.xxhash64(F.col(f"`{text}`")).alias("text_hash"))
    return chosen.mapInArrow(run, f"key {chosen.schema['key'].dataType.simpleString()}, text_hash long, "
                                  "n_shingles long, set_hash long, bands array<long>, signature binary")


def connect(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of a[i] and b[i]; a group's label is its smallest member."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low < high
        if not apart.any():
            return label
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]


def alike(bucket: np.ndarray, signature: np.ndarray, n_minima: int, least: int) -> np.ndarray:
    """For every row, the first row of those it is tied with, directly or through others, in its bucket.

    Rows of one bucket lie together. Each is compared with the rows after it, of all buckets at once; rows that
    are tied already are not compared again.
    """
    label = np.arange(len(bucket))
    at, step = np.arange(len(bucket)), 1
    while len(at):
        at = at[at + step < len(bucket)]
        at = at[bucket[at] == bucket[at + step]]
        apart = at[label[at] != label[at + step]]
        near = apart[shingles.agreeing(signature[apart], signature[apart + step], n_minima) >= least]
        if len(near):
            label = connect(label, near, near + step)
        step += 1
    return label


def ties(sketched: DataFrame, percent: int) -> DataFrame:
    """(src, dst): shingle sets that share a band and are alike by their signatures, as few as connect them all."""
    members = sketched.where("bands IS NOT NULL").select("set_hash", "signature", F.explode("bands").alias("band"))
    shared = (members.groupBy("band").agg(F.min("set_hash").alias("least"), F.max("set_hash").alias("most"),
                                          F.ceil(F.count(F.lit(1)) / BUCKET).cast("int").alias("blocks"))
              .where("least < most").select("band", "blocks"))
    own = F.pmod(F.xxhash64("set_hash"), F.col("blocks")).cast("int")
    met = (members.join(shared, "band").withColumn("own", own)
           .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select(F.xxhash64("band", F.least("own", "with"), F.greatest("own", "with")).alias("bucket"), "set_hash", "signature"))
    n_minima, least = n_bands(percent) * BAND_ROWS, least_agreement(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            ids = rows["set_hash"].to_numpy()
            signature = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint64).reshape(len(ids), -1)
            first = ids[alike(rows["bucket"].to_numpy(), signature, n_minima, least)]
            new = first != ids
            return pa.RecordBatch.from_arrays([pa.array(first[new]), pa.array(ids[new])], names=["src", "dst"])

        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            buckets = held["bucket"].to_numpy()
            last = int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0
            if last:  # the last bucket may go on in the next batch
                yield found(held.slice(0, last))
                held = held.slice(last)
        if held is not None and len(held):
            yield found(held)

    # With the hashes in order, most bands tie a document to the same one, and equal ties merge.
    return met.repartition("bucket").sortWithinPartitions("bucket", "set_hash").mapInArrow(run, "src long, dst long").distinct()


def links_between(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """For every set, the first set it is connected with by links between side 0 and side 1 (or within side 0,
    if there is no other side)."""
    n = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), n)
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[code] > 1  # a shingle of one set alone is in no intersection
    owner, code = owner[shared], np.unique(code[shared], return_inverse=True)[1]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    step = 8192
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, step):
        a, b = np.searchsorted(code, [first, first + step])
        held = np.zeros((len(sets), step), np.float32)
        held[owner[a:b], code[a:b] - first] = 1
        both += held @ held.T
    linked = 100 * both.astype(np.int64) >= percent * (n[:, None] + n[None, :] - both.astype(np.int64))
    if side.any():
        linked &= side[:, None] != side[None, :]
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        least = np.where(linked, label[None, :], len(sets)).min(axis=1)
        if (least == label).all():
            return label
        label = least


def blocks_for(documents: Column, n: Column) -> Column:
    return F.ceil(F.greatest(documents / BLOCK, n / BLOCK_SHINGLES)).cast("int")


def links(docs: DataFrame, sketched: DataFrame, width: int, percent: int, key: str, text: str) -> DataFrame:
    """(src, dst): links between distinct shingle sets that connect all sets linked directly or through others."""
    spark = docs.sparkSession
    region = connected_components(ties(sketched, percent)).select(F.col("vid").alias("set_hash"), F.col("label").alias("pivot"))
    # One document stands for each set; with its id in the key, many copies of a text spread over all tasks.
    chosen = (sketched.where("set_hash IS NOT NULL").groupBy("set_hash", "n_shingles")
              .agg(F.min(F.struct("text_hash", "key")).alias("d")).join(region, "set_hash")
              .select("pivot", "set_hash", "n_shingles", F.col("d.text_hash").alias("h"), F.col("d.key").alias("k")))
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"),
                        F.xxhash64(F.col(f"`{text}`")).alias("text_hash"))
    texts = texts.join(chosen, (F.col("text_hash") == F.col("h")) & F.col("key").eqNullSafe(F.col("k"))).select(
        "pivot", "set_hash", "n_shingles", "text")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            packed = [shingles.shingles(t, width).tobytes() for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(packed, pa.binary())],
                                             names=[*batch.schema.names[:3], "members"])
        shingles.forget_words()

    path = new_run_folder(spark, "shingle-sets")
    texts.mapInArrow(sets_of, "pivot long, set_hash long, n_shingles long, members binary").write.parquet(path)
    # Equal texts under one key give one set several times.
    sets = spark.read.parquet(path)
    sizes = sets.groupBy("pivot").agg(blocks_for(F.count(F.lit(1)), F.sum("n_shingles")).alias("blocks"))
    width_of_ring = (1 - percent / 100) * 1.001

    @F.pandas_udf("int")
    def ring(members: pd.Series, pivots: pd.Series) -> pd.Series:
        def one(a: np.ndarray, b: np.ndarray) -> int:
            both = len(np.intersect1d(a, b, assume_unique=True))
            either = len(a) + len(b) - both
            return 0 if 100 * both >= percent * either else max(1, int((1 - both / either) / width_of_ring))
        return pd.Series([one(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(members, pivots)],
                         dtype="int32")

    large = sets.join(sizes.where("blocks > 1").select("pivot"), "pivot")
    pivots = (large.where("set_hash = pivot").select("pivot", F.col("members").alias("pivot_members"))
              .dropDuplicates(["pivot"]))
    rings = new_run_folder(spark, "shingle-rings")
    total = sets.count()
    (spread_join(large, pivots, "pivot", "set_hash", total)
     .select("pivot", "set_hash", "n_shingles", ring("members", "pivot_members").alias("ring")).write.parquet(rings))
    ringed = spark.read.parquet(rings)
    around_pivots = ringed.where("ring = 0 AND set_hash != pivot").select(F.col("pivot").alias("src"), F.col("set_hash").alias("dst"))
    cut = (ringed.groupBy("pivot", "ring").agg(blocks_for(F.count(F.lit(1)), F.sum("n_shingles")).alias("blocks"))
           .groupBy("pivot").agg(F.map_from_entries(F.collect_list(F.struct("ring", "blocks"))).alias("cut")))
    # A small region is a single ring of one block.
    small = sizes.where("blocks = 1").select("pivot", F.create_map(F.lit(1), F.lit(1)).alias("cut"))
    placed = (sets.join(small, "pivot").withColumn("ring", F.lit(1))
              .unionByName(sets.join(spread_join(ringed.distinct(), cut, "pivot", "set_hash", total),
                                    ["pivot", "set_hash", "n_shingles"])))
    own = F.struct("ring", F.pmod(F.xxhash64("set_hash"), F.col("cut")[F.col("ring")]).cast("int").alias("block"))

    def blocks_of(shift: int) -> Column:
        """All blocks of the same ring or a neighbouring one, if it exists; the pivot connects its own ring already."""
        other = F.col("ring") + shift
        needed = F.col("cut")[other].isNotNull() & ((F.col("ring") > 0) | (other > 0))
        return F.when(needed, F.transform(F.sequence(F.lit(0), F.col("cut")[other] - 1),
                                          lambda b: F.struct(other.alias("ring"), b.alias("block")))).otherwise(F.array())

    tasks = (placed.withColumn("own", own).withColumn("with", F.explode(F.concat(blocks_of(-1), blocks_of(0), blocks_of(1))))
             .select("pivot", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"),
                     (F.col("own") > F.col("with")).alias("upper"), "set_hash", "members"))

    def join_blocks(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["set_hash"].to_numpy()
        first = rows["low"].iloc[0] == rows["high"].iloc[0]
        side = rows["upper"].to_numpy(bool)
        if len(ids) < 2 or not first and side.all() or not first and not side.any():
            return pd.DataFrame({"src": [], "dst": []}, dtype="int64")
        label = links_between([np.frombuffer(m, np.uint64) for m in rows["members"]], side, percent)
        new = ids[label] != ids
        return pd.DataFrame({"src": ids[new], "dst": ids[label][new]})

    return tasks.groupBy("pivot", "low", "high").applyInPandas(join_blocks, "src long, dst long").unionByName(around_pivots)


def groups(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, text_hash, n_shingles, group (the smallest key reachable by links, itself included) and root.

    The root tells groups apart even where keys are null or repeated; it is null for a document without words.
    """
    spark = docs.sparkSession
    shared_root(spark)
    path = new_run_folder(spark, "shingle-sketch")
    sketch(docs, width, percent, key, text).write.parquet(path)
    sketched = spark.read.parquet(path)
    joined = connected_components(links(docs, sketched, width, percent, key, text))
    named = (sketched.where("set_hash IS NOT NULL").groupBy("set_hash").agg(F.min("key").alias("least"))
             .join(joined.withColumnRenamed("vid", "set_hash"), "set_hash", "left")
             .select("set_hash", F.coalesce("label", "set_hash").alias("root"), "least"))
    names = new_run_folder(spark, "shingle-groups")
    (named.join(named.groupBy("root").agg(F.min("least").alias("group")), "root").select("set_hash", "group", "root")
     .write.parquet(names))
    return (sketched.join(spark.read.parquet(names), "set_hash", "left")
            .select("key", "text_hash", "n_shingles", F.coalesce("group", "key").alias("group"), "root"))


def without_near_copies(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """The documents with one left of every group, the one of smallest key; documents without words all stay."""
    found = groups(docs, width, percent, key, text).where("n_shingles > 0")
    stay = found.groupBy("root").agg(F.min(F.struct(F.col("key").isNull(), "key", "text_hash")).alias("d")).select(
        F.col("d.key").alias("stay_key"), F.col("d.text_hash").alias("stay_hash"))
    plain = docs.columns
    named = docs.toDF(*(f"c{i}" for i in range(len(plain))))
    own_key, own_text = f"c{plain.index(key)}", f"c{plain.index(text)}"
    hashed = named.withColumn("own_hash", F.xxhash64(own_text))
    has_words = F.coalesce(F.col(own_text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    one_each = (hashed.where(has_words).join(stay, (F.col("own_hash") == F.col("stay_hash"))
                                             & F.col(own_key).eqNullSafe(F.col("stay_key")), "left_semi")
                .dropDuplicates(["own_hash", own_key]))
    return one_each.unionByName(hashed.where(~has_words)).drop("own_hash").toDF(*plain)
