"""Near copies among embeddings, found by counting collisions of one-dimensional projections.

Vectors are compared within a label only. Two near vectors have nearly equal
projections on any line. On many random lines, a window is centred on each
vector's projection; vectors that fall in each other's window often enough
are candidates, and their cosine decides.

So that not all vectors of a label meet, each of several tables cuts the
label in cells by the signs of a few further projections, and windows are
only looked at inside a cell. The number of cells follows the size of the
largest label, the number of tables and the needed count of collisions follow
from the recall asked for at the threshold. Cells with more than BLOCK
vectors are compared block by block in separate tasks; a task returns as many
links as keep its vectors connected, never all pairs. In the end the links of
each vector are counted exactly within its group, again in blocks.

Null and zero vectors, vectors with null or non-finite components and vectors
without a label link with nothing. Equal vectors are separate vectors. Null
ids are never chosen to name a group while another id is there. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dronewatch.operators.components import connected_components
from dronewatch.sources.workdir import new_run_folder, shared_root

BLOCK = 256
CELL = 64
LINES = 16
#: Half the width of a window, in standard deviations of the projected difference of a pair at the threshold.
SPREAD = 2.0


def n_tables(cosine: float, bits: int, miss: float) -> int:
    """Tables after which a pair at the threshold has shared a cell, but for a chance of `miss`."""
    same_cell = (1 - acos(cosine) / pi) ** bits
    return 1 if same_cell == 1 else max(1, ceil(log(miss) / log(1 - same_cell)))


def needed_collisions(miss: float) -> int:
    """The most collisions on LINES lines that a pair at the threshold reaches, but for a chance of `miss`."""
    inside = erf(SPREAD / sqrt(2))
    chance = 0.0
    for count in range(LINES + 1):
        chance += comb(LINES, count) * inside ** count * (1 - inside) ** (LINES - count)
        if chance > miss:
            return count
    return LINES


def directions(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).standard_normal((size, count))


def unit(packed: pd.Series) -> np.ndarray:
    v = np.stack([np.frombuffer(x, np.float64) for x in packed])
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def usable(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """(row, key, label, size, packed): packed is null where a vector can link with nothing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for v, own in zip(batch["vector"].to_pylist(), batch["label"].to_pylist()):
                a = np.array(v, np.float64) if v and own is not None else np.zeros(0)  # None becomes NaN
                length = np.abs(a).max(initial=0)
                packed.append((a / length).tobytes() if np.isfinite(a).all() and length else None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([p and len(p) // 8 for p in packed], pa.int32()),
                 pa.array(packed, pa.binary())], names=["row", "key", "label", "size", "packed"])

    chosen = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{key}`").alias("key"),
                            F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").alias("vector"))
    kinds = {f.name: f.dataType.simpleString() for f in chosen.schema}
    path = new_run_folder(vectors.sparkSession, "vectors")
    chosen.mapInArrow(run, f"row long, key {kinds['key']}, label {kinds['label']}, size int, packed binary"
                      ).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _in_blocks(rows: DataFrame, group: list[str]) -> DataFrame:
    """Copies of the rows for every pair of blocks of their group: low and high block, and whether a row is in high."""
    sizes = rows.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("row"), blocks).cast("int")
    return (rows.join(sizes, group, "left").withColumn("own", own)
            .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("low", F.least("own", "with")).withColumn("high", F.greatest("own", "with"))
            .withColumn("upper", F.col("own") > F.col("with")).drop("own", "with", "blocks"))


def _near(rows: pd.DataFrame, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors, and which pairs may be compared in this task: across its two blocks, or within the only one."""
    v = unit(rows["packed"])
    upper = rows["upper"].to_numpy(bool)
    across = rows["low"].iloc[0] != rows["high"].iloc[0]
    may = upper[:, None] != upper[None, :] if across else ~np.eye(len(v), dtype=bool)
    return v, may


def links(vectors: DataFrame, cosine: float, miss: float) -> DataFrame:
    """(src, dst) rows whose vectors reach the cosine; enough of them to connect every group."""
    largest = vectors.where("packed IS NOT NULL").groupBy("label").count().agg(F.max("count")).first()[0] or 1
    bits = max(0, ceil(log2(largest / CELL)))
    tables = n_tables(cosine, bits, miss)
    window = SPREAD * sqrt(2 - 2 * cosine)
    needed = needed_collisions(miss)

    @F.pandas_udf("array<long>")
    def cells(packed: pd.Series) -> pd.Series:
        out: list = [None] * len(packed)
        for size, at in packed.groupby(packed.map(len).to_numpy()).indices.items():
            signs = unit(packed.iloc[at]) @ directions(size // 8, tables * bits, 1) > 0
            codes = signs.reshape(len(at), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
            for i, c in zip(at, codes.astype(np.int64).tolist()):
                out[i] = c
        return pd.Series(out)

    met = vectors.where("packed IS NOT NULL").select(
        "row", "label", "size", "packed", F.posexplode(cells("packed")).alias("table", "cell"))

    def collide(rows: pd.DataFrame) -> pd.DataFrame:
        v, may = _near(rows, cosine)
        hits = np.zeros(may.shape, np.int8)
        for at in (v @ directions(v.shape[1], LINES, 2)).T:
            order = np.argsort(at)
            first = np.searchsorted(at[order], at - window)
            last = np.searchsorted(at[order], at + window, "right")
            place = np.empty(len(at), np.int64)
            place[order] = np.arange(len(at))
            hits += (place[None, :] >= first[:, None]) & (place[None, :] < last[:, None])
        a, b = np.nonzero((hits >= needed) & may)
        real = np.einsum("ij,ij->i", v[a], v[b]) >= cosine
        linked = np.eye(len(v), dtype=bool)
        linked[a[real], b[real]] = linked[b[real], a[real]] = True
        label = np.arange(len(v))
        while ((least := np.where(linked, label[None, :], len(v)).min(axis=1)) != label).any():
            label = least
        ids, new = rows["row"].to_numpy(), label != np.arange(len(v))
        return pd.DataFrame({"src": ids[new], "dst": ids[label][new]})

    group = ["label", "size", "table", "cell"]
    return _in_blocks(met, group).groupBy(*group, "low", "high").applyInPandas(collide, "src long, dst long")


def near_copies(vectors: DataFrame, cosine: float = 0.93, miss: float = 1e-4, key: str = "vec_id",
                vector: str = "embedding", label: str = "label") -> DataFrame:
    """Per vector: key, n_links (other vectors at or above the cosine) and group (smallest key reachable by links)."""
    spark = vectors.sparkSession
    shared_root(spark)
    ready = usable(vectors, key, vector, label)
    group = connected_components(links(ready, cosine, miss)).select(F.col("vid").alias("row"),
                                                                    F.col("label").alias("root"))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        v, may = _near(rows, cosine)
        return pd.DataFrame({"row": rows["row"], "n": ((np.einsum("id,jd->ij", v, v) >= cosine) & may).sum(axis=1)})

    grouped = ready.join(group, "row").select("row", "root", "packed")
    counted = (_in_blocks(grouped, ["root"]).groupBy("root", "low", "high").applyInPandas(count, "row long, n long")
               .groupBy("row").agg(F.sum("n").alias("n")))
    names = ready.join(group, "row").groupBy("root").agg(F.min("key").alias("least"))
    found = group.join(names, "root").join(counted, "row").select("row", "n", "least")
    return ready.join(found, "row", "left").select(
        F.col("key").alias(key), F.coalesce("n", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("least", "key").alias("group"))
