"""How filters act together: what each removes, alone and after others, in every order.

A document that fails filters F survives exactly the sets of filters that hold
none of F. With up to five filters there are at most 32 sets, so one 32-bit word
per document says which sets it survives, one bit each. Adding up the words bit
by bit gives the survivors of every set, and those counts answer all questions
about orders: what is left after a step is what its set of filters leaves.

Words are added with carry-save adders: three words of equal weight become one
of that weight and one of double weight, a whole array at a time.

Filters are named by single letters. A null text counts as empty. Documents with
a null id come last in the order of ids. An empty table has no parts, and so
gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dronewatch.sources.workdir import new_run_folder

MOST_FILTERS = 5
#: Sums are kept for so many parts in a task, then handed on.
PARTS_AT_ONCE = 4096
_CAPITALS = bytes(range(0x41, 0x5B))
_CONTINUING = bytes(range(0x80, 0xC0))


def few_words(text: bytes, words: list[bytes]) -> bool:
    return len(words) < 100


def repeated_words(text: bytes, words: list[bytes]) -> bool:
    return 100 * len(set(words)) < 80 * len(words)


def many_capitals(text: bytes, words: list[bytes]) -> bool:
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return 100 * capitals > 10 * len(text.translate(None, _CONTINUING))


def odd_symbols(text: bytes, words: list[bytes]) -> bool:
    return len(text.translate(None, b"#$%&*|")) < len(text)


#: Tests of one text: of its UTF-8 bytes and its words, separated by the ASCII blanks 0x20 and 0x09 to 0x0D.
TEXT_FILTERS = {"A": few_words, "B": repeated_words, "C": many_capitals, "D": odd_symbols}
COPY_FILTER = "E"


def judged(docs: DataFrame, filters: dict[str, Callable[[bytes, list[bytes]], bool]], part: str, key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """(key, part, digest, fails): which filters each text fails, one bit each in the order given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = [(1 << i, test) for i, test in enumerate(filters.values())]
        for batch in batches:
            digests, fails = [], []
            for body in batch["text"]:
                body = body.as_py() or b""
                words = body.split()
                digests.append(sha256(body).digest())
                fails.append(sum(bit for bit, test in tests if test(body, words)))
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["part"], pa.array(digests, pa.binary()), pa.array(fails, pa.int32())],
                names=["key", "part", "digest", "fails"])

    chosen = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
                         F.col(f"`{text}`").cast("binary").alias("text"))
    return chosen.mapInArrow(run, f"key {chosen.schema['key'].dataType.simpleString()}, part string, "
                                  "digest binary, fails int")


def with_labels(rows: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """The same rows with good_lost and toxic_lost: whether the document is labelled good, and toxic."""
    known = labels.groupBy(F.col(f"`{key}`").alias("_key")).agg(
        F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost"))
    named = rows.where("key IS NOT NULL").join(known, F.col("key") == F.col("_key"), "left").drop("_key")
    return named.unionByName(rows.where("key IS NULL"), allowMissingColumns=True).na.fill(False, ["good_lost", "toxic_lost"])


def with_copies(rows: DataFrame, bit: int) -> DataFrame:
    """The same rows, with `bit` added to `fails` where a smaller key has the same text.

    The first key of each text is looked up by key and text, so many copies of one text spread over all tasks.
    """
    firsts = (rows.groupBy("digest").agg(F.min("key").alias("key"))
              .select(F.col("key").alias("_key"), F.col("digest").alias("_digest"), F.lit(0).alias("_copy")))
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("digest") == F.col("_digest"))
    return (rows.join(firsts, same, "left").withColumn("fails", F.col("fails") + F.coalesce("_copy", F.lit(1 << bit)))
            .drop(*firsts.columns))


def survival_words(n_filters: int) -> np.ndarray:
    """For each set of failed filters, the word of the filter sets that a document survives."""
    sets = np.arange(1 << n_filters)
    return np.array([sum(1 << int(s) for s in sets if not s & failed) for failed in sets], np.uint32)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the words have each of the 32 bits set."""
    counts, weight = np.zeros(32, np.int64), 0
    while len(words):
        carried = []
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n:2 * n], words[2 * n:3 * n]
            odd = a ^ b
            carried.append((a & b) | (odd & c))
            words = np.concatenate([odd ^ c, words[3 * n:]])
        for word in words:
            counts += (word >> np.arange(32, dtype=np.uint32) & 1).astype(np.int64) << weight
        words = np.concatenate(carried) if carried else words[:0]
        weight += 1
    return counts


def survivors(rows: DataFrame, n_filters: int, groups: list[str]) -> DataFrame:
    """(part, counts): for each part the survivors of every filter set, of all rows and of those in each group.

    `rows` has part, fails and one boolean column per name in `groups`; `counts` holds an array of
    2 ** n_filters numbers for all rows, then one for each group.
    """
    size = 1 << n_filters

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = survival_words(n_filters)
        sums: dict[str, np.ndarray] = {}

        def found() -> pa.RecordBatch:
            flat = pa.array(np.array(list(sums.values()), np.int64).reshape(-1))
            ends = pa.array(np.arange(len(sums) + 1, dtype=np.int32) * size * (len(groups) + 1))
            return pa.RecordBatch.from_arrays([pa.array(sums, pa.string()), pa.ListArray.from_arrays(ends, flat)],
                                              names=["part", "counts"])

        for batch in batches:
            parts = batch["part"].dictionary_encode()
            which = parts.indices.to_numpy()
            words = table[batch["fails"].to_numpy()]
            chosen = [np.ones(len(words), bool), *(batch[g].to_numpy(zero_copy_only=False) for g in groups)]
            order = np.argsort(which, kind="stable")
            edges = np.searchsorted(which[order], np.arange(len(parts.dictionary) + 1))
            for i, part in enumerate(parts.dictionary.to_pylist()):
                own = order[edges[i]:edges[i + 1]]
                counts = np.concatenate([bit_counts(words[own[c[own]]])[:size] for c in chosen])
                sums[part] = sums[part] + counts if part in sums else counts
            if len(sums) > PARTS_AT_ONCE:
                yield found()
                sums.clear()
        if sums:
            yield found()

    counted = rows.select("part", "fails", *groups).mapInArrow(run, "part string, counts array<long>")
    return (counted.select("part", F.posexplode("counts").alias("at", "n")).groupBy("part", "at").agg(F.sum("n").alias("n"))
            .groupBy("part").agg(F.sort_array(F.collect_list(F.struct("at", "n"))).alias("c"))
            .select("part", F.col("c.n").alias("counts")))


def every_order(counted: DataFrame, letters: str, groups: list[str]) -> DataFrame:
    """One row per part, order of all filters, and step in it, from the counts of `survivors`.

    kept, removed, redundant (fails the filter, removed before), unique_fails (fails no other filter), one column
    per group (its removed rows), and shapley (removed by the filter at its place in each order, over all orders).
    """
    n = len(letters)
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(letters[j] for j in order), step, i, before, before | 1 << i))
            before |= 1 << i
    names, step, which, before, after = (np.array(x) for x in zip(*steps))
    full = (1 << n) - 1
    without = [[s for s in range(1 << n) if not s >> i & 1] for i in range(n)]
    weights = [factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) for s in range(full)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                left, *others = np.array(counts, np.int64).reshape(len(groups) + 1, -1)
                failing = np.array([left[0] - left[1 << i] for i in range(n)])
                only = np.array([left[full ^ 1 << i] - left[full] for i in range(n)])
                shares = np.array([sum(weights[s] * int(left[s] - left[s | 1 << i]) for s in without[i])
                                   for i in range(n)], np.int64)
                removed = left[before] - left[after]
                columns = [left[after], removed, failing[which] - removed, only[which],
                           *(g[before] - g[after] for g in others), shares[which]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(names)), pa.array(names.tolist()), pa.array(step.astype(np.int32)),
                     *map(pa.array, columns)],
                    names=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *groups,
                           "shapley"])

    longs = ["kept", "removed", "redundant", "unique_fails", *groups, "shapley"]
    return counted.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"`{c}` long" for c in longs))


def audit(docs: DataFrame, labels: DataFrame, part: str = "lang", key: str = "doc_id", text: str = "text") -> DataFrame:
    """What the text filters and the copy filter remove per part, in every order, of all and of labelled documents."""
    spark = docs.sparkSession
    path = new_run_folder(spark, "filter-audit")
    judged(docs, TEXT_FILTERS, part, key, text).write.parquet(path)
    rows = with_copies(with_labels(spark.read.parquet(path), labels, key), len(TEXT_FILTERS))
    groups = ["good_lost", "toxic_lost"]
    letters = "".join(TEXT_FILTERS) + COPY_FILTER
    return every_order(survivors(rows, len(letters), groups), letters, groups)
