"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled but repeatable order.
A document's virtual finish time is the number of words its source has sent
when the document is through, divided by the source's target, so all sources
reach time 1 together when each has sent its target. Documents are released
in order of finish time until the total budget is spent. A source whose
target exceeds its size is sent again from the start, up to `max_repeats`
times.

Only DataFrame operations run here. No source is ever gathered in one task:
running totals are built inside small slices of the shuffled order and then
shifted by the totals of the slices before them.

Null texts have size 0 and are never taken. A null source is a source of its
own, last in order. Repeated rows count as separate documents. An empty table
gives an empty result. Further columns are carried along unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dronewatch.llm.quality import words
from dronewatch.sources.workdir import new_run_folder

#: Words per unit of virtual time are counted in this many steps when the cut is looked for.
TIME_STEPS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int, share: float = 1.0) -> DataFrame:
    """Target words per source, from rows (source, source_size).

    Sources in code point order (null last) get the weights in turn. The
    budget is `share` of all words. A target stops at max_repeats times its
    source's size; what is over is shared again by weight among the others
    until no target is above. Sources reach their limit in order of limit
    per weight, so one pass in that order settles who is limited.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights))
    limited = sizes.withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * max_repeats)
    everything = Window.partitionBy()
    earlier = (Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    left = limited.select(
        "source", "source_size", "weight", "most",
        (F.sum("source_size").over(everything) * F.lit(share)
         - F.coalesce(F.sum("most").over(earlier), F.lit(0))).alias("words_left"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))).alias("weight_left"))
    full = F.col("most") * F.col("weight_left") <= F.col("words_left") * F.col("weight")
    level = F.first(F.when(~full, F.col("words_left") / F.col("weight_left")), ignorenulls=True).over(
        Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first_open = left.withColumn("full", full).withColumn("level", level)
    return first_open.select("source", "source_size",
                             F.when(F.col("full"), F.col("most").cast("double"))
                             .otherwise(F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")))
                             .alias("target"))


def _order(seed: int, key: str, text: str) -> Column:
    """The shuffled place of a document in its source; the same in every run."""
    return F.xxhash64(F.lit(seed), F.col(f"`{key}`"), F.xxhash64(F.col(f"`{text}`")))


def schedule(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3, seed: int = 0,
             key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """One row per document: key, source, turn (its place in the shuffled order), size, source_size,
    target, before (words its source sends ahead of it in a pass) and copies (times the mix sends it)."""
    spark = docs.sparkSession
    path = new_run_folder(spark, "mix-sizes")
    (docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"),
                 F.size(words(F.col(f"`{text}`"))).cast("long").alias("size"), _order(seed, key, text).alias("turn"))
     .write.parquet(path))
    sized = spark.read.parquet(path)
    n_slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sized = sized.withColumn("slice", F.floor((F.col("turn") / F.lit(2.0 ** 64) + 0.5) * n_slices))

    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("source", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    starts = (starts.alias("a").join(targets.alias("t"), F.col("a.source").eqNullSafe(F.col("t.source")))
              .select("a.source", "slice", "start", "source_size", "target"))
    inside = (Window.partitionBy("source", "slice").orderBy("turn", "key", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("d")
              .join(starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
                    & (F.col("d.slice") == F.col("s.slice")))
              .select("key", "d.source", "turn", "size", "source_size", "target",
                      (F.col("start") + F.col("inside")).alias("before")))
    done = new_run_folder(spark, "mix-order")
    placed.write.parquet(done)
    placed = spark.read.parquet(done)
    sent = sum(F.when(finish_time(e) <= F.col("cut"), 1).otherwise(0) for e in range(max_repeats))
    return placed.crossJoin(F.broadcast(_cut(placed, max_repeats))).select(
        *placed.columns, F.when((F.col("size") > 0) & (F.col("target") > 0), sent).otherwise(0).alias("copies"))


def finish_time(repeat: int) -> Column:
    """Virtual time at which a document is through in pass `repeat` (from 0): words sent by target.

    Half of the document itself counts, so that cutting between whole
    documents errs to neither side of a target.
    """
    words_sent = F.lit(repeat) * F.col("source_size") + F.col("before") + F.col("size") / 2
    return words_sent / F.when(F.col("target") > 0, F.col("target"))


def _cut(placed: DataFrame, max_repeats: int) -> DataFrame:
    """One row: the latest finish time at which the words sent are still within the budget.

    Totals per time step show in which step the budget runs out; only the
    documents of that step are put in order.
    """
    copies = (placed.where("size > 0 AND target > 0")
              .select("size", F.explode(F.array(*(finish_time(e) for e in range(max_repeats)))).alias("time"))
              .where("time < 2").withColumn("step", F.floor(F.col("time") * TIME_STEPS)))
    budget = placed.agg(F.sum("size").alias("budget"))
    upto = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    crossing = (copies.groupBy("step").agg(F.sum("size").alias("words"))
                .withColumn("sent", F.sum("words").over(upto)).crossJoin(F.broadcast(budget)).where("sent > budget")
                .agg(F.min(F.struct("step", (F.col("sent") - F.col("words")).alias("earlier"), "budget")).alias("c"))
                .select("c.*"))
    in_step = (copies.groupBy("step", "time").agg(F.sum("size").alias("words"))
               .join(F.broadcast(crossing), "step"))
    upto = Window.partitionBy("step").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (in_step.withColumn("sent", F.col("earlier") + F.sum("words").over(upto)).where("sent <= budget")
            .agg(F.max("time").alias("time")))
    return crossing.crossJoin(F.broadcast(last)).select(
        F.coalesce("time", F.col("step") / TIME_STEPS - 1e-12, F.lit(2.0)).alias("cut"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3, seed: int = 0,
        key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The documents the mix sends, with all their columns, in order of virtual time; a repeat is a row of its own.

    A source sends a whole number of passes and then a part of its shuffled
    order, so the schedule comes down to one row per source and the texts
    are moved once, by the final sort.
    """
    plan = schedule(docs, weights, max_repeats, seed, key, source, text)
    marks = (plan.where("size > 0").groupBy(F.col("source").alias("m_source"))
             .agg(F.min("copies").alias("m_rest"), F.max(F.struct("copies", "turn")).alias("m_last"),
                  F.first(F.col("source_size") / F.col("target")).alias("m_pace")))
    plain = docs.columns
    named = docs.toDF(*(f"c{i}" for i in range(len(plain))))
    col = {c: f"c{i}" for i, c in enumerate(plain)}
    sent = (named.withColumn("m_turn", _order(seed, col[key], col[text]))
            .join(marks, F.col(col[source]).eqNullSafe(F.col("m_source")))
            .where(F.size(words(F.col(col[text]))) > 0)
            .withColumn("m_copies", F.when(F.col("m_turn") <= F.col("m_last.turn"), F.col("m_last.copies"))
                        .otherwise(F.col("m_rest")))
            .where("m_copies > 0")
            .withColumn("m_pass", F.explode(F.sequence(F.lit(1), F.col("m_copies")))))
    time = (F.col("m_pass") + F.col("m_turn") / F.lit(2.0 ** 64)) * F.col("m_pace")
    return sent.orderBy(time, "m_turn").select(*(F.col(col[c]).alias(c) for c in plain))
