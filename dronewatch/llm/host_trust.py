"""Judging URLs by rules, and hosts without a rule by whom they link to and who links to them.

Hosts form a graph: an edge for every link from a page of one host to
another host, and edges both ways between a host and its parent domain.
Trust starts at hosts whose pages the rules allow and follows the links
(whom a trusted host links to is likely good). Distrust starts at hosts whose
pages the rules block and follows the links backwards (who links to a bad
host is likely bad). Both are personalised PageRanks. A host with much more
distrust than trust is blocked, every other one allowed.

A URL that is null or has no `://` has an empty host and path, fits no rule,
and is allowed. Null markup has no links. Rows are judged one by one, so
repeated rows and ids need no care; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dronewatch.sources.workdir import shared_root

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>:]+)"""

#: Edges and scores a task handles in a round.
TASK_ROWS = 100_000


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to `?` or `#`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose domain is the host or a parent of it and whose path begins the URL's; else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, _, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}"),
                           F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def links(pages: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """Edges (src, dst, n) between different hosts: links on pages, and ties to the parent domain."""
    linked = (pages.select(F.col(host).alias("src"), F.explode(F.array_distinct(F.regexp_extract_all(
        F.col(html), F.lit(_LINK), F.lit(1)))).alias("dst"))
        .select("src", F.translate("dst", _UPPER, _LOWER).alias("dst")).groupBy("src", "dst").count())
    tied = (pages.select(F.col(host).alias("src")).distinct()
            .select("src", F.regexp_extract("src", r"^[^.]+\.([^.]+\..+)$", 1).alias("dst")).where("dst != ''")
            .withColumn("count", F.lit(1).cast("long")))
    back = tied.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "count")
    return (linked.unionByName(tied).unionByName(back).where("src != dst AND src != ''")
            .groupBy("src", "dst").agg(F.sum("count").alias("n")))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Personalised PageRank of trust along the edges and of distrust against them.

    seeds: (host, trust, distrust). Returns the same columns for every host
    that either reaches, however far. Every round moves on what the last one
    brought, until that is at most `tolerance` of the score of each host; no
    later round would bring a larger share. Each round is checkpointed, so the
    loss of an executor repeats one round at most.
    """
    shared_root(edges.sparkSession)
    both = edges.select(F.lit("trust").alias("kind"), "src", "dst", "n").unionByName(
        edges.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "n"))
    out = both.groupBy("kind", "src").agg(F.sum("n").alias("total"))
    steps = both.join(out, ["kind", "src"]).select(
        "kind", "src", "dst", (damping * F.col("n") / F.col("total")).alias("share")).checkpoint()
    score = (seeds.selectExpr("host", "stack(2, 'trust', double(trust), 'distrust', double(distrust)) AS (kind, score)")
             .where("score > 0").select("kind", "host", (F.col("score") * (1 - damping)).alias("score"))
             .withColumn("new", F.col("score")).checkpoint())
    # There are many rounds and each leaves files per task, so tasks are as few as the graph allows.
    tasks = 1 + (steps.count() + score.count()) // TASK_ROWS
    steps, score = steps.coalesce(tasks), score.coalesce(tasks)
    while score.where(F.col("new") > tolerance * F.col("score")).limit(1).count():
        moved = (score.where("new > 0").select("kind", F.col("host").alias("src"), "new").join(steps, ["kind", "src"])
                 .select("kind", F.col("dst").alias("host"), (F.col("new") * F.col("share")).alias("new"))
                 .coalesce(tasks))
        score = (score.withColumn("new", F.lit(0.0)).unionByName(moved.withColumn("score", F.col("new")))
                 .groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("new").alias("new"))
                 .coalesce(tasks).checkpoint())
    return score.groupBy("host").agg(
        *(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k)
          for k in ("trust", "distrust")))


def judge(pages: DataFrame, rules: dict[str, str], url: str = "url", html: str = "html", key: str = "page_id",
          ratio: float = 2.0) -> DataFrame:
    """Per page: key, host, path, rule and verdict, with the host's trust and distrust.

    rules maps `domain/path` to allow or block. A host is blocked when its
    distrust exceeds `ratio` times its trust.
    """
    seen = pages.select(F.col(f"`{key}`").alias("key"), host_of(F.col(f"`{url}`")).alias("host"),
                        path_of(F.col(f"`{url}`")).alias("path"), F.col(f"`{html}`").alias("html"))
    seen = seen.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    said = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    seen = seen.withColumn("said", said)
    seeds = seen.groupBy("host").agg(F.count(F.when(F.col("said") == "allow", 1)).alias("trust"),
                                     F.count(F.when(F.col("said") == "block", 1)).alias("distrust"))
    scores = propagate(links(seen), seeds)
    return seen.drop("html").join(scores, "host", "left").select(
        F.col("key").alias(key), "host", "path", "rule",
        F.coalesce("said", F.when(F.col("distrust") > ratio * F.col("trust"), "block"), F.lit("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
