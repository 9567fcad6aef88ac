"""Connected components against union-find, with a component and a vertex that most rows belong to."""

import random

import pytest

from dronewatch.operators.components import connected_components, spread_join


def union_find(edges):
    root = {v: v for e in edges for v in e}

    def find(v):
        while root[v] != v:
            root[v] = v = root[root[v]]
        return v

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {v: find(v) for v in root if any(v in e and e[0] != e[1] for e in edges)}


@pytest.mark.parametrize("kind", ["star", "chain", "random", "none"])
def test_components_equal_union_find(spark, kind):
    rng = random.Random(4)
    names = rng.sample(range(-10**12, 10**12), 400)
    pairs = [(names[i], names[i + 1]) for i in range(300, 399, 2)]
    if kind == "star":
        pairs += [(names[7], names[i]) for i in range(300)]
    elif kind == "chain":
        pairs += [(names[i], names[i + 1]) for i in range(40)]
    elif kind == "random":
        pairs += [tuple(rng.choices(names[:300], k=2)) for _ in range(200)]
    else:
        pairs = []
    df = spark.createDataFrame(pairs + pairs[:20], "src long, dst long")
    got = connected_components(df).collect()
    assert {r.vid: r.label for r in got} == union_find([p for p in pairs if p[0] != p[1]]) and len(got) == len({r.vid for r in got})


def test_rows_of_one_key_spread_over_tasks(spark):
    rows = spark.range(20_000).selectExpr("id AS vid", "CASE WHEN id % 2 = 0 THEN 0 ELSE id END AS label")
    values = spark.range(20_000).selectExpr("id AS label", "-id AS parent")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = spread_join(rows, values, "label", "vid", 20_000)
        sizes = [r["count"] for r in joined.selectExpr("spark_partition_id() AS p").groupBy("p").count().collect()]
        assert sum(sizes) == 20_000 == joined.where("parent = -label").count()
        assert len(sizes) == 8 and max(sizes) < 2 * min(sizes)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
