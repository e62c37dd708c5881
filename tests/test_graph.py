"""Connected components equal a union-find over the same edges, including a
long chain, a hub linked to every node and isolated pairs."""

import random

from sitelens.operators.graph import _canonical, _large_star, connected_components
from sitelens.plans import networks
from sitelens.schemas import INPUTS
from sitelens.sources.checkpoints import materialize


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return {n: min(members) for members in groups.values() for n in members}


def check(spark, edges):
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_random_graph(spark):
    rng = random.Random(1)
    nodes = [f"n{i:03d}" for i in range(300)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(260)]
    check(spark, edges)


def test_long_chain_and_hub(spark):
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(0, 400)]
    rng = random.Random(2)
    rng.shuffle(chain)
    hub = [("h", f"s{i:03d}") for i in range(200)]
    pairs = [("p1", "p2"), ("q", "q")]
    check(spark, chain + hub + pairs)


def test_facility_clusters(spark):
    rows = [
        ("S1", 1, "A", "Y", "Y"),
        ("S2", 1, "A", "N", "Y"),
        ("S2", 2, "B", "Y", "Y"),
        ("S3", 2, "B", "Y", "Y"),
        ("S4", 3, "C", "Y", "N"),
        ("S5", 4, "D", "Y", None),
        ("S6", 5, "E", "Y", "Y"),
    ]
    df = spark.createDataFrame(rows, INPUTS["site_facilities"])
    got = {r.int_site_id: (r.cluster_id, r.sites, r.facilities) for r in networks.facility_site_clusters(df).collect()}
    assert got == {"S1": ("S1", 3, 2), "S2": ("S1", 3, 2), "S3": ("S1", 3, 2), "S6": ("S6", 1, 1)}


def test_hub_edges_are_split_over_tasks(spark):
    """A hub linked to most nodes: its join is planned as a skewed join."""
    hub = spark.range(1, 200_001).selectExpr("0L as a", "id as b")
    rest = spark.range(300_000, 320_000).selectExpr("id as a", "id + 1000000 as b")
    old = {k: spark.conf.get(k, None) for k in SPLIT}
    for k, v in SPLIT.items():
        spark.conf.set(k, v)
    try:
        step = _large_star(materialize(_canonical(hub.union(rest))))
        step.collect()
        plan = step._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan
        sizes = connected_components(hub.union(rest)).groupBy("component").count()
        assert sizes.where("component = 0").first()["count"] == 200_001
    finally:
        for k, v in old.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


SPLIT = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
