"""Iterative graph algorithms over edge DataFrames.

Each round is a join plus an aggregation; lineage is cut every round with
``DataFrame.checkpoint()`` (the session's shared ``spark.checkpoint.dir``), so a lost executor
recomputes at most one round and plans stay small however many rounds run.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebatch.session import checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Connected components of an undirected graph: (``node``, ``component``) for every node.

    ``component`` is the smallest node of the component; nodes may be of any type with an order.
    Edges with a null end or from a node to itself are ignored. Each round links every node's
    larger neighbours to its smallest one, then its smaller neighbours (the two star operations
    of Kiveris et al., "Connected components in MapReduce and beyond"), so the number of rounds
    grows with the logarithm of the graph, not with its longest path, and rounds go on until no
    edge changes. A hot node costs one row per edge and a minimum that is aggregated before the
    shuffle.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    stars = (
        edges.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (
            both.where(F.col("v") > F.col("u")).join(smallest, "u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        )
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        linked = large.join(smallest, "u")
        stars = (
            linked.select("u", F.col("m").alias("v"))
            .unionByName(linked.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct().checkpoint()
        )
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of a bipartite graph given as (``left``, ``right``) edges.

    Returns (``right``, ``component``) where ``component`` is the smallest ``right`` id in the
    component. A ``left`` and a ``right`` node stay apart even when their ids are equal.
    """
    def node(side: int, column: str):
        return F.struct(F.lit(side).alias("side"), F.col(column).alias("id"))

    known = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    found = connected_components(known.select(node(1, left).alias("src"), node(0, right).alias("dst")))
    return found.where("node.side = 0").select(
        F.col("node.id").alias(right), F.col("component.id").alias("component")
    )


def follow_to_root(parent: DataFrame, child: str = "child", par: str = "parent", max_rounds: int = 64) -> DataFrame:
    """For each child of a forest given as one parent per child: its root and depth.

    Pointer jumping: every round each node jumps to its ancestor's ancestor, doubling the
    distance covered, so chains of length L take about log2(L) rounds. Nodes on a cycle (or
    leading into one) never reach a root and are left out.
    """
    spark: SparkSession = parent.sparkSession
    checkpoint_dir(spark)
    p = parent.select(F.col(child).alias("n"), F.col(par).alias("a")).withColumn("d", F.lit(1)).checkpoint()
    children = p.select(F.col("n").alias("a")).distinct()
    state = p
    pending_before = None
    for _ in range(max_rounds):
        pending = state.join(children, "a", "left_semi").count()
        if pending == 0 or pending == pending_before:
            break
        pending_before = pending
        nxt = state.alias("s").join(state.alias("t"), F.col("s.a") == F.col("t.n"), "left").select(
            F.col("s.n").alias("n"),
            F.coalesce(F.col("t.a"), F.col("s.a")).alias("a"),
            (F.col("s.d") + F.coalesce(F.col("t.d"), F.lit(0))).alias("d"),
        )
        state = nxt.checkpoint()
    resolved = state.join(children, "a", "left_anti")
    return resolved.select(F.col("n").alias(child), F.col("a").alias("root"), F.col("d").cast("int").alias("depth"))


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85,
             rel_tol: float = 1e-7, checkpoint_every: int = 10) -> DataFrame:
    """PageRank of the nodes of a directed graph (distinct ``src`` -> ``dst`` links).

    Teleport is uniform (1/N) and nodes without outgoing links spread their score evenly over
    all nodes, so scores sum to 1. With that rule every node receives the same constant share
    each round, so the fixed point is ``y / sum(y)`` where ``y = 1 + damping * W'y`` (W the
    out-degree-normalised links). ``y`` is found by rounds of one join and one aggregation; on
    an acyclic graph such as a fork forest it is exact after (depth + 1) rounds, and on cycles it
    converges geometrically; rounds stop when the largest relative change is below ``rel_tol``.
    Each round reads the previous one once; lineage is cut every ``checkpoint_every`` rounds.
    Returns (node, score).
    """
    spark: SparkSession = edges.sparkSession
    checkpoint_dir(spark)
    e = edges.select(F.col(src).alias("s"), F.col(dst).alias("t")).where(
        F.col("s").isNotNull() & F.col("t").isNotNull()
    ).distinct()
    outdeg = e.groupBy("s").agg(F.count("*").alias("deg"))
    links = e.join(outdeg, "s").select("s", "t", (F.lit(damping) / F.col("deg")).alias("w")).checkpoint()
    nodes = e.select(F.col("s").alias("node")).union(e.select(F.col("t").alias("node"))).distinct().checkpoint()
    y = nodes.withColumn("y", F.lit(1.0))
    previous = None
    for round_no in itertools.count(1):
        contrib = y.join(links, y.node == links.s).groupBy("t").agg(F.sum(F.col("y") * F.col("w")).alias("c"))
        new = nodes.join(contrib, nodes.node == contrib.t, "left").select(
            "node", (F.lit(1.0) + F.coalesce("c", F.lit(0.0))).alias("y")
        )
        new = new.checkpoint() if round_no % checkpoint_every == 0 else new.persist()
        change = new.alias("n").join(y.alias("o"), "node").agg(
            F.max(F.abs(F.col("n.y") - F.col("o.y")) / F.col("n.y"))
        ).first()[0]
        if previous is not None:
            previous.unpersist()
        previous, y = new, new
        if change is None or change < rel_tol:
            break
    total = y.agg(F.sum("y")).first()[0]
    return y.select("node", (F.col("y") / F.lit(total)).alias("score"))
