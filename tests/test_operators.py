import datetime as dt
import random

from lakebatch.operators.graph import bipartite_components, connected_components, follow_to_root, pagerank
from lakebatch.operators.sessions import assign_sessions


def _sessions_brute(rows, gap):
    out = {}
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = prev = None
        for t in ts:
            if prev is None or (t - prev).total_seconds() > gap:
                start = t
            out.setdefault((k, start), 0)
            out[(k, start)] += 1
            prev = t
    return out


def test_sessions_match_a_plain_scan_across_hour_buckets(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 2, 28, 22, 0)
    rows = []
    for k in range(4):
        t = base
        for _ in range(60):
            t += dt.timedelta(seconds=rnd.choice([60, 600, 1800, 1801, 3600, 7200, 0]))
            rows.append((k, t))
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz")
    got = assign_sessions(df, "k", "t", 1800).groupBy("k", "session_start").count().collect()
    assert {(r.k, r.session_start): r["count"] for r in got} == _sessions_brute(rows, 1800)


def test_components_match_union_find(spark):
    rnd = random.Random(1)
    edges = [(rnd.randint(0, 30), rnd.randint(100, 160)) for _ in range(70)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, r in edges:
        parent[find(("a", a))] = find(("r", r))
    groups = {}
    for _, r in edges:
        groups.setdefault(find(("r", r)), set()).add(r)
    want = {r: min(g) for g in groups.values() for r in g}
    df = spark.createDataFrame(edges, "a int, r int")
    got = {row.r: row.component for row in bipartite_components(df, "a", "r").collect()}
    assert got == want


def test_follow_to_root_with_chain_and_cycle(spark):
    links = [(2, 1), (3, 2), (4, 3), (5, 4), (6, 1), (20, 21), (21, 20), (22, 20)]
    df = spark.createDataFrame(links, "child int, parent int")
    got = {r.child: (r.root, r.depth) for r in follow_to_root(df).collect()}
    assert got == {2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (1, 4), 6: (1, 1)}


def test_pagerank_matches_power_iteration(spark):
    links = [(2, 1), (3, 1), (4, 2), (5, 2), (6, 5), (7, 8), (8, 7), (1, 9), (12, 8)]
    nodes = sorted({x for e in links for x in e})
    n, d = len(nodes), 0.85
    out = {u: [v for s, v in links if s == u] for u in nodes}
    rank = {u: 1 / n for u in nodes}
    for _ in range(500):
        dangling = sum(rank[u] for u in nodes if not out[u])
        new = {u: (1 - d) / n + d * dangling / n for u in nodes}
        for u in nodes:
            for v in out[u]:
                new[v] += d * rank[u] / len(out[u])
        rank = new
    df = spark.createDataFrame(links, "src int, dst int")
    got = {r.node: r.score for r in pagerank(df).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    for u in nodes:
        assert abs(got[u] - rank[u]) <= 1e-3 * rank[u]


def test_components_of_a_long_chain_and_odd_edges(spark):
    chain = [(i, i + 1) for i in range(1000)] + [(5000, 5001), (5001, 5000), (7, None), (None, 8), (9000, 9000)]
    df = spark.createDataFrame(chain, "src int, dst int")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {**{i: 0 for i in range(1001)}, 5000: 5000, 5001: 5000}
    assert connected_components(df.limit(0)).count() == 0
