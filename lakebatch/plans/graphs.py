"""Graph reports over activity: contributor communities and the fork graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakebatch.functions.time import event_instant
from lakebatch.operators.events import unique_events
from lakebatch.operators.graph import bipartite_components, follow_to_root, pagerank
from lakebatch.operators.ranking import top_k_per_group
from lakebatch.session import checkpoint_dir


def contributor_components(lines: DataFrame) -> DataFrame:
    """Communities of repositories linked by actors active in more than one of them.

    Nodes are actors and repositories (kept apart even when ids are equal); an actor and a
    repository are linked when they share an event. Each repository gets the smallest
    repository id of its component and the component's repository and actor counts. A repository
    whose events name no actor is a component of its own, with 0 actors.
    """
    ev = unique_events(lines, {"actor_id": "actor.id", "repo_id": "repo.id"}, timed=False)
    checkpoint_dir(lines.sparkSession)
    active = ev.select("actor_id", "repo_id").where(F.col("repo_id").isNotNull()).distinct().checkpoint()
    edges = active.where(F.col("actor_id").isNotNull())
    comp = bipartite_components(edges, "actor_id", "repo_id")
    comp = active.select("repo_id").distinct().join(comp, "repo_id", "left").select(
        "repo_id", F.coalesce("component", "repo_id").alias("component")
    )
    actor_comp = edges.join(comp, "repo_id").select("actor_id", "component").distinct()
    repos_per = comp.groupBy("component").agg(F.count("*").alias("n_repos"))
    actors_per = actor_comp.groupBy("component").agg(F.countDistinct("actor_id").alias("n_actors"))
    return comp.join(repos_per, "component").join(actors_per, "component", "left").select(
        "repo_id", F.col("component").alias("component_id"), "n_repos",
        F.coalesce("n_actors", F.lit(0)).alias("n_actors"),
    )


def related_repos(lines: DataFrame, k: int = 10) -> DataFrame:
    """For every repository the ``k`` others whose people overlap most with its own, by Jaccard similarity.

    Related repositories share at least two people; bots do not count. Equal similarities are ranked by the
    smaller id. Repositories with exactly the same people are compared as one. Two sets that share two people
    also share one who is not the most widely active person of either, so nobody brings together all the
    repositories where they are just that.
    """
    checkpoint_dir(lines.sparkSession)
    events = unique_events(lines, {"actor_id": "actor.id", "login": "actor.login", "repo_id": "repo.id"}, timed=False)
    bot = F.coalesce(F.lower("login").endswith("[bot]"), F.lit(False))
    people = events.where(~bot & F.col("repo_id").isNotNull() & F.col("actor_id").isNotNull()).select("repo_id", "actor_id").distinct().checkpoint()

    # a set of people is told by its size and 128 bits that do not depend on their order
    alike = ["size", "low", "high"]
    sets = people.groupBy("repo_id").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("actor_id")).alias("low"), F.bit_xor(F.xxhash64("actor_id", F.lit(1))).alias("high")
    ).where("size >= 2")
    groups = sets.groupBy(*alike).agg(F.min("repo_id").alias("set_id"))
    repos = sets.join(groups, alike).select("repo_id", "set_id", "size").checkpoint()

    members = people.join(groups.select(F.col("set_id").alias("repo_id"), "size"), "repo_id").withColumnRenamed("repo_id", "set_id")
    members = members.join(members.groupBy("actor_id").agg(F.count("*").alias("n_sets")), "actor_id")
    widest = members.groupBy("set_id").agg(F.max(F.struct("n_sets", "actor_id")).alias("widest"))
    members = members.join(widest, "set_id").select("set_id", "actor_id", "size", F.col("widest.actor_id").alias("widest")).checkpoint()

    others = members.where("actor_id <> widest")
    a, b = (others.select("actor_id", *(F.col(c).alias(f"{c}_{side}") for c in ("set_id", "size", "widest"))) for side in "ab")
    pairs = a.join(b, "actor_id").where("set_id_a < set_id_b").groupBy(
        "set_id_a", "set_id_b", "size_a", "size_b", "widest_a", "widest_b"
    ).agg(F.count("*").alias("n"))
    # at most one more person is shared: the widest of one set, if the other has them too
    for side, other in ("ab", "ba"):
        has = members.select(F.col("set_id").alias(f"set_id_{side}"), F.col("actor_id").alias(f"widest_{other}"), F.lit(1).alias(f"more_{side}"))
        pairs = pairs.join(has, [f"set_id_{side}", f"widest_{other}"], "left")
    pairs = pairs.withColumn("n_shared", F.col("n") + F.coalesce("more_a", "more_b", F.lit(0))).where("n_shared >= 2")
    pairs = pairs.withColumn("similarity", F.col("n_shared") / (F.col("size_a") + F.col("size_b") - F.col("n_shared"))).checkpoint()

    both = [pairs.select(F.col(f"set_id_{x}").alias("set_id"), F.col(f"set_id_{y}").alias("other"), "n_shared", "similarity") for x, y in ("ab", "ba")]
    nearest = top_k_per_group(both[0].unionByName(both[1]), ["set_id"], [F.desc("similarity"), F.asc("other")], k)
    first = top_k_per_group(repos, ["set_id"], [F.asc("repo_id")], k + 1, "place")
    found = nearest.join(first.select(F.col("set_id").alias("other"), "repo_id"), "other").unionByName(
        first.select("set_id", "repo_id", F.col("size").alias("n_shared"), F.lit(1.0).alias("similarity")), allowMissingColumns=True
    )
    found = top_k_per_group(found, ["set_id"], [F.desc("similarity"), F.asc("repo_id")], k + 1)
    listed = found.groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("rank", "repo_id", "n_shared", "similarity"))).alias("found"))
    related = F.slice(F.filter("found", lambda r: r["repo_id"] != F.col("repo_id")), 1, k)
    return repos.join(listed, "set_id").select("repo_id", F.posexplode(related).alias("at", "other")).select(
        "repo_id", (F.col("at") + 1).alias("rank"), F.col("other.repo_id").alias("related_repo_id"), "other.n_shared", "other.similarity"
    )


def fork_edges(lines: DataFrame) -> DataFrame:
    """(child, parent, fork_time) of every fork event with both ids, once per event id."""
    ev = unique_events(
        lines,
        {"event_type": "event_type", "parent": "repo.id", "child": "payload.forkee_id", "created_at": "created_at"},
        timed=False,
    ).where(F.col("event_type") == "ForkEvent")
    return ev.where(F.col("parent").isNotNull() & F.col("child").isNotNull()).select(
        "child", "parent", event_instant("created_at").alias("fork_time")
    )


def fork_lineage_roots(lines: DataFrame) -> DataFrame:
    """Each forked repository's direct parent, the original at the top of its chain, and the depth.

    A child with several parents keeps the parent of its earliest fork event (ties by smaller
    parent id). Children on a cycle are left out.
    """
    edges = fork_edges(lines)
    first = edges.groupBy("child").agg(
        F.min_by("parent", F.struct(F.coalesce("fork_time", F.lit("9999-12-31").cast("timestamp")), "parent")).alias("parent")
    )
    roots = follow_to_root(first, "child", "parent")
    return first.join(roots, "child").select(
        F.col("child").alias("repo_id"), F.col("parent").alias("parent_id"),
        F.col("root").alias("root_id"), "depth",
    )


def repo_fork_pagerank(lines: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank over fork links (child -> parent): originals gain from forks of their forks."""
    edges = fork_edges(lines).select("child", "parent").distinct()
    scores = pagerank(edges, "child", "parent", damping)
    forks = edges.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_forks"))
    return scores.join(forks, "node", "left").select(
        F.col("node").alias("repo_id"), "score", F.coalesce("n_forks", F.lit(0)).alias("n_forks")
    )



# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the Parquet tables as views); recursive queries stand in for the
# iterative Spark jobs.

CONTRIBUTOR_COMPONENTS_SQL = r"""
WITH RECURSIVE
ev AS (SELECT DISTINCT ON (event_id) actor.id AS a, repo.id AS r FROM activity_events WHERE event_id IS NOT NULL
       ORDER BY event_id, CAST(substr(source_file, 1, 10) AS DATE), CAST(regexp_extract(source_file, '^\d{4}-\d{2}-\d{2}-(\d{1,2})', 1) AS INTEGER), regexp_extract(source_file, '^\d{4}-\d{2}-\d{2}-\d{1,2}(.*)\.json\.gz$', 1), source_file),
e AS (SELECT DISTINCT a, r FROM ev WHERE a IS NOT NULL AND r IS NOT NULL),
rr AS (SELECT DISTINCT e1.r AS r1, e2.r AS r2 FROM e e1 JOIN e e2 ON e1.a = e2.a
       UNION SELECT r, r FROM ev WHERE r IS NOT NULL),
reach(r, c) AS (SELECT r1, r2 FROM rr UNION SELECT reach.r, rr.r2 FROM reach JOIN rr ON reach.c = rr.r1),
comp AS (SELECT r AS repo_id, min(c) AS component_id FROM reach GROUP BY r),
nr AS (SELECT component_id, count(*)::BIGINT AS n_repos FROM comp GROUP BY 1),
na AS (SELECT component_id, count(DISTINCT a)::BIGINT AS n_actors FROM e JOIN comp ON comp.repo_id = e.r GROUP BY 1)
SELECT comp.repo_id, comp.component_id, nr.n_repos, coalesce(na.n_actors, 0) AS n_actors
FROM comp JOIN nr USING (component_id) LEFT JOIN na USING (component_id)"""

FORK_LINEAGE_ROOTS_SQL = r"""
WITH RECURSIVE
ev AS (SELECT DISTINCT ON (event_id) repo.id AS parent, payload.forkee_id AS child,
         CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
              THEN try_cast(created_at AS TIMESTAMPTZ) END AS t
       FROM activity_events WHERE event_id IS NOT NULL AND event_type = 'ForkEvent'
       ORDER BY event_id, CAST(substr(source_file, 1, 10) AS DATE), CAST(regexp_extract(source_file, '^\d{4}-\d{2}-\d{2}-(\d{1,2})', 1) AS INTEGER), regexp_extract(source_file, '^\d{4}-\d{2}-\d{2}-\d{1,2}(.*)\.json\.gz$', 1), source_file),
f AS (SELECT child, arg_min(parent, (coalesce(t, TIMESTAMPTZ '9999-12-31 00:00:00+00'), parent)) AS parent
      FROM ev WHERE parent IS NOT NULL AND child IS NOT NULL GROUP BY child),
walk(child, anc, depth) AS (
  SELECT child, parent, 1 FROM f
  UNION ALL
  SELECT w.child, f.parent, w.depth + 1 FROM walk w JOIN f ON f.child = w.anc WHERE w.depth < 10000)
SELECT w.child AS repo_id, f.parent AS parent_id, w.anc AS root_id, w.depth::INTEGER AS depth
FROM walk w JOIN f ON f.child = w.child
WHERE w.anc NOT IN (SELECT child FROM f)"""

RELATED_REPOS_SQL = r"""WITH ev AS (
  SELECT DISTINCT ON (event_id) actor.id AS actor_id, actor.login AS login, repo.id AS repo_id
  FROM activity_events WHERE event_id IS NOT NULL
  ORDER BY event_id, CAST(substr(source_file, 1, 10) AS DATE), CAST(regexp_extract(source_file, '^\d{4}-\d{2}-\d{2}-(\d{1,2})', 1) AS INTEGER),
           regexp_extract(source_file, '^\d{4}-\d{2}-\d{2}-\d{1,2}(.*)\.json\.gz$', 1), source_file),
p AS (SELECT DISTINCT repo_id, actor_id FROM ev
      WHERE repo_id IS NOT NULL AND actor_id IS NOT NULL AND coalesce(lower(login), '') NOT LIKE '%[bot]'),
n AS (SELECT repo_id, count(*) AS n FROM p GROUP BY ALL),
s AS (SELECT a.repo_id, b.repo_id AS related_repo_id, count(*) AS n_shared
      FROM p a JOIN p b ON a.actor_id = b.actor_id AND a.repo_id <> b.repo_id GROUP BY ALL HAVING count(*) >= 2),
j AS (SELECT s.*, n_shared / (a.n + b.n - n_shared) AS similarity
      FROM s JOIN n a ON a.repo_id = s.repo_id JOIN n b ON b.repo_id = s.related_repo_id)
SELECT repo_id, (row_number() OVER (PARTITION BY repo_id ORDER BY similarity DESC, related_repo_id))::INTEGER AS rank,
       related_repo_id, n_shared::BIGINT AS n_shared, similarity
FROM j QUALIFY rank <= 10"""
