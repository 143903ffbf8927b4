"""Decide for every URL whether to allow it: by rules first, else by what its host is linked with.

Trust spreads along links from hosts that the rules allow, and distrust spreads backwards from hosts
that they block: who links to a blocked host is suspect. Both are personalised PageRank over the
graph of hosts, taken as a share of what links would bring if every host were a seed, so that a
blocked host taints those that link to it however many they are. A URL without a rule is blocked when
its host's distrust exceeds its trust by ``THRESHOLD``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakebatch.llm.words import LOWER, UPPER
from lakebatch.session import checkpoint_dir

DAMPING = 0.7
THRESHOLD = 0.5
# A host with one in BUSY_SHARE of all pages is busy; there can be no more than that many. Its pages are
# spread over SLOTS tasks, and what is known of it is sent to all of them.
BUSY_SHARE = 1000
SLOTS = 32
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?[a-z][a-z0-9+.-]*://([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """Holds for a host and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host, A-Z in lower case, and the path; both empty without one."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _spread(seeds: DataFrame, links: DataFrame, rel_tol: float) -> DataFrame:
    """(host, share): how much of the score that links bring to a host stems from the seeds' ``score``.

    ``seeds`` has every host; each also starts with a ``full`` score of 1, which spreads along with the other.
    """
    degree = links.groupBy("src").agg(F.count("*").alias("degree"))
    shares = links.join(degree, "src").select("src", "dst", (F.lit(DAMPING) / F.col("degree")).alias("share")).checkpoint()
    sums = [F.sum(c).alias(c) for c in ("score", "full")]
    flow = seeds.select("host", "score", F.lit(1.0).alias("full"))
    brought = flow.limit(0)
    while not shares.isEmpty():
        flow = (
            flow.join(shares, F.col("host") == F.col("src"))
            .select(F.col("dst").alias("host"), *[(F.col(c) * F.col("share")).alias(c) for c in ("score", "full")])
            .groupBy("host").agg(*sums).checkpoint()
        )
        brought = brought.unionByName(flow).groupBy("host").agg(*sums).checkpoint()
        new, total = (df.agg(*sums).first() for df in (flow, brought))
        if all((n or 0.0) <= rel_tol * (t or 0.0) for n, t in zip(new, total)):
            break
    return brought.select("host", (F.col("score") / F.col("full")).alias("share"))


def _with_hosts(pages: DataFrame, hosts: DataFrame, busy: DataFrame) -> DataFrame:
    """Pages left-joined with what is known of their host."""
    last_slot = F.when(F.col("is_busy"), SLOTS - 1).otherwise(0)
    hosts = hosts.join(F.broadcast(busy), "host", "left").withColumn("slot", F.explode(F.sequence(F.lit(0), last_slot))).drop("is_busy")
    return pages.join(hosts, ["host", "slot"], "left")


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", rel_tol: float = 1e-3) -> DataFrame:
    """One row per page: (``id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust``).

    Of several rules that fit, the longest decides; ``rule`` is its host and path, or null. A host's
    seeds are the shares of its pages that rules allow and block; ``trust`` and ``distrust`` add to them
    the shares, from 0 to 1, of what its links bring. A null URL, or one without ``://``,
    has an empty host and path and is allowed unless that host is distrusted.
    """
    spark = pages.sparkSession
    checkpoint_dir(spark)
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    hosts = urls.groupBy("host").agg(F.count("*").alias("n_pages")).checkpoint()
    n_pages = hosts.agg(F.sum("n_pages")).first()[0] or 0
    busy = hosts.where(F.col("n_pages") * BUSY_SHARE >= n_pages).select("host", F.lit(True).alias("is_busy"))
    slot = F.when(F.col("is_busy"), F.pmod(F.xxhash64("id", "path"), F.lit(SLOTS)).cast("int")).otherwise(0)
    urls = urls.join(F.broadcast(busy), "host", "left").select("id", "host", "path", slot.alias("slot"))
    table = spark.createDataFrame([(*r, r.host + r.path) for r in rules], "suffix string, start string, verdict string, rule string")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    by_host = hosts.select("host", F.explode(suffixes).alias("suffix")).join(table, "suffix")
    by_host = by_host.groupBy("host").agg(F.collect_list(F.struct(F.length("rule").alias("size"), "start", "rule", "verdict")).alias("rules"))
    fitting = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"])))
    ruled = _with_hosts(urls, by_host, busy).select("id", "host", "slot", "path", fitting.alias("fit")).checkpoint()

    links = pages.select(
        host.alias("src"), F.explode(F.array_distinct(F.regexp_extract_all(F.coalesce(F.col(html_col), F.lit("")), F.lit(_LINK), F.lit(1)))).alias("dst")
    ).select("src", F.translate("dst", UPPER, LOWER).alias("dst")).where("src != dst and src != ''").distinct().checkpoint()
    seeds = ruled.groupBy("host").agg(*[
        F.avg(F.coalesce((F.col("fit.verdict") == v).cast("double"), F.lit(0.0))).alias(v) for v in ("allow", "block")
    ]).checkpoint()
    linked = links.select(F.explode(F.array("src", "dst")).alias("host")).distinct()
    known = seeds.join(linked, "host", "full").fillna(0.0).checkpoint()
    trust = _spread(known.select("host", F.col("allow").alias("score")), links, rel_tol)
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    distrust = _spread(known.select("host", F.col("block").alias("score")), back, rel_tol)
    scores = seeds.join(trust.withColumnRenamed("share", "trusted"), "host", "left").join(
        distrust.withColumnRenamed("share", "distrusted"), "host", "left"
    ).fillna(0.0).select("host", (F.col("allow") + F.col("trusted")).alias("trust"), (F.col("block") + F.col("distrusted")).alias("distrust"))
    judged = F.when(F.col("distrust") - F.col("trust") >= THRESHOLD, "block").otherwise("allow")
    return _with_hosts(ruled, scores, busy).select(
        "id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", judged).alias("verdict"), "trust", "distrust"
    )
