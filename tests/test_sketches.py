"""Approximate answers against exact ones computed here, and the sample's stated bounds."""

import math

import duckdb
from pyspark.sql import functions as F

from lakebatch.plans import activity, retail
from lakebatch.tables import read_table
from tests.compare import data_dir, duckdb_rows


def _rank_ok(values, q, got, n):
    ordered = sorted(values)
    lo = ordered.index(got) + 1
    hi = len(ordered) - ordered[::-1].index(got)
    tol = max(1, 0.01 * n)
    return lo - tol <= q * n <= hi + tol


def test_distinct_actor_estimates_within_five_percent(spark):
    root = data_dir("sf0.01")
    got = {r.event_date: r.n_actors_est for r in activity.approx_distinct_actors_per_day(
        read_table(spark, root, "activity_events")).collect()}
    _, rows = duckdb_rows(activity.DISTINCT_ACTORS_PER_DAY_SQL, root)
    exact = {r[0]: r[1] for r in rows}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_push_size_quantiles_have_the_right_rank(spark):
    root = data_dir("sf0.01")
    rows = activity.approx_push_size_quantiles(read_table(spark, root, "activity_events")).collect()
    sql = (f"WITH {activity.TIMED_EVENTS_SQL} SELECT event_date, payload.size FROM ev "
           "WHERE event_type = 'PushEvent' AND payload.size IS NOT NULL")
    _, sizes = duckdb_rows(sql, root)
    by_day = {}
    for d, s in sizes:
        by_day.setdefault(d, []).append(s)
    for r in rows:
        vals = by_day[r.event_date]
        assert r.n_pushes == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v, len(vals))


def test_revenue_quantiles_have_the_right_rank(spark):
    root = data_dir("sf0.01")
    orders, items = read_table(spark, root, "retail_orders"), read_table(spark, root, "order_items")
    r = retail.approx_revenue_quantiles(orders, items).first()
    con = duckdb.connect()
    vals = [v for (v,) in con.execute(
        f"SELECT sum(oi.order_item_subtotal) FROM '{root}/retail_orders.parquet' o "
        f"JOIN '{root}/order_items.parquet' oi ON o.order_id = oi.order_item_order_id "
        "GROUP BY o.order_id HAVING count(oi.order_item_subtotal) > 0").fetchall()]
    assert r.n_orders == len(vals)
    for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
        assert _rank_ok(vals, q, v, len(vals))


def test_sample_is_repeatable_and_within_bounds_per_stratum(spark):
    orders = read_table(spark, data_dir("sf0.01"), "retail_orders")
    a = retail.order_sample_by_status(orders, seed=42)
    b = retail.order_sample_by_status(orders, seed=42)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    stratum = F.upper(F.trim("order_status"))
    n = {r.s: r["count"] for r in orders.groupBy(stratum.alias("s")).count().collect()}
    k = {r.s: r["count"] for r in a.groupBy(stratum.alias("s")).count().collect()}
    for s, size in n.items():
        assert abs(k.get(s, 0) - 0.1 * size) <= 3 * math.sqrt(0.09 * size) + 1


def test_sample_does_not_depend_on_read_splits(spark):
    orders = read_table(spark, data_dir("sf0.01"), "retail_orders")
    whole = retail.order_sample_by_status(orders, seed=42).orderBy("order_id", "order_date").collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        split = retail.order_sample_by_status(orders, seed=42).orderBy("order_id", "order_date").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(str, whole)) == sorted(map(str, split))
