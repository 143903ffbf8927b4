import itertools
import math

from pyspark.sql import functions as F

from lakebatch.plans import mining
from lakebatch.tables import read_table
from tests.compare import data_dir


def test_frequent_sets_match_brute_force(spark):
    # Made-up baskets: (order id, product id) rows with a repeated row and a null product.
    baskets = {o: set() for o in range(40)}
    rows = []
    for o in range(40):
        for p in (1, 2, 3) if o % 2 == 0 else (2, 4) if o % 3 == 0 else (1, 5):
            rows.append((o, p))
            baskets[o].add(p)
    rows += [(0, 1), (1, None)]
    df = spark.createDataFrame(rows, "order_item_order_id bigint, order_item_product_id bigint")
    want = {}
    for b in baskets.values():
        for k in range(1, len(b) + 1):
            for s in itertools.combinations(sorted(b), k):
                want[s] = want.get(s, 0) + 1
    want = {s: c for s, c in want.items() if c >= 5}
    got = {tuple(r.items): r.n_orders for r in mining.frequent_product_sets(df).collect()}
    assert got == want
    pairs = {(r.product_a, r.product_b): r.n_orders for r in mining.basket_pairs(df).collect()}
    assert pairs == {s: c for s, c in want.items() if len(s) == 2}


def test_segments_satisfy_k_means_laws(spark):
    root = data_dir("sf0.01")
    orders, items = read_table(spark, root, "retail_orders"), read_table(spark, root, "order_items")
    rows = mining.customer_segments(orders, items).collect()
    centres = {r.segment: (r.c_revenue, r.c_orders) for r in rows}
    assert len(centres) == 4
    for seg, (cr, co) in centres.items():
        members = [r for r in rows if r.segment == seg]
        assert math.isclose(cr, sum(m.f_revenue for m in members) / len(members), rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(co, sum(m.f_orders for m in members) / len(members), rel_tol=1e-6, abs_tol=1e-9)
    for r in rows:
        d = {s: (r.f_revenue - c[0]) ** 2 + (r.f_orders - c[1]) ** 2 for s, c in centres.items()}
        assert d[r.segment] <= min(d.values()) + 1e-12


def test_fraud_scores_rank_holdout_orders(spark, tmp):
    root = data_dir("sf0.01")
    tables = [read_table(spark, root, t) for t in ("retail_orders", "order_items", "products", "customers")]
    scores = mining.order_fraud_scores(*tables, model_dir=tmp + "/model").cache()
    assert scores.count() == tables[0].select("order_id").distinct().count()
    assert scores.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    hold = [(r.label, r.fraud_score) for r in scores.where("holdout").collect()]
    pos = [s for lab, s in hold if lab]
    neg = [s for lab, s in hold if not lab]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc >= 0.85


def test_recommendations_exclude_bought_products(spark):
    root = data_dir("sf0.001")
    orders, items, products = (read_table(spark, root, t) for t in ("retail_orders", "order_items", "products"))
    recs = mining.product_recommendations(orders, items, products, k=5)
    bought = items.join(orders, items.order_item_order_id == orders.order_id).select(
        F.col("order_customer_id").alias("customer_id"), F.col("order_item_product_id").alias("product_id")
    )
    assert recs.join(bought, ["customer_id", "product_id"]).count() == 0
    assert recs.groupBy("customer_id").count().where("count > 5").count() == 0


def test_recommendations_take_ids_beyond_32_bits(spark):
    far = 5_000_000_000
    # two groups of customers, each buying among its own four products; every customer lacks one of them
    bought = [(g * 100 + c, g * 10 + p) for g in (1, 2) for c in range(12) for p in range(4) if p != c % 4]
    orders = spark.createDataFrame([(n, far + c) for n, (c, _) in enumerate(bought)], "order_id long, order_customer_id long")
    items = spark.createDataFrame([(n, far + p) for n, (_, p) in enumerate(bought)], "order_item_order_id long, order_item_product_id long")
    products = spark.createDataFrame([(far + g * 10 + p, f"{g}-{p}") for g in (1, 2) for p in range(4)], "product_id long, product_name string")
    first = mining.product_recommendations(orders, items, products, k=5).where("rank = 1").collect()
    assert {(r.customer_id - far, r.product_id - far, r.product_name) for r in first} == {
        (g * 100 + c, g * 10 + c % 4, f"{g}-{c % 4}") for g in (1, 2) for c in range(12)
    }
