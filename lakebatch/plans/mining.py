"""Pattern mining and models over retail orders, built on Spark ML.

* Frequent product sets with FP-growth (a distributed, exact miner; no pair enumeration).
* Customer segments with k-means, refined until every centre is its members' mean.
* An order fraud classifier (gradient-boosted trees) trained on orders marked as fraud.
* Product recommendations with implicit-feedback ALS.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakebatch.functions.text import normalised_status
from lakebatch.operators.ranking import rows_below, top_k_per_group
from lakebatch.plans.retail import customer_lifetime_value
from lakebatch.session import checkpoint_dir


def baskets(items: DataFrame) -> DataFrame:
    """One row per order: the set of distinct non-null products on it."""
    return items.where(F.col("order_item_product_id").isNotNull()).groupBy("order_item_order_id").agg(
        F.collect_set("order_item_product_id").alias("items")
    )


def frequent_product_sets(items: DataFrame, min_count: int | None = None, min_share: float = 0.002,
                          floor: int = 5) -> DataFrame:
    """Every product set contained in at least ``min_count`` baskets.

    By default ``min_count = max(floor, ceil(min_share * baskets))``. FP-growth takes a support
    fraction and rounds the count up, so the fraction is set half a basket below the wanted count.
    """
    b = baskets(items)
    n = b.count()
    if n == 0:
        return b.sparkSession.createDataFrame([], "items array<bigint>, size int, n_orders bigint")
    if min_count is None:
        min_count = max(floor, math.ceil(min_share * n))
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n, minConfidence=1.0).fit(b)
    sets = model.freqItemsets.where(F.col("freq") >= min_count)
    return sets.select(
        F.array_sort("items").cast("array<bigint>").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("n_orders"),
    )


def basket_pairs(items: DataFrame, min_count: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_count`` orders, the smaller product first.

    Products in fewer orders cannot be part of such a pair and are dropped before pairs are formed.
    """
    bought = items.where(F.col("order_item_product_id").isNotNull()).select(
        "order_item_order_id", F.col("order_item_product_id").alias("product")
    ).distinct()
    common = bought.groupBy("product").agg(F.count("*").alias("n")).where(F.col("n") >= min_count).select("product")
    sets = bought.join(common, "product").groupBy("order_item_order_id").agg(F.array_sort(F.collect_list("product")).alias("products"))
    each = sets.select("products", F.posexplode("products").alias("place", "product_a"))
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = each.select("product_a", F.explode(later).alias("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("n_orders")).where(F.col("n_orders") >= min_count)


def customer_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Standardised ln(1 + revenue) and order count per ordering customer."""
    clv = customer_lifetime_value(orders, items).select(
        "customer_id", F.log1p("revenue").alias("r"), F.col("n_orders").cast("double").alias("o")
    )
    stats = clv.agg(F.avg("r"), F.stddev_pop("r"), F.avg("o"), F.stddev_pop("o")).first()
    mr, sr, mo, so = (x or 0.0 for x in stats)

    def z(c: str, m: float, s: float):
        return (F.col(c) - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0)

    return clv.select("customer_id", z("r", mr, sr).alias("f_revenue"), z("o", mo, so).alias("f_orders"))


def customer_segments(orders: DataFrame, items: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Four behaviour segments of ordering customers from spending and order frequency.

    Spark's k-means (k-means|| start) gives the centres; Lloyd rounds then continue until no
    customer changes segment, so every customer sits at its nearest centre (ties to the smaller
    segment) and every centre is its members' mean. Only the ``k`` centres reach the driver.
    """
    feats = customer_features(orders, items).cache()
    vec = VectorAssembler(inputCols=["f_revenue", "f_orders"], outputCol="v").transform(feats)
    distinct_points = feats.select("f_revenue", "f_orders").distinct().limit(k).count()
    k_eff = max(1, min(k, distinct_points))
    model = KMeans(k=k_eff, seed=seed, featuresCol="v", maxIter=50).fit(vec)
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]

    def nearest(cs: list[tuple[float, float]]) -> Column:
        d2 = [((F.col("f_revenue") - F.lit(a)) ** 2 + (F.col("f_orders") - F.lit(b)) ** 2) for a, b in cs]
        best = F.lit(0)
        best_d = d2[0]
        for i in range(1, len(cs)):
            best = F.when(d2[i] < best_d, F.lit(i)).otherwise(best)
            best_d = F.least(best_d, d2[i])
        return best.cast("int")

    while True:
        means = feats.groupBy(nearest(centres).alias("segment")).agg(
            F.avg("f_revenue").alias("a"), F.avg("f_orders").alias("b")
        ).collect()
        new_centres = list(centres)
        for row in means:
            new_centres[row.segment] = (float(row.a), float(row.b))
        moved = feats.where(nearest(new_centres) != nearest(centres))
        settled = moved.isEmpty()
        centres = new_centres
        if settled:
            break
    assigned = feats.withColumn("segment", nearest(centres))
    centre_rows = assigned.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(centres)], "segment int, c_revenue double, c_orders double"
    )
    return assigned.join(F.broadcast(centre_rows), "segment").select(
        "customer_id", "f_revenue", "f_orders", "segment", "c_revenue", "c_orders"
    )


FRAUD_STATUS = "SUSPECTED_FRAUD"


def order_features(orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per distinct order id: label, holdout flag and item, product and customer features.

    The status only sets the label; it is never a feature.
    """
    per_order = orders.groupBy("order_id").agg(
        F.max(F.coalesce(normalised_status("order_status") == FRAUD_STATUS, F.lit(False)).cast("int")).alias("_label"),
        F.min("order_customer_id").alias("customer_id"),
    )
    prod = products.select(F.col("product_id").alias("order_item_product_id"), "product_price")
    it = items.join(prod, "order_item_product_id", "left")
    item_feats = it.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.count("*").alias("n_items"),
        F.sum("order_item_quantity").alias("quantity"),
        F.sum("order_item_subtotal").alias("subtotal"),
        F.max("order_item_product_price").alias("max_price"),
        F.avg("order_item_product_price").alias("avg_price"),
        F.countDistinct("order_item_product_id").alias("n_products"),
        F.max("product_price").alias("max_list_price"),
    )
    cust = customers.select(F.col("customer_id"), F.lit(1.0).alias("known_customer"))
    feats = per_order.join(item_feats, "order_id", "left")
    feats = feats.join(cust, "customer_id", "left")
    cols = ["n_items", "quantity", "subtotal", "max_price", "avg_price", "n_products", "max_list_price", "known_customer"]
    return feats.select(
        "order_id",
        (F.col("_label") == 1).alias("label"),
        (F.pmod(F.col("order_id"), F.lit(5)) == 0).alias("holdout"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols],
    )


def order_fraud_scores(orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame,
                       model_dir: str | None = None, seed: int = 11) -> DataFrame:
    """Fraud score in [0, 1] for every order, from a model trained on non-holdout orders only.

    The fitted pipeline is saved to ``model_dir`` when given.
    """
    feats = order_features(orders, items, products, customers).cache()
    inputs = ["n_items", "quantity", "subtotal", "max_price", "avg_price", "n_products", "max_list_price", "known_customer"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="y", maxIter=30, maxDepth=4, seed=seed),
    ])
    train = feats.where(~F.col("holdout")).withColumn("y", F.col("label").cast("double"))
    model = pipeline.fit(train)
    if model_dir:
        model.write().overwrite().save(model_dir)
    scored = model.transform(feats)
    return scored.select(
        "order_id", "label", "holdout", vector_to_array("probability")[1].alias("fraud_score")
    )


def numbers_for_als(rows: DataFrame, column: str) -> DataFrame | None:
    """(``column``, ``number``): the distinct ids numbered from 0 in their order; none if all of them fit 32 bits.

    ALS takes no larger ids.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if low is None or (low >= -(2**31) and high < 2**31):
        return None
    return rows_below(rows.select(column).distinct(), column, "number").select(column, F.col("number").cast("int")).checkpoint()


def product_recommendations(orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 10,
                            rank: int = 16, seed: int = 3) -> DataFrame:
    """Top ``k`` products per customer that the customer has not bought, from implicit ALS.

    Purchase strength is the number of item rows of a product across a customer's orders.
    Returns (customer_id, rank, product_id, product_name, score).
    """
    checkpoint_dir(orders.sparkSession)
    o = orders.groupBy("order_id").agg(F.min("order_customer_id").alias("customer_id"))
    bought = items.where(F.col("order_item_product_id").isNotNull()).join(
        o, items.order_item_order_id == o.order_id
    ).groupBy("customer_id", F.col("order_item_product_id").alias("product_id")).agg(
        F.count("*").cast("float").alias("strength")
    ).where(F.col("customer_id").isNotNull())
    numbers = {column: numbers_for_als(bought, column) for column in ("customer_id", "product_id")}
    numbers = {column: ids for column, ids in numbers.items() if ids is not None}
    for column, ids in numbers.items():
        bought = bought.join(ids, column).drop(column).withColumnRenamed("number", column)
    als = ALS(userCol="customer_id", itemCol="product_id", ratingCol="strength", implicitPrefs=True,
              rank=rank, maxIter=10, regParam=0.05, seed=seed, coldStartStrategy="drop")
    model = als.fit(bought)
    # A customer needs k candidates more than they bought products. Customers are asked for by the power of two
    # that covers their number of products, so a heavy buyer does not lengthen the lists of all others.
    buyers = bought.groupBy("customer_id").agg(F.ceil(F.log2(F.count("*"))).cast("int").alias("power")).checkpoint()
    parts = [
        model.recommendForUserSubset(buyers.where(F.col("power") == power), k + 2**power)
        for (power,) in sorted(buyers.select("power").distinct().collect())
    ]
    recs = reduce(DataFrame.unionByName, parts).select(
        "customer_id", F.explode("recommendations").alias("r")
    ).select("customer_id", F.col("r.product_id").alias("product_id"), F.col("r.rating").alias("score"))
    fresh = recs.join(bought.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti")
    top = top_k_per_group(fresh, ["customer_id"], [F.desc("score"), F.asc("product_id")], k)
    for column, ids in numbers.items():
        top = top.withColumnRenamed(column, "number").join(ids, "number").drop("number")
    names = products.select("product_id", "product_name")
    return top.join(names, "product_id", "left").select(
        "customer_id", F.col("rank").cast("int"), "product_id", "product_name", F.col("score").cast("double")
    )
