"""Retail analytics over orders, order items, products, categories, departments and customers.

Shared rules: orders join items on ``order_id = order_item_order_id`` (an inner equi-join, so
null keys never match); rows are taken as they are, so a repeated order or item row counts each
time; revenue is the sum of item subtotals (nulls ignored) rounded half-up to cents after
summing. An order's day is the ``yyyy-MM-dd`` that begins its ``order_date`` text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakebatch.functions.money import cents
from lakebatch.functions.text import normalised_email, normalised_status
from lakebatch.functions.time import date_as_written
from lakebatch.operators.ranking import rows_below, top_k_per_group
from lakebatch.session import checkpoint_dir


def order_lines(orders: DataFrame, items: DataFrame, how: str = "inner") -> DataFrame:
    """Orders joined to their items (the columns later steps need, pruned at the scan)."""
    o = orders.select("order_id", "order_date", "order_customer_id", "order_status")
    return o.join(items, o.order_id == items.order_item_order_id, how)


def daily_category_revenue(orders: DataFrame, items: DataFrame, products: DataFrame,
                           categories: DataFrame, departments: DataFrame) -> DataFrame:
    """Revenue per order day and product category, with category and department names."""
    lines = order_lines(orders, items).select(
        date_as_written("order_date").alias("order_day"), "order_item_product_id", "order_item_subtotal"
    ).where(F.col("order_day").isNotNull() & F.col("order_item_product_id").isNotNull())
    # Pre-aggregate to (day, product) before attaching the category.
    per_product = lines.groupBy("order_day", "order_item_product_id").agg(
        F.sum("order_item_subtotal").alias("_rev")
    )
    prod = products.select(F.col("product_id").alias("order_item_product_id"),
                           F.col("product_category_id").alias("category_id"))
    per_cat = per_product.join(prod, "order_item_product_id").groupBy(
        "order_day", "category_id"
    ).agg(F.sum("_rev").alias("_rev"))
    cats = categories.select(F.col("category_id"), "category_name",
                             F.col("category_department_id").alias("department_id"))
    deps = departments.select(F.col("department_id"), "department_name")
    named = per_cat.join(cats, "category_id", "left").join(deps, "department_id", "left")
    return named.select("order_day", "category_id", "category_name", "department_name",
                        cents("_rev").alias("revenue"))


def department_revenue_rollup(orders: DataFrame, items: DataFrame, products: DataFrame,
                              categories: DataFrame) -> DataFrame:
    """Revenue by department and category with department subtotals and a grand total."""
    lines = order_lines(orders, items).where(F.col("order_item_product_id").isNotNull())
    per_product = lines.groupBy("order_item_product_id").agg(F.sum("order_item_subtotal").alias("_rev"))
    prod = products.select(F.col("product_id").alias("order_item_product_id"),
                           F.col("product_category_id").alias("category_id"))
    cats = categories.select("category_id", F.col("category_department_id").alias("department_id"))
    with_cat = per_product.join(prod, "order_item_product_id").join(cats, "category_id", "left")
    rolled = with_cat.rollup("department_id", "category_id").agg(
        F.sum("_rev").alias("_rev"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "category").when(F.col("_gid") == 1, "department").otherwise("total")
    return rolled.select(level.alias("level"), "department_id", "category_id", cents("_rev").alias("revenue"))


def top_products_per_day(orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue products of each order day (ties by smaller product id)."""
    lines = order_lines(orders, items).select(
        date_as_written("order_date").alias("order_day"),
        F.col("order_item_product_id").alias("product_id"), "order_item_subtotal",
    ).where(F.col("order_day").isNotNull() & F.col("product_id").isNotNull())
    per_product = lines.groupBy("order_day", "product_id").agg(cents(F.sum("order_item_subtotal")).alias("revenue"))
    ranked = top_k_per_group(per_product, ["order_day"], [F.desc_nulls_last("revenue"), F.asc("product_id")], k)
    names = products.select(F.col("product_id"), "product_name")
    return ranked.join(names, "product_id", "left").select(
        "order_day", F.col("rank").cast("int"), "product_id", "product_name", "revenue"
    )


def customer_lifetime_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, item rows, revenue and first and last order day of every ordering customer."""
    lines = order_lines(orders, items, "left")
    day = date_as_written("order_date")
    return lines.groupBy(F.col("order_customer_id").alias("customer_id")).agg(
        F.countDistinct("order_id").alias("n_orders"),
        F.count("order_item_order_id").alias("n_item_rows"),
        F.coalesce(cents(F.sum("order_item_subtotal")), F.lit(0.0)).alias("revenue"),
        F.min(day).alias("first_order_day"),
        F.max(day).alias("last_order_day"),
    )


def monthly_revenue_running_total(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue per ``yyyy-MM`` month and the running total over that and earlier months."""
    lines = order_lines(orders, items).where(F.col("order_date").isNotNull())
    monthly = lines.groupBy(F.substring("order_date", 1, 7).alias("month")).agg(
        F.sum("order_item_subtotal").alias("_rev")
    )
    # One row per month: ordering them needs no partitioning.
    running = F.sum("_rev").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return monthly.select("month", cents("_rev").alias("revenue"), cents(running).alias("running_revenue"))


def customer_rfm_scores(orders: DataFrame, items: DataFrame, as_of: str = "2024-03-31") -> DataFrame:
    """Recency, frequency and monetary scores 1-5 of every customer with a known last order day.

    Each score is ``min(5, 1 + floor(5 * w / N))`` where ``w`` counts the customers strictly
    worse on that measure (longer since the last order, fewer orders, less revenue).
    """
    clv = customer_lifetime_value(orders, items).where(F.col("last_order_day").isNotNull())
    base = clv.select(
        "customer_id",
        F.datediff(F.lit(as_of).cast("date"), "last_order_day").cast("int").alias("recency_days"),
        F.col("n_orders").alias("frequency"),
        F.col("revenue").alias("monetary"),
    ).withColumn("_neg_recency", -F.col("recency_days"))
    # The three rankings and the count reuse one materialised copy of the per-customer rows
    # instead of recomputing the order join each time.
    checkpoint_dir(base.sparkSession)
    base = base.checkpoint()
    n = base.count()
    scored = rows_below(rows_below(rows_below(base, "_neg_recency", "_w_r"), "frequency", "_w_f"), "monetary", "_w_m")

    def score(w: str):
        return F.least(F.lit(5), F.lit(1) + F.floor(F.lit(5) * F.col(w) / F.lit(max(n, 1)))).cast("int")

    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         score("_w_r").alias("r_score"), score("_w_f").alias("f_score"),
                         score("_w_m").alias("m_score"))


def order_status_distribution(orders: DataFrame) -> DataFrame:
    """Orders per month and normalised status, with the status's share of the month."""
    o = orders.select(F.substring("order_date", 1, 7).alias("month"),
                      normalised_status("order_status").alias("status"), "order_id")
    counts = o.groupBy("month", "status").agg(F.countDistinct("order_id").alias("n_orders"))
    total = F.sum("n_orders").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("n_orders") / total)


def state_revenue(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, orders and customers per (trimmed, upper-cased) customer state."""
    per_order = order_lines(orders, items).groupBy("order_customer_id", "order_id").agg(
        F.sum("order_item_subtotal").alias("_rev")
    )
    cust = customers.select(F.col("customer_id").alias("order_customer_id"),
                            normalised_status("customer_state").alias("customer_state"))
    with_state = per_order.join(cust, "order_customer_id", "left")
    return with_state.groupBy("customer_state").agg(
        F.countDistinct("order_customer_id").alias("n_customers"),
        F.countDistinct("order_id").alias("n_orders"),
        cents(F.sum("_rev")).alias("revenue"),
    )


def duplicate_customers_by_email(customers: DataFrame) -> DataFrame:
    """Customer records sharing an email once case and surrounding spaces are ignored."""
    c = customers.select(normalised_email("customer_email").alias("email"), "customer_id").where(
        F.col("email").isNotNull()
    )
    groups = c.groupBy("email").agg(
        F.countDistinct("customer_id").alias("group_size"), F.min("customer_id").alias("canonical_id")
    ).where(F.col("group_size") >= 2)
    return c.join(groups, "email").select("email", "customer_id", "group_size", "canonical_id")


def product_revenue_rank_in_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each sold product's revenue and its dense rank (by revenue, descending) in its category."""
    per_product = items.groupBy(F.col("order_item_product_id").alias("product_id")).agg(
        F.coalesce(cents(F.sum("order_item_subtotal")), F.lit(0.0)).alias("revenue")
    )
    prod = products.select("product_id", F.col("product_category_id").alias("category_id"))
    joined = per_product.join(prod, "product_id")
    w = Window.partitionBy("category_id").orderBy(F.desc("revenue"))
    return joined.select("product_id", "category_id", "revenue", F.dense_rank().over(w).cast("int").alias("rank"))


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with no item rows (the revenue report drops them), with their row counts."""
    keys = items.select(F.col("order_item_order_id").alias("order_id"))
    return orders.join(keys, "order_id", "left_anti").groupBy("order_id").agg(F.count("*").alias("n_rows"))


def orphan_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Item rows whose order does not exist, every column unchanged."""
    keys = orders.select(F.col("order_id").alias("order_item_order_id"))
    return items.join(keys, "order_item_order_id", "left_anti").select(
        "order_item_id", "order_item_order_id", "order_item_product_id", "order_item_quantity",
        "order_item_subtotal", "order_item_product_price",
    )


def subtotal_mismatches(items: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Item rows with a non-positive quantity or a subtotal that is not quantity x price."""
    product = F.col("order_item_quantity") * F.col("order_item_product_price")
    bad = (F.col("order_item_quantity") < 1) | (
        F.col("order_item_subtotal").isNotNull() & (F.abs(F.col("order_item_subtotal") - product) > tolerance)
    )
    return items.where(bad).select(
        "order_item_id", "order_item_order_id", "order_item_quantity", "order_item_subtotal",
        "order_item_product_price", cents(product).alias("expected_subtotal"),
    )


def duplicate_orders(orders: DataFrame) -> DataFrame:
    """Order ids on more than one row: rows, distinct versions and the statuses seen."""
    versions = orders.groupBy("order_id", "order_date", "order_customer_id", "order_status").agg(
        F.count("*").alias("_n")
    )
    return versions.groupBy("order_id").agg(
        F.sum("_n").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.array_sort(F.collect_set("order_status")).alias("statuses"),
    ).where(F.col("n_rows") > 1)


def approx_revenue_quantiles(orders: DataFrame, items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 95th percentile of order value from a mergeable quantile sketch."""
    values = order_lines(orders, items).groupBy("order_id").agg(
        F.sum("order_item_subtotal").alias("value")
    ).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75, 0.95], accuracy)
    return values.agg(F.count("*").alias("n_orders"), q.alias("q")).select(
        "n_orders", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])]
    )


def order_sample_by_status(orders: DataFrame, fraction: float = 0.1, seed: int = 42,
                           fractions: dict[str | None, float] | None = None) -> DataFrame:
    """A repeatable random sample of orders drawn within each normalised status.

    ``orders`` is read from files. Every row is kept independently with its stratum's probability
    (``fraction`` unless ``fractions`` names another), so repeated rows are decided separately. The
    draw depends on the seed and the row's place in its file alone, so the same files give the same
    sample however Spark splits them.
    """
    stratum = normalised_status("order_status")
    p = F.lit(fraction)
    for value, frac in (fractions or {}).items():
        cond = stratum.isNull() if value is None else (stratum == value)
        p = F.when(cond, F.lit(frac)).otherwise(p)
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    draw = F.pmod(place, F.lit(1 << 52)) / F.lit(float(1 << 52))
    return orders.where(draw < p).select("order_id", "order_date", "order_customer_id", "order_status")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the Parquet tables as views) that states each report's result.

_DAY = "try_cast(CASE WHEN regexp_matches(o.order_date, '^\\d{4}-\\d{2}-\\d{2}') THEN substr(o.order_date, 1, 10) END AS DATE)"

DAILY_CATEGORY_REVENUE_SQL = f"""
SELECT {_DAY} AS order_day, p.product_category_id AS category_id, c.category_name, d.department_name,
       round(sum(oi.order_item_subtotal), 2) AS revenue
FROM retail_orders o JOIN order_items oi ON o.order_id = oi.order_item_order_id
JOIN products p ON p.product_id = oi.order_item_product_id
LEFT JOIN categories c ON c.category_id = p.product_category_id
LEFT JOIN departments d ON d.department_id = c.category_department_id
WHERE {_DAY} IS NOT NULL
GROUP BY ALL"""

DEPARTMENT_REVENUE_ROLLUP_SQL = """
SELECT CASE grouping(c.category_department_id, p.product_category_id) WHEN 0 THEN 'category'
            WHEN 1 THEN 'department' ELSE 'total' END AS level,
       c.category_department_id AS department_id, p.product_category_id AS category_id,
       round(sum(oi.order_item_subtotal), 2) AS revenue
FROM retail_orders o JOIN order_items oi ON o.order_id = oi.order_item_order_id
JOIN products p ON p.product_id = oi.order_item_product_id
LEFT JOIN categories c ON c.category_id = p.product_category_id
GROUP BY ROLLUP (c.category_department_id, p.product_category_id)"""

TOP_PRODUCTS_PER_DAY_SQL = f"""
WITH per AS (
  SELECT {_DAY} AS order_day, oi.order_item_product_id AS product_id, round(sum(oi.order_item_subtotal), 2) AS revenue
  FROM retail_orders o JOIN order_items oi ON o.order_id = oi.order_item_order_id
  WHERE {_DAY} IS NOT NULL AND oi.order_item_product_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY order_day ORDER BY revenue DESC NULLS LAST, product_id) AS rank FROM per)
SELECT order_day, rank::INTEGER AS rank, r.product_id, p.product_name, revenue
FROM r LEFT JOIN products p ON p.product_id = r.product_id WHERE rank <= 5"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT o.order_customer_id AS customer_id, count(DISTINCT o.order_id)::BIGINT AS n_orders,
       count(oi.order_item_order_id)::BIGINT AS n_item_rows,
       coalesce(round(sum(oi.order_item_subtotal), 2), 0.0) AS revenue,
       min({_DAY}) AS first_order_day, max({_DAY}) AS last_order_day
FROM retail_orders o LEFT JOIN order_items oi ON o.order_id = oi.order_item_order_id
GROUP BY ALL"""

MONTHLY_REVENUE_RUNNING_TOTAL_SQL = """
WITH m AS (SELECT substr(o.order_date, 1, 7) AS month, sum(oi.order_item_subtotal) AS rev
           FROM retail_orders o JOIN order_items oi ON o.order_id = oi.order_item_order_id
           WHERE o.order_date IS NOT NULL GROUP BY ALL)
SELECT month, round(rev, 2) AS revenue,
       round(sum(rev) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING), 2) AS running_revenue
FROM m"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH clv AS ({CUSTOMER_LIFETIME_VALUE_SQL}),
b AS (SELECT customer_id, (DATE '2024-03-31' - last_order_day)::INTEGER AS recency_days,
             n_orders AS frequency, revenue AS monetary FROM clv WHERE last_order_day IS NOT NULL),
n AS (SELECT count(*) AS n FROM b)
SELECT customer_id, recency_days, frequency, monetary,
  least(5, 1 + floor(5 * (SELECT count(*) FROM b b2 WHERE b2.recency_days > b.recency_days) / (SELECT n FROM n)))::INTEGER AS r_score,
  least(5, 1 + floor(5 * (SELECT count(*) FROM b b2 WHERE b2.frequency < b.frequency) / (SELECT n FROM n)))::INTEGER AS f_score,
  least(5, 1 + floor(5 * (SELECT count(*) FROM b b2 WHERE b2.monetary < b.monetary) / (SELECT n FROM n)))::INTEGER AS m_score
FROM b"""

ORDER_STATUS_DISTRIBUTION_SQL = """
WITH c AS (SELECT substr(order_date, 1, 7) AS month, upper(trim(order_status)) AS status,
                  count(DISTINCT order_id)::BIGINT AS n_orders FROM retail_orders GROUP BY ALL)
SELECT month, status, n_orders, n_orders / sum(n_orders) OVER (PARTITION BY month) AS share FROM c"""

STATE_REVENUE_SQL = """
SELECT upper(trim(c.customer_state)) AS customer_state, count(DISTINCT o.order_customer_id)::BIGINT AS n_customers,
       count(DISTINCT o.order_id)::BIGINT AS n_orders, round(sum(oi.order_item_subtotal), 2) AS revenue
FROM retail_orders o JOIN order_items oi ON o.order_id = oi.order_item_order_id
LEFT JOIN customers c ON c.customer_id = o.order_customer_id
GROUP BY ALL"""

DUPLICATE_CUSTOMERS_BY_EMAIL_SQL = r"""
WITH c AS (SELECT nullif(lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')), '') AS email, customer_id FROM customers),
g AS (SELECT email, count(DISTINCT customer_id)::BIGINT AS group_size, min(customer_id) AS canonical_id
      FROM c WHERE email IS NOT NULL GROUP BY ALL HAVING count(DISTINCT customer_id) >= 2)
SELECT c.email, c.customer_id, g.group_size, g.canonical_id FROM c JOIN g USING (email)"""

PRODUCT_REVENUE_RANK_IN_CATEGORY_SQL = """
WITH per AS (SELECT oi.order_item_product_id AS product_id, p.product_category_id AS category_id,
                    coalesce(round(sum(oi.order_item_subtotal), 2), 0.0) AS revenue
             FROM order_items oi JOIN products p ON p.product_id = oi.order_item_product_id GROUP BY ALL)
SELECT product_id, category_id, revenue,
       dense_rank() OVER (PARTITION BY category_id ORDER BY revenue DESC)::INTEGER AS rank FROM per"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT order_id, count(*)::BIGINT AS n_rows FROM retail_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items oi WHERE oi.order_item_order_id = o.order_id)
GROUP BY ALL"""

ORPHAN_ORDER_ITEMS_SQL = """
SELECT order_item_id, order_item_order_id, order_item_product_id, order_item_quantity,
       order_item_subtotal, order_item_product_price
FROM order_items oi WHERE NOT EXISTS (SELECT 1 FROM retail_orders o WHERE o.order_id = oi.order_item_order_id)"""

SUBTOTAL_MISMATCHES_SQL = """
SELECT order_item_id, order_item_order_id, order_item_quantity, order_item_subtotal, order_item_product_price,
       round(order_item_quantity * order_item_product_price, 2) AS expected_subtotal
FROM order_items
WHERE order_item_quantity < 1
   OR (order_item_subtotal IS NOT NULL
       AND abs(order_item_subtotal - order_item_quantity * order_item_product_price) > 0.005)"""

DUPLICATE_ORDERS_SQL = """
WITH v AS (SELECT order_id, order_date, order_customer_id, order_status, count(*) AS n
           FROM retail_orders GROUP BY ALL)
SELECT order_id, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions,
       coalesce(list_sort(list(DISTINCT order_status) FILTER (WHERE order_status IS NOT NULL)), []) AS statuses
FROM v GROUP BY order_id HAVING sum(n) > 1"""
