"""The sales mart: every sold item once, with all that is known about it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakebatch.functions.text import stripped
from lakebatch.functions.time import date_as_written


def sales_mart(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame, categories: DataFrame,
               departments: DataFrame) -> DataFrame:
    """One row per ``order_item_id`` with its order, customer, product, category and department.

    Repeated item and order rows count once, and no item is dropped: what has no match is null. Of several
    versions of an order the one with the latest date counts, then the alphabetically first status, then
    the smallest customer id; nulls come last in each.
    """
    item = F.struct("order_item_order_id", "order_item_product_id", "order_item_quantity", "order_item_subtotal")
    sold = items.groupBy("order_item_id").agg(F.min(item).alias("item")).select("order_item_id", "item.*")

    status = F.upper(stripped("order_status"))
    version = F.struct(F.col("order_date").alias("date"), status.alias("status"), F.col("order_customer_id").alias("customer_id"))
    # the latest date first, as max takes nulls last; then the least of the versions with that date
    latest = orders.groupBy("order_id").agg(F.max("order_date").alias("latest"))
    versions = orders.join(latest, "order_id").where(F.col("order_date").eqNullSafe(F.col("latest")))
    chosen = versions.groupBy("order_id").agg(
        F.min_by(version, F.struct(status.isNull(), status, F.col("order_customer_id").isNull(), "order_customer_id")).alias("order")
    ).select(F.col("order_id").alias("order_item_order_id"), "order.*")

    states = customers.groupBy("customer_id").agg(F.min(F.upper(stripped("customer_state"))).alias("customer_state"))
    named = products.join(categories, products.product_category_id == categories.category_id, "left").join(
        departments, F.col("category_department_id") == departments.department_id, "left"
    ).select(F.col("product_id").alias("order_item_product_id"), "product_name", "category_name", "department_name")
    return sold.join(chosen, "order_item_order_id", "left").join(states, "customer_id", "left").join(
        named, "order_item_product_id", "left"
    ).select(
        "order_item_id", F.col("order_item_order_id").alias("order_id"), date_as_written("date").alias("order_day"),
        F.col("status").alias("order_status"), "customer_id", "customer_state", F.col("order_item_product_id").alias("product_id"),
        "product_name", "category_name", "department_name", F.col("order_item_quantity").alias("quantity"), F.col("order_item_subtotal").alias("revenue"),
    )


SALES_MART_SQL = r"""
WITH i AS (SELECT DISTINCT ON (order_item_id) * FROM order_items ORDER BY order_item_id),
o AS (SELECT DISTINCT ON (order_id) order_id, order_date, upper(trim(order_status)) AS status, order_customer_id
      FROM retail_orders ORDER BY order_id, order_date DESC NULLS LAST, upper(trim(order_status)) NULLS LAST, order_customer_id NULLS LAST)
SELECT order_item_id, order_item_order_id AS order_id, try_cast(substr(order_date, 1, 10) AS DATE) AS order_day, status AS order_status,
       order_customer_id AS customer_id, upper(trim(customer_state)) AS customer_state, order_item_product_id AS product_id, product_name,
       category_name, department_name, order_item_quantity AS quantity, order_item_subtotal AS revenue
FROM i LEFT JOIN o ON o.order_id = i.order_item_order_id LEFT JOIN customers c ON c.customer_id = o.order_customer_id
LEFT JOIN products p ON p.product_id = i.order_item_product_id LEFT JOIN categories g ON g.category_id = p.product_category_id
LEFT JOIN departments d ON d.department_id = g.category_department_id"""
