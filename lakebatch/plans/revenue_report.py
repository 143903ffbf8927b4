"""The daily product revenue report: retail orders joined to their items, written as JSON.

Revenue is the sum of item subtotals per (order date, order status, product), rounded half-up to
cents after summing. Dates and statuses are grouped exactly as stored: no trimming, no case
folding and no truncation of the time of day, and null values form groups of their own.
Every order status counts, and repeated rows count each time they occur.
"""

from __future__ import annotations

import posixpath
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from lakebatch.sinks.files import overwrite_directory
from lakebatch.sources.retail import create_json_view

REPORT_SCHEMA = StructType([
    StructField("order_date", StringType()),
    StructField("order_status", StringType()),
    StructField("order_item_product_id", LongType()),
    StructField("revenue", DoubleType()),
])


def revenue_by_product(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Unrounded revenue of each product per order date and status, both as stored."""
    sales = items.withColumnRenamed("order_item_order_id", "order_id").join(orders, "order_id")
    keys = ["order_date", "order_status", "order_item_product_id"]
    return sales.groupBy(*keys).agg(F.sum("order_item_subtotal").alias("revenue"))


def in_report_order(report: DataFrame) -> DataFrame:
    """By date with nulls first, then by falling revenue."""
    return report.orderBy(F.asc_nulls_first("order_date"), F.desc_nulls_last("revenue"))


def _normalise(path: str) -> str:
    parsed = urlparse(path)
    if parsed.scheme and parsed.scheme != "file":
        return f"{parsed.scheme}://{parsed.netloc}{posixpath.normpath(parsed.path or '/')}"
    return posixpath.normpath(parsed.path if parsed.scheme == "file" else path)


def check_report_target(target: str, sources: list[str]) -> None:
    """Refuse an empty target, or a target equal to or inside a source folder.

    Overwriting a directory deletes everything in it, so a wrong target must fail before
    anything is written.
    """
    if not target or not target.strip():
        raise ValueError("report folder is empty")
    t = _normalise(target)
    for src in sources:
        s = _normalise(src)
        if t == s or t.startswith(s.rstrip("/") + "/"):
            raise ValueError(f"report folder {target!r} is equal to or inside source folder {src!r}")


def daily_product_revenue(spark: SparkSession, orders_dir: str, items_dir: str, report_dir: str,
                          database: str | None = "retail_ods") -> DataFrame:
    """Compute the report from two JSON folders and replace ``report_dir`` with it.

    Creates ``database`` if missing and runs in it (the previous current database is restored
    afterwards), replaces the views ``orders`` and ``order_items``, and overwrites the report
    folder with JSON lines in report order; anything else in that folder is removed. Returns
    the written report, read back with its schema and in report order.
    """
    check_report_target(report_dir, [orders_dir, items_dir])
    previous = spark.catalog.currentDatabase()
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        spark.catalog.setCurrentDatabase(database)
    try:
        create_json_view(spark, "orders", orders_dir, "retail_orders")
        create_json_view(spark, "order_items", items_dir, "order_items")
        revenue = revenue_by_product(spark.table("orders"), spark.table("order_items"))
        overwrite_directory(in_report_order(revenue.withColumn("revenue", F.round("revenue", 2))), report_dir)
    finally:
        spark.catalog.setCurrentDatabase(previous)
    # a report of several files is not read back in their order
    return in_report_order(spark.read.schema(REPORT_SCHEMA).json(report_dir))


def daily_product_revenue_for_root(spark: SparkSession, root: str,
                                   database: str | None = "retail_ods") -> DataFrame:
    """The report against storage root ``root``.

    Sources are ``<root>/retail_db_json/orders`` and ``<root>/retail_db_json/order_items``; the
    report goes to ``<root>/retail_db_json/daily_product_revenue``. An empty or unset root is
    rejected before anything is read or written.
    """
    if root is None or not str(root).strip():
        raise ValueError("storage root is empty or unset")
    base = str(root).rstrip("/") + "/retail_db_json"
    return daily_product_revenue(
        spark, f"{base}/orders", f"{base}/order_items", f"{base}/daily_product_revenue", database
    )
