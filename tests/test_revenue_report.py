import glob
import os

import pytest

from lakebatch.plans import revenue_report
from tests.compare import data_dir


def _stage(spark, tmp):
    root = os.path.join(tmp, "bucket", "retail_db_json")
    src = data_dir("sf0.001")
    spark.read.parquet(f"{src}/retail_orders.parquet").write.json(f"{root}/orders")
    spark.read.parquet(f"{src}/order_items.parquet").write.json(f"{root}/order_items")
    return os.path.join(tmp, "bucket"), root


def test_report_is_sorted_and_replaces_the_folder(spark, tmp):
    bucket, root = _stage(spark, tmp)
    report = f"{root}/daily_product_revenue"
    os.makedirs(report)
    with open(f"{report}/stale.json", "w") as f:
        f.write('{"order_date": "stale"}\n')
    current = spark.catalog.currentDatabase()
    df = revenue_report.daily_product_revenue_for_root(spark, bucket)
    assert spark.catalog.currentDatabase() == current
    assert spark.catalog.databaseExists("retail_ods")
    assert not os.path.exists(f"{report}/stale.json")
    rows = []
    for part in sorted(glob.glob(f"{report}/part-*")):
        rows += spark.read.schema(revenue_report.REPORT_SCHEMA).json(part).collect()
    keys = [((r.order_date is not None, r.order_date or ""), -(r.revenue if r.revenue is not None else float("-inf"))) for r in rows]
    assert keys == sorted(keys)
    assert df.count() == len(rows) > 0


def test_returned_rows_are_in_report_order_over_several_files(spark, tmp):
    bucket, root = _stage(spark, tmp)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = revenue_report.daily_product_revenue_for_root(spark, bucket).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{root}/daily_product_revenue/part-*")) > 1
    keys = [(r.order_date is not None, r.order_date or "", -r.revenue if r.revenue is not None else float("inf")) for r in rows]
    assert keys == sorted(keys)


def test_report_can_be_written_again(spark, tmp):
    bucket, _ = _stage(spark, tmp)
    rows = revenue_report.daily_product_revenue_for_root(spark, bucket).collect()
    again = revenue_report.daily_product_revenue_for_root(spark, bucket)
    assert again.count() == len(rows)


@pytest.mark.parametrize("bad_root", ["", "   ", None])
def test_empty_root_is_rejected(spark, bad_root):
    with pytest.raises(ValueError):
        revenue_report.daily_product_revenue_for_root(spark, bad_root)


def test_target_inside_a_source_is_rejected(spark, tmp):
    with pytest.raises(ValueError):
        revenue_report.daily_product_revenue(spark, f"{tmp}/orders", f"{tmp}/items", f"{tmp}/orders/report")


def test_rounding_is_half_up_after_summing(spark, tmp):
    orders = os.path.join(tmp, "o")
    items = os.path.join(tmp, "i")
    spark.createDataFrame([(1, "2024-01-01 00:00:00.0", 1, "COMPLETE"), (2, None, 1, " closed")],
                          "order_id long, order_date string, order_customer_id long, order_status string").write.json(orders)
    spark.createDataFrame([(1, 1, 7, 1, 1.0, 1.0), (2, 1, 7, 1, 0.005, 0.005), (3, 2, 8, 1, -0.125, -0.125), (4, 2, 9, 1, None, 1.0)],
                          "order_item_id long, order_item_order_id long, order_item_product_id long, order_item_quantity long, "
                          "order_item_subtotal double, order_item_product_price double").write.json(items)
    got = {r.order_item_product_id: (r.order_date, r.order_status, r.revenue)
           for r in revenue_report.daily_product_revenue(spark, orders, items, os.path.join(tmp, "r")).collect()}
    assert got == {7: ("2024-01-01 00:00:00.0", "COMPLETE", 1.01), 8: (None, " closed", -0.13), 9: (None, " closed", None)}
