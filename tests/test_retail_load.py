import os

from lakebatch.sources import retail


def _write(folder, lines):
    os.makedirs(folder)
    # Files without an extension, as exported.
    with open(os.path.join(folder, "part-00000"), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_typed_load_nulls_bad_values_and_keeps_rows(spark, tmp):
    # Made-up rows: a text id, an impossible date, a missing status and an exact repeat.
    orders = os.path.join(tmp, "orders")
    _write(orders, [
        '{"order_id": 1, "order_date": "2024-01-01 00:00:00.0", "order_customer_id": 5, "order_status": "COMPLETE"}',
        '{"order_id": 1, "order_date": "2024-01-01 00:00:00.0", "order_customer_id": 5, "order_status": "COMPLETE"}',
        '{"order_id": 2, "order_date": "2024-02-30 10:00:00.0", "order_customer_id": 6}',
        '{"order_id": "x", "order_date": "2024-03-01 12:30:00.0", "order_customer_id": 7, "order_status": "closed"}',
    ])
    df = retail.load_retail(spark, orders, "retail_orders")
    assert [f.name for f in df.schema.fields] == ["order_id", "order_date", "order_customer_id", "order_status"]
    assert dict(df.dtypes) == {"order_id": "bigint", "order_date": "timestamp_ntz",
                               "order_customer_id": "bigint", "order_status": "string"}
    rows = df.collect()
    assert len(rows) == 4
    assert sum(r.order_date is None for r in rows) == 1
    assert str(rows[0].order_date) == "2024-01-01 00:00:00"

    report = {r.table_name: r for r in retail.load_retail_tables(
        spark, {"retail_orders": orders}, "retail_test", os.path.join(tmp, "warehouse")).collect()}
    assert report["retail_orders"].n_rows == 4
    # one impossible date, one missing status, one text id; the rest of that row is kept
    assert report["retail_orders"].n_null_cells == 3
    assert [r.order_customer_id for r in rows if r.order_id is None] == [7]
    assert spark.table("retail_test.retail_orders").count() == 4
