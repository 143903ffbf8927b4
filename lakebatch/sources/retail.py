"""The six retail tables: declared schemas, typed loading from JSON folders, and SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# Declared columns of the retail schema, in declared order. Integer keys and quantities load
# as BIGINT, prices and subtotals as DOUBLE, text as STRING; order_date is parsed separately.
RETAIL_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "departments": [("department_id", "bigint"), ("department_name", "string")],
    "categories": [
        ("category_id", "bigint"), ("category_department_id", "bigint"), ("category_name", "string"),
    ],
    "products": [
        ("product_id", "bigint"), ("product_category_id", "bigint"), ("product_name", "string"),
        ("product_description", "string"), ("product_price", "double"), ("product_image", "string"),
    ],
    "customers": [
        ("customer_id", "bigint"), ("customer_fname", "string"), ("customer_lname", "string"),
        ("customer_email", "string"), ("customer_password", "string"), ("customer_street", "string"),
        ("customer_city", "string"), ("customer_state", "string"), ("customer_zipcode", "string"),
    ],
    "retail_orders": [
        ("order_id", "bigint"), ("order_date", "timestamp_ntz"), ("order_customer_id", "bigint"),
        ("order_status", "string"),
    ],
    "order_items": [
        ("order_item_id", "bigint"), ("order_item_order_id", "bigint"), ("order_item_product_id", "bigint"),
        ("order_item_quantity", "bigint"), ("order_item_subtotal", "double"),
        ("order_item_product_price", "double"),
    ],
}

# Declared maximum text lengths (characters) of the retail schema.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "departments": {"department_name": 45},
    "categories": {"category_name": 45},
    "products": {"product_name": 45, "product_description": 255, "product_image": 255},
    "customers": {
        "customer_fname": 45, "customer_lname": 45, "customer_email": 45, "customer_password": 45,
        "customer_street": 255, "customer_city": 45, "customer_state": 45, "customer_zipcode": 45,
    },
    "retail_orders": {"order_status": 45},
    "order_items": {},
}

# Text layout of order_date in the exported files.
ORDER_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss.S"

_SPARK_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}


def raw_schema(table: str) -> StructType:
    """Schema used to read a table's JSON text: every declared column, with dates read as text."""
    return StructType([
        StructField(name, _SPARK_TYPES.get(kind, StringType()), True)
        for name, kind in RETAIL_COLUMNS[table]
    ])


def ddl(table: str, date_as_text: bool = True) -> str:
    """Column list of a table as SQL DDL."""
    return ", ".join(
        f"{name} {'string' if (kind == 'timestamp_ntz' and date_as_text) else kind}"
        for name, kind in RETAIL_COLUMNS[table]
    )


def load_retail(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one retail table from a JSON-lines folder with its declared columns and types.

    The schema is given, not inferred, so there is no inference pass over the data. Values that
    cannot take their type become null and the rest of the row is kept (Spark's partial JSON
    results, on by default in Spark 4); no row is dropped.
    """
    df = spark.read.schema(raw_schema(table)).option("mode", "PERMISSIVE").json(path)
    casts = []
    for name, kind in RETAIL_COLUMNS[table]:
        if kind == "timestamp_ntz":
            casts.append(F.try_to_timestamp(F.col(name), F.lit(ORDER_DATE_FORMAT)).cast("timestamp_ntz").alias(name))
        else:
            casts.append(F.col(name))
    return df.select(*casts)


def create_json_view(spark: SparkSession, name: str, path: str, table: str) -> None:
    """Expose a JSON-lines folder as the temporary view ``name`` with the table's columns.

    The view is replaced if it exists. Dates stay text, as stored.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW `{name}` ({ddl(table)}) USING JSON OPTIONS (path :path)",
        args={"path": path},
    )


def load_retail_tables(spark: SparkSession, folders: dict[str, str], database: str, location: str) -> DataFrame:
    """Load each retail table from its JSON folder and store it as a typed table ``database.<table>``.

    Tables are written as Parquet under ``<location>/<table>`` and registered in the catalog.
    Returns per table: rows, and null cells over its declared columns, read back from storage.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    parts = []
    for table, path in folders.items():
        name = f"`{database}`.`{table}`"
        load_retail(spark, path, table).write.mode("overwrite").option("path", f"{location.rstrip('/')}/{table}").saveAsTable(name)
        stored = spark.table(name)
        nulls = sum((F.count_if(F.col(c).isNull()) for c, _ in RETAIL_COLUMNS[table]), F.lit(0))
        parts.append(stored.agg(F.count("*").alias("n_rows"), nulls.cast("bigint").alias("n_null_cells")).select(
            F.lit(table).alias("table_name"), "n_rows", "n_null_cells"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
