"""Data-quality checks of the retail tables against their declared schema and references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakebatch.sources.retail import MAX_LENGTHS, RETAIL_COLUMNS

# Declared references between the retail tables: (child table, child column, parent table, parent column).
REFERENCES = [
    ("categories", "category_department_id", "departments", "department_id"),
    ("products", "product_category_id", "categories", "category_id"),
    ("retail_orders", "order_customer_id", "customers", "customer_id"),
    ("order_items", "order_item_order_id", "retail_orders", "order_id"),
    ("order_items", "order_item_product_id", "products", "product_id"),
]


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Breaches of the declared rules, one row per (table, rule, column), zeros included.

    Rules: every column is NOT NULL; the first column is the primary key (rows minus distinct
    non-null keys); text columns have a maximum length in characters. Each table is scanned
    once: all its counts are one aggregate, then unpivoted.
    """
    parts = []
    for table, columns in RETAIL_COLUMNS.items():
        df = tables[table]
        names = [c for c, _ in columns]
        key = names[0]
        aggs = [F.count("*").alias("_rows"), F.countDistinct(key).alias("_keys")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in names]
        aggs += [F.count_if(F.length(c) > n).alias(f"ml_{c}") for c, n in MAX_LENGTHS[table].items()]
        counts = df.agg(*aggs)
        rows = [F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"),
                         F.col(f"nn_{c}").alias("n")) for c in names]
        rows.append(F.struct(F.lit("primary_key").alias("rule"), F.lit(key).alias("column_name"),
                             (F.col("_rows") - F.col("_keys")).alias("n")))
        rows += [F.struct(F.lit("max_length").alias("rule"), F.lit(c).alias("column_name"),
                          F.col(f"ml_{c}").alias("n")) for c in MAX_LENGTHS[table]]
        parts.append(counts.select(F.explode(F.array(*rows)).alias("r")).select(
            F.lit(table).alias("table_name"), "r.rule", "r.column_name",
            F.col("r.n").cast("bigint").alias("n_violations"),
        ))
    return reduce(DataFrame.unionByName, parts)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """For each declared reference, child rows (and distinct values) that match no parent.

    Nulls are not orphans. Parent keys are de-duplicated before the anti-join.
    """
    parts = []
    for child, child_col, parent, parent_col in REFERENCES:
        values = tables[child].select(F.col(child_col).alias("v")).where(F.col("v").isNotNull())
        keys = tables[parent].select(F.col(parent_col).alias("v")).distinct()
        orphans = values.join(keys, "v", "left_anti")
        parts.append(orphans.agg(
            F.count("*").alias("n_orphan_rows"), F.countDistinct("v").alias("n_orphan_values")
        ).select(
            F.lit(child).alias("child_table"), F.lit(child_col).alias("child_column"),
            F.lit(parent).alias("parent_table"), "n_orphan_rows", "n_orphan_values",
        ))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the Parquet tables as views).


def _constraints_sql() -> str:
    parts = []
    for table, columns in RETAIL_COLUMNS.items():
        names = [c for c, _ in columns]
        for c in names:
            parts.append(f"SELECT '{table}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_violations FROM {table}")
        parts.append(f"SELECT '{table}', 'primary_key', '{names[0]}', "
                     f"(count(*) - count(DISTINCT {names[0]}))::BIGINT FROM {table}")
        for c, n in MAX_LENGTHS[table].items():
            parts.append(f"SELECT '{table}', 'max_length', '{c}', "
                         f"count(*) FILTER (WHERE length({c}) > {n})::BIGINT FROM {table}")
    return "\nUNION ALL\n".join(parts)


CHECK_RETAIL_CONSTRAINTS_SQL = _constraints_sql()

CATALOG_ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table,
       count(*)::BIGINT AS n_orphan_rows, count(DISTINCT {col})::BIGINT AS n_orphan_values
FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"""
    for child, col, parent, pcol in REFERENCES
)
