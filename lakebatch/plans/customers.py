"""The customer master: one row per person across repeated sign-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebatch.functions.money import cents
from lakebatch.functions.text import normalised_email, stripped


def person_ids(customers: DataFrame) -> DataFrame:
    """(``customer_id``, ``person_id``): records with the same email are one person, named by the smallest id.

    Case and surrounding white space of emails don't matter; a record without an email is a person alone.
    """
    records = customers.select("customer_id", normalised_email("customer_email").alias("email"))
    smallest = records.where("email is not null").groupBy("email").agg(F.min("customer_id").alias("person_id"))
    return records.join(smallest, "email", "left").select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id")).distinct()


def customer_master(customers: DataFrame, orders: DataFrame, items: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per person of ``persons`` with cleaned contact fields and the orders and revenue of all records.

    Contact fields come from the record whose id names the person. Repeated order and item rows count
    again in revenue, not in ``n_orders``. Orders of unknown customers are left out.
    """
    zipcode = stripped("customer_zipcode")
    records = customers.join(persons, "customer_id")
    own = F.struct(
        F.coalesce(normalised_email("customer_email"), F.when(F.col("customer_email").isNotNull(), "")).alias("email"),
        stripped("customer_fname").alias("first_name"), stripped("customer_lname").alias("last_name"),
        F.upper(stripped("customer_state")).alias("state"),
        F.when(zipcode.rlike("^[0-9]{1,4}$"), F.lpad(zipcode, 5, "0")).when(zipcode != "", zipcode).alias("zipcode"),
    )
    people = records.groupBy("person_id").agg(F.count("*").alias("n_records"), F.min_by(own, "customer_id").alias("own"))
    # an order is reduced to one row per person, its items to one row per order, before they meet
    placed = orders.select("order_id", F.col("order_customer_id").alias("customer_id")).groupBy("order_id", "customer_id").agg(F.count("*").alias("copies"))
    placed = placed.join(persons, "customer_id").groupBy("order_id", "person_id").agg(F.sum("copies").alias("copies"))
    sold = items.groupBy(F.col("order_item_order_id").alias("order_id")).agg(F.sum("order_item_subtotal").alias("revenue"))
    bought = placed.join(sold, "order_id", "left").groupBy("person_id").agg(
        F.count("*").alias("n_orders"), F.sum(F.col("copies") * F.col("revenue")).alias("revenue")
    )
    return people.join(bought, "person_id", "left").select(
        "person_id", "n_records", "own.*", F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce(cents("revenue"), F.lit(0.0)).alias("revenue"),
    )


def build_customer_master(spark: SparkSession, customers: DataFrame, orders: DataFrame, items: DataFrame, target: str) -> DataFrame:
    """Write the tables ``person_ids`` and ``customer_master`` below ``target``; return the master read back."""
    person_ids(customers).write.mode("overwrite").parquet(f"{target}/person_ids")
    persons = spark.read.parquet(f"{target}/person_ids")
    customer_master(customers, orders, items, persons).write.mode("overwrite").parquet(f"{target}/customer_master")
    return spark.read.parquet(f"{target}/customer_master")


CUSTOMER_MASTER_SQL = r"""
WITH c AS (SELECT *, lower(regexp_replace(customer_email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS email FROM customers),
m AS (SELECT *, CASE WHEN email <> '' THEN min(customer_id) OVER (PARTITION BY email) ELSE customer_id END AS person_id FROM c),
r AS (SELECT m.person_id, count(DISTINCT o.order_id) AS n_orders, sum(i.order_item_subtotal) AS revenue
      FROM m JOIN retail_orders o ON o.order_customer_id = m.customer_id LEFT JOIN order_items i ON i.order_item_order_id = o.order_id GROUP BY ALL),
z AS (SELECT *, trim(customer_zipcode) AS zip, count(*) OVER (PARTITION BY person_id) AS n_records FROM m)
SELECT person_id, n_records::BIGINT AS n_records, email, trim(customer_fname) AS first_name, trim(customer_lname) AS last_name,
       upper(trim(customer_state)) AS state,
       CASE WHEN regexp_full_match(zip, '[0-9]{1,4}') THEN lpad(zip, 5, '0') WHEN zip <> '' THEN zip END AS zipcode,
       coalesce(n_orders, 0)::BIGINT AS n_orders, coalesce(round(revenue, 2), 0.0) AS revenue
FROM z LEFT JOIN r USING (person_id) WHERE customer_id = person_id"""
