"""Daily revenue kept current while order items stream in, joined to the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakebatch.functions.money import cents
from lakebatch.functions.time import date_as_written
from lakebatch.sources.retail import raw_schema
from lakebatch.streaming.tables import read_result, upsert


def daily_revenue(spark: SparkSession, items_dir: str, orders: DataFrame, table_dir: str, checkpoint_dir: str, *,
                  max_files: int | None = None, max_bytes: int = 256 << 20, available_now: bool = True) -> StreamingQuery:
    """Revenue and joined item rows per order day, updated as item files land.

    Each micro-batch of items is joined (inner, on order id) to the orders table; the running
    per-day sums live in the stream's state and updated days are merged into the result table.
    Revenue is rounded half-up to cents after summing.

    Every trigger reads all orders, so it takes waiting files up to ``max_bytes``, however small each is.
    With ``max_files`` it takes that many files instead.
    """
    limit = ("maxBytesPerTrigger", max_bytes) if max_files is None else ("maxFilesPerTrigger", max_files)
    items = (
        spark.readStream.schema(raw_schema("order_items"))
        .option(*limit)
        .json(items_dir)
        .select("order_item_order_id", "order_item_subtotal")
    )
    days = orders.select("order_id", date_as_written("order_date").alias("order_day")).where(
        F.col("order_day").isNotNull()
    )
    joined = items.join(days, items.order_item_order_id == days.order_id)
    per_day = joined.groupBy("order_day").agg(
        F.sum("order_item_subtotal").alias("_sum"), F.count("*").alias("n_item_rows")
    ).select("order_day", cents("_sum").alias("revenue"), "n_item_rows")

    def merge(batch: DataFrame, _batch_id: int) -> None:
        upsert(batch.withColumn("month", F.date_format("order_day", "yyyy-MM")), table_dir, ["order_day"], "month")

    writer = per_day.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_revenue(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_result(spark, table_dir, "month")
