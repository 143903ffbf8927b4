"""Result tables that streaming jobs keep current from ``foreachBatch``.

A result table is Parquet partitioned by a bucket column. Each micro-batch replaces the rows of
the keys it updates: the buckets it touches are read, rows with a key in the batch are dropped,
the batch rows are added, and only those buckets are rewritten (dynamic partition overwrite).
Re-running a batch after a failure writes the same rows again, so the table stays exact under
retries. The merged rows are checkpointed first because a job may not overwrite files it is
still reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebatch.session import checkpoint_dir
from lakebatch.tables import existing_table


def upsert(batch: DataFrame, table_dir: str, keys: list[str], bucket: str) -> None:
    """Merge ``batch`` into the table at ``table_dir``; its rows replace rows with the same ``keys``.

    ``keys`` compare null-safely, so a null key is replaced like any other key.
    """
    spark = batch.sparkSession
    checkpoint_dir(spark)
    # The batch feeds several actions; keep it so the stream's plan runs once per trigger.
    batch = batch.persist()
    try:
        touched = [r[0] for r in batch.select(bucket).distinct().collect()]
        if not touched:
            return
        merged = batch
        current = existing_table(spark, table_dir)
        if current is not None:
            # Keys compare null-safely: a null key is one key, replaced like any other.
            incoming = batch.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
            same_key = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys]
            cond = same_key[0]
            for c in same_key[1:]:
                cond = cond & c
            kept = current.where(F.col(bucket).isin(touched)).join(incoming, cond, "left_anti")
            merged = kept.unionByName(batch)
        # The state's partitions outnumber the cores many times and hold few updated rows each.
        merged = merged.coalesce(spark.sparkContext.defaultParallelism).checkpoint(eager=True)
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(bucket)
            .parquet(table_dir)
        )
    finally:
        batch.unpersist()


def read_result(spark: SparkSession, table_dir: str, bucket: str) -> DataFrame:
    """The current contents of a result table, without its bucket column."""
    return spark.read.parquet(table_dir).drop(bucket)
