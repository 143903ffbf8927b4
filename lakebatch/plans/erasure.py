"""Erasing what the raw zone holds on given people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebatch.sinks import zone
from lakebatch.sinks.files import PARTITION_COLUMNS
from lakebatch.sources.landing import CORRUPT_COLUMN


def actor_of(raw: DataFrame) -> Column:
    """Whom a raw-zone row is about: its ``actor.id``, else the first actor id in the text of a bad line."""
    known = F.col("actor.id")
    if CORRUPT_COLUMN not in raw.columns:
        return known
    text = F.regexp_extract(CORRUPT_COLUMN, r'(?s)^.*?"actor":\{"id":(\d*)', 1)
    return F.coalesce(known, text.try_cast("bigint"))


def erase_actors(spark: SparkSession, raw_dir: str, actors: DataFrame,
                 partition_cols: tuple[str, ...] = PARTITION_COLUMNS) -> DataFrame:
    """Remove all rows about the people in ``actors`` (column ``actor_id``) from the raw zone.

    A first pass reads only actors and places of the rows; then just the partitions that hold such rows
    are rewritten (see ``sinks.zone``), each to as many files as it had at most. Rows without an actor
    stay. A null id in ``actors`` matches nothing. Another run with the same ids changes nothing.

    Returns one row per partition: (partition columns..., rows_before, rows_erased, rows_after).
    """
    zone.finish_rewrites(spark, raw_dir)
    raw = spark.read.option("mergeSchema", "true").parquet(raw_dir)
    ids = actors.select("actor_id").where("actor_id is not null").distinct()
    # counting per actor first keeps a busy account from filling one task of the join
    held = raw.groupBy(
        *partition_cols, zone.partition_folder().alias("folder"), F.col("_metadata.file_path").alias("file"), actor_of(raw).alias("actor_id")
    ).agg(F.count("*").alias("n")).join(ids.withColumn("listed", F.lit(True)), "actor_id", "left")
    before = held.groupBy(*partition_cols, "folder").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("listed"), F.col("n")).otherwise(0)).alias("n_dropped"),
        F.countDistinct("file").alias("n_files"),
    ).collect()
    doomed = ids.withColumnRenamed("actor_id", "_actor")
    zone.drop_rows(
        spark, raw_dir, before, lambda rows: rows.withColumn("_actor", actor_of(rows)).join(doomed, "_actor", "left_anti").drop("_actor"), partition_cols
    )
    after = {
        r.folder: r.n for r in spark.read.parquet(raw_dir).groupBy(zone.partition_folder().alias("folder")).agg(F.count("*").alias("n")).collect()
    }
    schema = ", ".join(f"{c} int" for c in partition_cols) + ", rows_before bigint, rows_erased bigint, rows_after bigint"
    return spark.createDataFrame(
        [(*[r[c] for c in partition_cols], r.n_rows, r.n_dropped, after.get(r.folder, 0)) for r in before], schema
    )
