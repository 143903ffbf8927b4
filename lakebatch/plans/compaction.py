"""Compacting raw-zone partitions that hold many small files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebatch.sinks import zone
from lakebatch.sinks.files import PARTITION_COLUMNS

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def file_stats(spark: SparkSession, raw_dir: str, partition_cols: tuple[str, ...]) -> DataFrame:
    """Per partition: rows, data files holding rows, and their bytes (data columns are not read)."""
    raw = spark.read.option("mergeSchema", "true").parquet(raw_dir)
    per_file = raw.groupBy(*partition_cols, F.col("_metadata.file_path").alias("path"), zone.partition_folder().alias("folder")).agg(
        F.count("*").alias("rows"), F.first("_metadata.file_size").alias("bytes")
    )
    return per_file.groupBy(*partition_cols, "folder").agg(
        F.sum("rows").alias("n_rows"), F.count("*").alias("n_files"), F.sum("bytes").alias("n_bytes")
    )


def compact(spark: SparkSession, raw_dir: str, target_bytes: int = DEFAULT_TARGET_BYTES,
            partition_cols: tuple[str, ...] = PARTITION_COLUMNS) -> DataFrame:
    """Rewrite partitions holding more files than ``ceil(bytes / target_bytes)`` into that many.

    Only those partitions are read. Their rows are written and counted aside before readers of
    ``sinks.zone.read_zone`` are switched, so they see the old files or the new ones.
    Returns (partition columns..., n_rows, files_before, files_after), one row per partition.
    """
    zone.finish_rewrites(spark, raw_dir)
    before = file_stats(spark, raw_dir, partition_cols).collect()
    planned = [(*[r[c] for c in partition_cols], max(1, math.ceil(r.n_bytes / target_bytes)), r) for r in before]
    planned = [p for p in planned if p[-1].n_files > p[-2]]
    if planned:
        columns = ", ".join(f"{c} int" for c in partition_cols)
        plan = spark.createDataFrame([p[:-1] for p in planned], f"{columns}, files int")
        folders = [p[-1].folder for p in planned]
        rows = zone.spread_rows(zone.read_partitions(spark, raw_dir, folders), plan, partition_cols)
        zone.replace_partitions(spark, raw_dir, rows, folders, sum(p[-1].n_rows for p in planned), partition_cols)
    after = {r.folder: r for r in file_stats(spark, raw_dir, partition_cols).collect()}
    report = []
    for row in before:
        now = after.get(row.folder)
        if now is None or now.n_rows != row.n_rows:
            raise RuntimeError(f"partition {row.folder} changed from {row.n_rows} rows to {now and now.n_rows}")
        report.append((*[row[c] for c in partition_cols], row.n_rows, row.n_files, now.n_files))
    schema = ", ".join(f"{c} int" for c in partition_cols) + ", n_rows bigint, files_before bigint, files_after bigint"
    return spark.createDataFrame(report, schema)
