"""Repairing a raw zone that days were loaded into too often or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebatch.plans.ingest import IngestConfig, read_days
from lakebatch.sinks import zone

# The folder name of a partition whose value is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _line_counts(rows: DataFrame, fields: list[str], partition_cols: tuple[str, ...], name: str) -> DataFrame:
    """How often each line occurs in each partition; lines with equal fields have the same digest."""
    missing = {c: F.lit(None) for c in fields if c not in rows.columns}
    digest = F.sha2(F.to_json(F.struct(*fields)), 256).alias("line")
    return rows.withColumns(missing).groupBy(*partition_cols, digest).agg(F.count("*").alias(name))


def repair_raw_zone(spark: SparkSession, cfg: IngestConfig, days: list[str]) -> DataFrame:
    """Make the raw zone hold every line of the landed ``days`` exactly as often as it landed.

    ``days`` must be all days that the zone is meant to hold. Differences are found by comparing lines, so no
    record of past loads is needed; lines are the same when all their fields are. Only partitions that differ
    are written again, from the landed files (see ``sinks.zone``).

    Returns one row per partition: (partition columns..., rows_before, rows_removed, rows_added, rows_after).
    """
    zone.finish_rewrites(spark, cfg.tgt_dir)
    cols = cfg.partition_cols
    landed, held = read_days(spark, cfg, days), spark.read.option("mergeSchema", "true").parquet(cfg.tgt_dir)
    fields = sorted((set(landed.columns) | set(held.columns)) - set(cols))
    counted = _line_counts(held, fields, cols, "held").join(
        _line_counts(landed, fields, cols, "landed").withColumnsRenamed({c: f"landed_{c}" for c in (*cols, "line")}),
        [F.col(c).eqNullSafe(F.col(f"landed_{c}")) for c in (*cols, "line")], "full_outer",
    ).select(
        # the digest is never null, so a missing one tells the side that lacks the line
        *[F.when(F.col("line").isNotNull(), F.col(c)).otherwise(F.col(f"landed_{c}")).cast("int").alias(c) for c in cols],
        F.coalesce("held", F.lit(0)).alias("held"), F.coalesce("landed", F.lit(0)).alias("landed"),
    )
    parts = counted.groupBy(*cols).agg(
        F.sum("held").alias("rows_before"), F.sum(F.greatest(F.col("held") - F.col("landed"), F.lit(0))).alias("rows_removed"),
        F.sum(F.greatest(F.col("landed") - F.col("held"), F.lit(0))).alias("rows_added"), F.sum("landed").alias("landed"),
    ).collect()
    wrong = [p for p in parts if p.rows_removed or p.rows_added]
    if wrong:
        plan = spark.createDataFrame([(*[p[c] for c in cols], cfg.max_files) for p in wrong], ", ".join(f"{c} int" for c in cols) + ", files int")
        folders = ["".join(f"/{c}={NULL_PARTITION if p[c] is None else p[c]}" for c in cols) for p in wrong]
        # the join with the plan keeps only rows of the partitions to repair
        zone.replace_partitions(spark, cfg.tgt_dir, zone.spread_rows(landed, plan, cols), folders, sum(p.landed for p in wrong), cols)
    after = {tuple(r[:-1]): r[-1] for r in spark.read.parquet(cfg.tgt_dir).groupBy(*cols).agg(F.count("*")).collect()}
    schema = ", ".join(f"{c} int" for c in cols) + ", rows_before bigint, rows_removed bigint, rows_added bigint, rows_after bigint"
    return spark.createDataFrame(
        [(*p[:len(cols)], p.rows_before, p.rows_removed, p.rows_added, after.get(tuple(p[:len(cols)]), 0)) for p in parts], schema
    )
