"""The scheduled load: whatever has landed completely and is not loaded yet goes into the raw zone.

A log table makes each day load exactly once. A run first notes the days it starts, then writes, then
notes them as loaded. Days that were started but not finished lost their run in between: whatever it
wrote of them is removed before they are loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakebatch.plans.ingest import IngestConfig, split_lines
from lakebatch.sinks import zone
from lakebatch.sinks.files import write_partitioned
from lakebatch.sources.landing import file_listing, line_counts, name_day, paths_for
from lakebatch.tables import existing_table

LOG_COLUMNS = "day date, status string, n_objects bigint, rows_loaded bigint, rows_quarantined bigint, logged_at timestamp"


class DaysNotReady(RuntimeError):
    """Raised after a scheduled load that had to leave days out; ``days`` lists them."""

    def __init__(self, days: list):
        super().__init__(f"not ready: {', '.join(map(str, days))}")
        self.days = days


def _write_log(spark: SparkSession, log_dir: str, rows: list[tuple]) -> None:
    """Add rows to the log in one file, so that all or none appear."""
    entries = spark.createDataFrame(rows, LOG_COLUMNS.rsplit(",", 1)[0]).withColumn("logged_at", F.current_timestamp())
    entries.coalesce(1).write.mode("append").parquet(log_dir)


def _logged(spark: SparkSession, log_dir: str, status: str) -> set:
    log = existing_table(spark, log_dir)
    return set() if log is None else {r.day for r in log.where(F.col("status") == status).select("day").distinct().collect()}


def _remove_unfinished(spark: SparkSession, cfg: IngestConfig, days: list) -> None:
    """Remove what a lost run wrote of ``days`` to the raw zone."""
    if existing_table(spark, cfg.tgt_dir) is None:
        return
    raw = spark.read.option("mergeSchema", "true").parquet(cfg.tgt_dir)
    of_days = F.coalesce(name_day("landed_file").isin(days), F.lit(False))
    held = raw.groupBy(*cfg.partition_cols, zone.partition_folder().alias("folder")).agg(
        F.count("*").alias("n_rows"), F.count_if(of_days).alias("n_dropped"), F.countDistinct("_metadata.file_path").alias("n_files")
    ).collect()
    zone.drop_rows(spark, cfg.tgt_dir, held, lambda rows: rows.where(~of_days), cfg.partition_cols)


def days_to_load(spark: SparkSession, cfg: IngestConfig, listing: DataFrame) -> DataFrame:
    """Each day that is listed or has files: ``n_objects`` listed, and whether it ``has_files``."""
    listed = listing.groupBy(name_day("object_key").alias("day")).agg(F.count("*").alias("n_objects"))
    landed = file_listing(spark, cfg.src_dir).select(name_day("file_name").alias("day")).distinct().withColumn("has_files", F.lit(True))
    return listed.join(landed, "day", "full_outer").where("day is not null").select(
        "day", F.coalesce("n_objects", F.lit(0)).cast("bigint").alias("n_objects"), F.coalesce("has_files", F.lit(False)).alias("has_files")
    )


def scheduled_load(spark: SparkSession, cfg: IngestConfig, quarantine_dir: str, log_dir: str, listing: DataFrame | None = None,
                   expected: int = 24) -> list:
    """Load every complete day that the log does not have as loaded; return the days loaded.

    A day is complete when ``listing`` (``object_key`` per landed object; by default the landing folder
    itself) has exactly ``expected`` objects for it. Lines that are not one whole JSON object go to
    ``quarantine_dir``, partitioned by landing day; all others go to the raw zone with every field and
    ``landed_file``. If days are not complete, DaysNotReady is raised after the others are loaded.
    """
    if listing is None:
        listing = file_listing(spark, cfg.src_dir).select(F.col("file_name").alias("object_key"))
    known = days_to_load(spark, cfg, listing).orderBy("day").collect()
    loaded = _logged(spark, log_dir, "loaded")
    due = [r for r in known if r.n_objects == expected and r.day not in loaded]
    lost = sorted(_logged(spark, log_dir, "started") & {r.day for r in due})
    if lost:
        _remove_unfinished(spark, cfg, lost)
    if due:
        _write_log(spark, log_dir, [(r.day, "started", r.n_objects, None, None) for r in due])
        counts = _load(spark, cfg, quarantine_dir, [r.day for r in due if r.has_files])
        _write_log(spark, log_dir, [(r.day, "loaded", r.n_objects, *counts.get(r.day, (0, 0))) for r in due])
    missing = [r.day for r in known if r.n_objects != expected and r.day not in loaded]
    if missing:
        raise DaysNotReady(missing)
    return [r.day for r in due]


def _load(spark: SparkSession, cfg: IngestConfig, quarantine_dir: str, days: list) -> dict:
    """Write the lines of ``days``; return (rows loaded, rows quarantined) for each."""
    if not days:
        return {}
    good, bad = split_lines(spark, cfg, paths_for(cfg.src_dir, [d.isoformat() for d in days]))
    observed = []
    for part in ("good", "bad"):
        counts = [F.count_if(name_day("landed_file") == F.lit(d)).alias(d.isoformat()) for d in days]
        observed.append((Observation(part), counts))
    # a day's quarantine is replaced as a whole, so a second attempt leaves no line twice
    bad.observe(*[observed[1][0], *observed[1][1]]).select(
        F.col("landed_file").alias("file_name"), "bad_line", name_day("landed_file").alias("landing_day")
    ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("landing_day").json(quarantine_dir)
    write_partitioned(good.observe(*[observed[0][0], *observed[0][1]]), cfg.tgt_dir, cfg.tgt_format, "append", cfg.partition_cols,
                      cfg.max_files, spread=True)
    n_good, n_bad = (o.get for o, _ in observed)
    return {d: (int(n_good.get(d.isoformat(), 0)), int(n_bad.get(d.isoformat(), 0))) for d in days}


def load_report(spark: SparkSession, cfg: IngestConfig, quarantine_dir: str, log_dir: str, listing: DataFrame) -> DataFrame:
    """Per day, from what is stored: objects listed, status, lines landed, rows loaded and quarantined."""
    def per_day(rows: DataFrame | None, name: str, value: str, amount=F.count("*")) -> DataFrame:
        if rows is None:
            return spark.createDataFrame([], f"day date, {value} bigint")
        return rows.groupBy(name_day(name).alias("day")).agg(amount.alias(value))

    done = spark.createDataFrame([(d,) for d in _logged(spark, log_dir, "loaded")], "day date").withColumn("status", F.lit("loaded"))
    quarantined = None if not done.count() else spark.read.schema("file_name string, bad_line string, landing_day date").json(quarantine_dir)
    report = days_to_load(spark, cfg, listing).drop("has_files").join(done, "day", "left")
    for part in (
        per_day(line_counts(spark, cfg.src_dir), "file_name", "lines_landed", F.sum("n_lines")),
        per_day(existing_table(spark, cfg.tgt_dir), "landed_file", "rows_loaded"),
        per_day(quarantined, "file_name", "rows_quarantined"),
    ):
        report = report.join(part, "day", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines_landed", "rows_loaded", "rows_quarantined")]
    return report.select("day", "n_objects", F.coalesce("status", F.lit("not_ready")).alias("status"), *counts)
