"""Replacing partitions of a Parquet zone while others read it.

Files of a plain Parquet folder cannot be exchanged in one step. A rewrite therefore goes through the
shared checkpoint folder:

1. The new rows are written there and counted. Until then nothing in the zone has changed.
2. One line in the zone's log ``_rewrites`` switches readers: from now on ``read_zone`` takes the
   partitions from the copy.
3. The copy is written over the old partitions, and a second line in the log switches readers back.

``read_zone`` so sees the old rows or the new ones, never a part. A rewrite that was cut off after the
switch is finished by the next one. One job at a time may write to a zone.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakebatch.session import checkpoint_dir
from lakebatch.sinks.files import PARTITION_COLUMNS

LOG_FOLDER = "_rewrites"
_LOG_SCHEMA = "id string, state string, copy string, folders array<string>, columns array<string>, schema string"


def partition_folder() -> Column:
    """The folder of a row's partition below the zone, such as ``/year=2024/month=2/dayofmonth=28``."""
    return F.regexp_extract(F.col("_metadata.file_path"), r"((?:/[^/=]+=[^/]+)+)/[^/]+$", 1)


def _log(spark: SparkSession, zone: str) -> list:
    """Log lines of rewrites that readers have to know: each switched one, and how many are finished."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).json(f"{zone}/{LOG_FOLDER}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    finished = log.where("state = 'finished'").select("id")
    return log.join(finished, "id", "left_anti").orderBy("id").collect() + finished.agg(F.count("*").alias("finished")).collect()


def _write_log(spark: SparkSession, zone: str, row: tuple) -> None:
    spark.createDataFrame([row], _LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{zone}/{LOG_FOLDER}")


def _copied(spark: SparkSession, entry) -> DataFrame:
    return spark.read.schema(StructType.fromJson(json.loads(entry.schema))).parquet(entry.copy)


def read_zone(spark: SparkSession, zone: str, **options: str) -> DataFrame:
    """All rows of a partitioned Parquet zone with the fields of all its files, whole during a rewrite."""
    while True:
        log = _log(spark, zone)
        rows = spark.read.options(**{"mergeSchema": "true", **options}).parquet(zone)
        for entry in log[:-1]:
            rows = rows.where(~partition_folder().isin(entry.folders)).unionByName(_copied(spark, entry), allowMissingColumns=True)
        # a switch while the files were listed means listing them again
        if _log(spark, zone) == log:
            return rows


def read_partitions(spark: SparkSession, zone: str, folders: list[str]) -> DataFrame:
    """The rows of some partitions only; no other file is opened."""
    return spark.read.option("mergeSchema", "true").option("basePath", zone).parquet(*[zone.rstrip("/") + f for f in folders])


def spread_rows(rows: DataFrame, plan: DataFrame, partition_cols: tuple[str, ...]) -> DataFrame:
    """Shuffle so that each partition is written to the number of ``files`` that ``plan`` has for it."""
    same = [F.col(f"rows.{c}").eqNullSafe(F.col(f"plan.{c}")) for c in partition_cols]
    # the plan has one row per partition
    planned = rows.alias("rows").join(F.broadcast(plan.alias("plan")), same).select("rows.*", F.col("plan.files").alias("_files"))
    slot = F.pmod(F.monotonically_increasing_id(), F.col("_files"))
    return planned.repartition(*[F.col(c) for c in partition_cols], slot).drop("_files")


def _install(spark: SparkSession, zone: str, entry) -> None:
    """Write a rewrite's copy over the partitions it replaces.

    The copy has the wanted files already, and a task reads whole row groups, so a file of one row group
    becomes one file again without a shuffle.
    """
    copied = _copied(spark, entry)
    copied.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*entry.columns).parquet(zone)
    left = {r[0] for r in copied.select(partition_folder()).distinct().collect()}
    for folder in set(entry.folders) - left:
        copied.drop(*entry.columns).limit(0).write.mode("overwrite").parquet(zone.rstrip("/") + folder)
    _write_log(spark, zone, (entry.id, "finished", None, None, None, None))


def finish_rewrites(spark: SparkSession, zone: str) -> None:
    """Finish rewrites that were cut off after their switch."""
    for entry in _log(spark, zone)[:-1]:
        _install(spark, zone, entry)


def replace_partitions(spark: SparkSession, zone: str, rows: DataFrame, folders: list[str], n_rows: int,
                       partition_cols: tuple[str, ...] = PARTITION_COLUMNS) -> None:
    """Replace all rows of the partitions in ``folders`` by ``rows``, which must be ``n_rows`` many.

    ``rows`` may be read from the same partitions. With another number of rows nothing is changed and a
    RuntimeError is raised. A partition without new rows keeps its folder and has no row left.
    """
    copy = f"{checkpoint_dir(spark)}/rewrite-{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_cols).parquet(copy)
    written = spark.read.schema(rows.schema).parquet(copy).count()
    if written != n_rows:
        raise RuntimeError(f"expected {n_rows} rows in the rewritten partitions, found {written}; {zone} is unchanged")
    _write_log(spark, zone, (uuid.uuid4().hex, "switched", copy, folders, list(partition_cols), rows.schema.json()))
    finish_rewrites(spark, zone)


def drop_rows(spark: SparkSession, zone: str, held: list, keep: Callable[[DataFrame], DataFrame],
              partition_cols: tuple[str, ...] = PARTITION_COLUMNS) -> None:
    """Rewrite the partitions that hold rows to drop, each to as many files as it had at most.

    ``held`` has a row per partition: its columns, ``folder``, ``n_rows``, ``n_dropped`` and ``n_files``.
    ``keep`` returns the rows to keep, which must be as many as these numbers say.
    """
    touched = [row for row in held if row.n_dropped]
    if touched:
        columns = ", ".join(f"{c} int" for c in partition_cols)
        plan = spark.createDataFrame([(*[r[c] for c in partition_cols], r.n_files) for r in touched], f"{columns}, files int")
        folders = [row.folder for row in touched]
        rows = spread_rows(keep(read_partitions(spark, zone, folders)), plan, partition_cols)
        replace_partitions(spark, zone, rows, folders, sum(r.n_rows - r.n_dropped for r in touched), partition_cols)
