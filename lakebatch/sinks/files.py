"""Writing the raw zone (Parquet partitioned by calendar columns) and report folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

PARTITION_COLUMNS = ("year", "month", "dayofmonth")


def spread_by_partition(df: DataFrame, partition_cols: tuple[str, ...], files_per_partition: int) -> DataFrame:
    """Shuffle so each output partition is written by at most ``files_per_partition`` tasks.

    Rows of one output partition are spread over ``files_per_partition`` slots, so a large day
    is still written in parallel while every partition ends up with a bounded number of files.
    The slot comes from the row's position in its input split, which is stable when a task is
    retried.
    """
    slot = F.pmod(F.monotonically_increasing_id(), F.lit(files_per_partition))
    return df.repartition(*[F.col(c) for c in partition_cols], slot)


def write_layout(df: DataFrame, partition_cols: tuple[str, ...] = PARTITION_COLUMNS, max_files: int = 16,
                 spread: bool | None = False) -> DataFrame:
    """The rows as they will be handed to the writer: coalesced (no shuffle), spread by partition, or (None) as they are."""
    if spread is None:
        return df
    return spread_by_partition(df, partition_cols, max_files) if spread else df.coalesce(max_files)


def write_partitioned(df: DataFrame, target: str, file_format: str = "parquet", mode: str = "append",
                      partition_cols: tuple[str, ...] = PARTITION_COLUMNS, max_files: int = 16,
                      spread: bool | None = False, dynamic_overwrite: bool = False) -> int:
    """Write ``df`` under ``target/<col>=<value>/...`` and return the number of rows written.

    ``spread=False`` caps writer tasks at ``max_files`` without a shuffle (``coalesce``): right for
    one day of a few dozen input files. ``spread=True`` shuffles so each partition gets at most
    ``max_files`` files while all input files are parsed in parallel: right for backfills.
    ``spread=None`` writes a file per task and partition: for rows that are laid out already.
    ``dynamic_overwrite`` replaces only the partitions present in ``df``.
    The row count is observed during the write itself, not by a second pass.
    """
    missing = [c for c in partition_cols if c not in df.columns]
    if missing:
        raise ValueError(f"partition columns {missing} are not in the data")
    out = write_layout(df, partition_cols, max_files, spread)
    observation = Observation("rows_written")
    out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode(mode).partitionBy(*partition_cols).format(file_format)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(target)
    return int(observation.get.get("rows", 0))


def overwrite_directory(df: DataFrame, target: str, file_format: str = "json") -> None:
    """Replace ``target`` with the rows of ``df``; files already in it are removed."""
    df.write.mode("overwrite").format(file_format).save(target)
