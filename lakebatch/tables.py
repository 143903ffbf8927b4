"""Reading the Parquet tables that jobs start from or keep."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def existing_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The Parquet table at ``table_dir``, or none when that folder does not exist yet."""
    try:
        return spark.read.parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
