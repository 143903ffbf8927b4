"""Spark session and checkpoint-directory helpers."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job in this library expects: UTC session time, adaptive execution
# (runtime partition coalescing and skew-join splitting), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

# Added for cluster runs over very large inputs. Shuffles start wide and adaptive execution
# merges small partitions at run time, so the same job fits a 1 GB day and a 100 TB backfill;
# partitions several times the median size (a hot repository, a bot account) are split.
# Parquet reads use 256 MB splits. Gzipped landing files are never split, whatever the setting.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
}

# Deployment environments accepted by get_spark_session and the master each one uses.
# PROD leaves the master to spark-submit (YARN, Kubernetes, ...).
ENVIRONMENTS = {"DEV": "local[*]", "PROD": None}


def get_spark_session(env: str, app_name: str, conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session for ``env`` ("DEV" runs locally, "PROD" uses the submitted master).

    An unknown environment is an error rather than a missing session.
    """
    if env not in ENVIRONMENTS:
        raise ValueError(f"unknown environment {env!r}; expected one of {sorted(ENVIRONMENTS)}")
    builder = SparkSession.builder.appName(app_name)
    master = ENVIRONMENTS[env]
    if master is not None:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **(CLUSTER_CONF if master is None else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, made active for the session.

    Jobs cut their lineage with ``DataFrame.checkpoint()``, which writes there. On a cluster the
    folder must be on storage every executor can reach, so a missing setting is an error. A
    session that runs in one process (``local`` masters) gets a temporary folder instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set; it must name storage that all executors share")
        configured = tempfile.mkdtemp(prefix="lakebatch-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()
