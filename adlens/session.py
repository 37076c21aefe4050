"""Spark session settings and the shared working folder.

Jobs run with adaptive query execution, so shuffle partition counts, skewed
joins and broadcast decisions are re-planned from runtime sizes. Lineage is
cut by writing to the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Adaptive execution sizes shuffle partitions from observed data: start from
# many partitions and merge them to about the advisory size, so the same job
# fits both a test folder and a cluster-sized input. Skewed join partitions
# (a dominant app, cell or placeholder identifier) are split at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lookup tables up to this size are sent to every task; larger ones are shuffled.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "adlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect.

    ``master`` is left to ``spark-submit`` unless given. Settings in ``conf``
    override the defaults. The starting shuffle partition count
    (``spark.sql.shuffle.partitions`` or
    ``spark.sql.adaptive.coalescePartitions.initialPartitionNum``) is left to
    the cluster: set it to a few times the executor cores of the cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It comes from ``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``. Only a local-mode session without one gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="adlens-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/adlens-{name}-{uuid.uuid4().hex}"


def table_path(base_dir: str, table: str) -> str:
    """Path of a table stored as ``<base_dir>/<table>.parquet``."""
    return os.path.join(base_dir, f"{table}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
