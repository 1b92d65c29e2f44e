"""Session settings and the shared work folder.

Jobs that persist tables or cut lineage write under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the pipeline relies on: adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # partitioned writes with few partition values (validity, month) keep one
    # open file per value instead of sorting every task's rows by the value
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    A folder set with ``SparkContext.setCheckpointDir`` is used when the
    setting is absent. Raises if neither exists: a job must not fall back to a
    folder that only one machine can see.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/strongroom/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


def has_shared_dir(spark: SparkSession) -> bool:
    try:
        shared_dir(spark)
        return True
    except RuntimeError:
        return False
