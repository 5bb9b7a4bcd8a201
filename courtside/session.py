"""Session settings and the shared output folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution, which coalesces small
# shuffle partitions, splits skewed join partitions and turns joins into
# broadcasts from measured sizes. Results never depend on the session time
# zone: calendar dates are taken in UTC explicitly.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs expect."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs write their outputs under it")
    return root.rstrip("/")


def output_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/courtside/{job}/{run or uuid.uuid4().hex}"
