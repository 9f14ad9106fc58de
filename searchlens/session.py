"""Session settings and the shared folders a job writes to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that keep the plans this library builds efficient at scale:
# adaptive execution re-plans joins and splits skewed partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "searchlens", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def target_root(spark: SparkSession) -> str:
    """Folder under which output tables are written: the session's warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none (as in local runs), a folder under the
    warehouse is used and registered with the context.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        configured = f"{target_root(spark).rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's state."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
