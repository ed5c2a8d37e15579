"""Session construction and the shared working folder.

Jobs that write tables (snapshots, fragments, quarantines, stream state)
put them under the cluster's shared checkpoint folder, read from the
session, so that every executor sees them and a lost executor does not lose
them. A machine-local folder is never chosen here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings suited to a large cluster; callers override per deployment.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def fleet_session(app_name: str = "convoy", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session was configured with."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir on the session")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return "/".join([checkpoint_root(spark), "convoy", *parts, uuid.uuid4().hex])
