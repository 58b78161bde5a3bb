"""Session helpers: the shared work folder for checkpoints and stored results.

Jobs that cut lineage or store results write under the cluster's shared
``spark.checkpoint.dir``.  The setting is read from the session; only a local
session without it (tests, a laptop) gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cabinlens") -> SparkSession:
    """A session tuned for this library: AQE on, UTC, no web UI."""
    return (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored results.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  A local session without one gets a fresh private folder; on a
    cluster the setting is required, because a machine-local folder is not
    visible to executors.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.sparkContext.getConf().get(_CONF_KEY, None)
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {_CONF_KEY} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="cabinlens-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder (created lazily by the writers)."""
    return os.path.join(checkpoint_dir(spark), "cabinlens", *parts)
