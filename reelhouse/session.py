"""Spark session settings the jobs rely on, and the shared checkpoint folder.

The jobs never depend on the session time zone: calendar days are computed from
epoch microseconds (see ``reelhouse.functions.dates``).  They do depend on ANSI
mode being on, so that a strict cast of malformed text fails the job instead of
silently producing nulls.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects; callers may add their own on top.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streams keep their state on disk, beyond the memory of the executors.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "reelhouse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reliable checkpoints and intermediate tables go there, so that lineage can be cut
    and a lost executor does not force a recomputation from the raw inputs.  On a cluster
    it must be set; a session in a single process gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured and re.match(r"local(\[|$)", sc.master):
        configured = tempfile.mkdtemp(prefix="reelhouse-")  # driver and executors are one process
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


#: Setting that names the folder where jobs keep their warehouse, landing zone and history between runs.
STATE_DIR = "spark.reelhouse.stateDir"


def state_path(spark: SparkSession, label: str) -> str:
    """The folder ``label`` of the state folder, the same in every run.

    Where ``spark.reelhouse.stateDir`` is unset, each call gets a fresh folder."""
    root = spark.conf.get(STATE_DIR, None)
    return f"{root.rstrip('/')}/{label}" if root else scratch_path(spark, label)
