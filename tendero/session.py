"""Spark session and shared storage for written tables.

Jobs that write (dimension snapshots, fact appends, quarantine, run log,
stream checkpoints) put their output under one shared folder. It is taken from
the session: ``tendero.storage.dir`` when set, else a ``tendero`` folder in the
cluster's ``spark.checkpoint.dir``. Only a local-mode session without either
setting gets a private temporary folder, so a cluster job never writes to a
machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STORAGE_CONF = "tendero.storage.dir"


def build_session(app_name: str = "tendero", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    Shuffle partitions are sized by bytes (about 128 MB each after adaptive
    coalescing) rather than by core count, so the same settings suit a laptop
    and a large cluster; skewed join partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only in local mode."""
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or tendero.storage.dir) to a shared folder")
    local = tempfile.mkdtemp(prefix="tendero-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def storage_dir(spark: SparkSession) -> str:
    """Shared folder that holds every table and checkpoint the jobs write."""
    explicit = spark.conf.get(STORAGE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark) + "/tendero"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder name no earlier run used, for one job's private warehouse."""
    return f"{storage_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
