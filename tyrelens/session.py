"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "tyrelens", shuffle_partitions: int = 8) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster, pass the cluster's master and a shuffle partition count
    sized so that one partition fits comfortably in executor memory; AQE
    coalesces small partitions and splits skewed ones at run time.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their staging areas, snapshots and stream checkpoints under it,
    so that every executor sees them and a restarted job finds its progress.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's durable state under the checkpoint root."""
    return "/".join([checkpoint_root(spark), "tyrelens", *parts])


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the job folder, for one run's output."""
    return job_folder(spark, *parts, uuid.uuid4().hex)
