"""Session helpers: where jobs keep durable intermediate and result tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints and result tables below it, so it must be visible to
    every executor (HDFS, S3, a shared mount).  A local-mode session without the
    setting gets a fresh temporary folder; a cluster session without it fails.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="tessera-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/tessera/{label}/{uuid.uuid4().hex}"
