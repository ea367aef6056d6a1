"""Where jobs keep checkpoints, stream progress and intermediate tables.

Every job writes below the folder named by ``spark.checkpoint.dir``.  On a
cluster that must be a shared file system (HDFS, S3, ABFS ...), so that a
lost executor or a restarted driver finds the same files again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # no SparkContext on the client (Spark Connect)
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; logsieve keeps checkpoints and "
            "tables there, so point it at a shared folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` (never reused)."""
    return f"{work_root(spark)}/logsieve/{name}-{uuid.uuid4().hex[:12]}"
