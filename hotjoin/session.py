"""Session-level helpers: shared work folders and the settings jobs rely on."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach (HDFS, S3,
    a shared mount). When it is unset and Spark runs in local mode, a fresh
    folder is made under the system temporary directory and registered, so
    tests and single-machine runs work out of the box. On a cluster an unset
    value is an error rather than a silent machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="hotjoin-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """Return a new, unused folder path under the checkpoint root.

    Each call gets its own path, so concurrent or repeated runs never share
    or clean up each other's output. The folder itself is created by the
    first write into it.
    """
    root = checkpoint_root(spark)
    return f"{root}/hotjoin/{name}-{uuid.uuid4().hex[:12]}"


def work_table(spark: SparkSession, name: str) -> str:
    """Return a new, unused name for a stored table whose files lie under the checkpoint root."""
    root = checkpoint_root(spark)
    place = f"{root}/hotjoin/tables".replace("'", "\\'")
    database = "hotjoin_" + hashlib.sha256(place.encode()).hexdigest()[:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{place}'")
    return f"{database}.{name}_{uuid.uuid4().hex[:12]}"
