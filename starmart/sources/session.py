"""Session-level locations the warehouse needs: the checkpoint folder and the
warehouse root for written tables. Both come from the session's settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It is fixed when the session starts. On a cluster all executors must reach
    it, since a machine-local folder does not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("start the session with spark.checkpoint.dir set to a folder that all executors share")
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``DataFrame.checkpoint`` usable, pointing it at :func:`shared_dir`."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def warehouse_dir(spark: SparkSession, source: str) -> str:
    """Root of the tables written for one source folder.

    A folder named after the source, under ``starmart.warehouse.dir`` if set,
    else under the shared checkpoint folder, so that runs over different
    sources never share snapshots, merged tables or stream checkpoints.
    """
    configured = spark.conf.get("starmart.warehouse.dir", None)
    root = configured.rstrip("/") if configured else f"{shared_dir(spark)}/starmart"
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{root}/{digest}"
