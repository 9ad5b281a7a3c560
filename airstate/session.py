"""Session settings the pipeline relies on, and where jobs keep their tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Evaluate timestamps in UTC: snapshot stamps and day boundaries are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it, so they
    survive the loss of an executor.  The setting is read from the session
    and never invented here.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a named job."""
    return f"{checkpoint_root(spark)}/airstate/{name}-{uuid.uuid4().hex[:12]}"
