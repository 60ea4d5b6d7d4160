"""Session settings the jobs rely on, and where they keep what they write.

All event times are UTC, so every job pins the session time zone to UTC: parsing a
time without a zone, taking a year or a calendar date all follow it.

Jobs write state tables, exports and streaming checkpoints under one shared folder:
the cluster's ``spark.checkpoint.dir``. Each run takes its own sub-folder, so runs
never overwrite each other and nothing has to be deleted. Only a local session
without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses the session's ``spark.checkpoint.dir``. A local session without it gets a
    new folder, which also becomes its checkpoint directory; a cluster session
    without it is an error, because a machine-local folder is not visible to executors.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder every executor can reach before running the jobs."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tidemark/{purpose}-{uuid.uuid4().hex[:12]}"
