"""Where intermediate tables live: the shared folder the cluster names for checkpoints.

Stored intermediates (the curated lake written once per session, warehouse
tables, stream checkpoints) go under ``spark.checkpoint.dir``, which on a
cluster is a shared, durable location, so that a lost executor never loses
them and lineage stays short.  When a local session has no such folder (as in
tests), a fresh one is created and set on the session; a cluster session
without one is an error rather than a silent fallback to a machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating one only for local sessions."""
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder before running on a cluster"
        )
    base = tempfile.mkdtemp(prefix="tarmac-checkpoints-")
    spark.conf.set(CHECKPOINT_CONF, base)
    sc.setCheckpointDir(base)
    return base


def new_location(spark: SparkSession, kind: str) -> str:
    """A fresh, never-used folder under the shared folder for one run's output."""
    app = spark.sparkContext.applicationId
    return f"{shared_dir(spark)}/tarmac/{app}/{kind}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Plan and run the actions inside with a session setting, which is restored on leaving."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def compiled_methods(spark: SparkSession) -> AbstractContextManager[None]:
    """Run the actions inside with generated methods no longer than the JVM compiles.

    The steps of the curation are so wide that Spark would put them into one method of more than 8000
    bytes, which the JVM only interprets.
    """
    return session_setting(spark, "spark.sql.codegen.hugeMethodLimit", "8000")


def small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Run the actions inside with shuffled partitions merged only up to what a task sorts in memory.

    Shuffled flights are compressed; in memory they take over ten times the space.
    """
    return session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
