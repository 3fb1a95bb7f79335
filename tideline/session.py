"""Session settings and the shared work folder.

Streaming checkpoints, sink folders and lineage cuts live under the folder
the cluster names in ``spark.checkpoint.dir``: a shared file system that
survives the loss of any executor. It is read from the session.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Where none is set, a session on one machine gets a new temporary folder;
    on a cluster that is an error.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="checkpoints-")
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a shared folder before running this job")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def session_value(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set ``key`` for the queries that start in here; streaming queries keep it."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are tuned for: UTC, adaptive execution, Arrow."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def get_session(app_name: str = "tideline", master: str | None = None, shuffle_partitions: int = 8) -> SparkSession:
    """A session with :func:`recommended_conf` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in recommended_conf(shuffle_partitions).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
