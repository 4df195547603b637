"""Spark session settings and the shared work folder.

Jobs that write intermediate tables, sinks or streaming checkpoints put them
under the cluster's checkpoint folder (``spark.checkpoint.dir``), which must
be on storage every executor and the driver can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tickflow", conf: dict | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and dynamic partition overwrite."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``) to shared storage.
    A local-mode session without one gets a fresh folder of its own under the
    machine's temporary folder, since there all tasks share that machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder on shared storage for work tables and checkpoints"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickflow-"))
        root = sc.getCheckpointDir()
    return str(root).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/tickflow/{name}-{uuid.uuid4().hex[:12]}"


def stream_id(spark: SparkSession) -> str:
    """Inside a micro-batch function, the id of its stream, which its checkpoint keeps over restarts."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def start_stream(writer, spark: SparkSession, state_partitions: int | None = None, path: str | None = None):
    """Start a streaming ``writer``; with ``state_partitions``, its stateful
    operators get that many partitions.

    A stream copies the session's settings when it starts and keeps its
    state partition count for the life of its checkpoint, so the setting is
    applied only around the start and the session is left as it was.
    """
    if state_partitions is None:
        return writer.start(path) if path else writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start(path) if path else writer.start()
    finally:
        spark.conf.set(key, before)
