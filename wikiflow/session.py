"""Session construction and the durable scratch folder every job shares."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs rely on. AQE coalesces small shuffles and splits skewed
#: join partitions at run time; UTC keeps day arithmetic stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_spark(app_name: str = "wikiflow", master: str | None = None,
              conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or build one with :data:`DEFAULT_CONF`.

    On a cluster, ``spark-submit`` supplies the master and
    ``spark.checkpoint.dir``; locally ``master`` defaults to ``local[*]``.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master or "SPARK_HOME" not in os.environ:
        builder = builder.master(master or "local[*]")
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialized tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only
    a local-mode session may fall back to a fresh private folder; a cluster
    must name a shared folder, because executors on other hosts cannot see a
    machine-local path.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) "
                "before running wikiflow jobs on a cluster")
        path = tempfile.mkdtemp(prefix="wikiflow-checkpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint folder for ``name``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/wikiflow/{name}-{uuid.uuid4().hex[:12]}"
