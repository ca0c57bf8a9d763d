"""Session settings and the shared work folder.

Jobs never create their own session on a cluster; they take the caller's
``SparkSession``.  :func:`build_session` exists for local runs and tests.

Jobs that write tables, models or streaming state put them under the
shared folder named by the cluster's ``spark.checkpoint.dir`` setting, the
same folder ``DataFrame.checkpoint()`` uses to cut lineage.  Only a local
session without that setting gets a fresh temporary folder instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings the jobs rely on.  The time zone pins every conversion
# between wall-clock and zoned timestamps; adaptive execution re-plans
# joins from runtime sizes (a runtime size check before any broadcast) and
# splits skewed shuffle partitions.
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SQL_SETTINGS` to an existing session."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "bazaar") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SQL_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    When neither is set and the session is local, a new temporary folder is
    made for the session's checkpoints; on a cluster a missing setting is an error, since
    a machine-local folder is not visible to the executors.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="bazaar-checkpoints-"))
    return configured or context.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_dir(spark)
    return join_path(root, "bazaar-runs", f"{job}-{uuid.uuid4().hex[:12]}")


def join_path(root: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    if "://" in root or root.startswith("file:"):
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)
