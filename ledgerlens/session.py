"""Session settings and the shared folder where jobs write their tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs on any cluster size: adaptive execution
# coalesces small shuffles, splits skewed join partitions and turns joins with
# a small measured side into broadcast joins at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(
    cores: int = 8, shuffle_partitions: int | None = None, app: str = "ledgerlens", memory: str = "8g"
) -> SparkSession:
    """A local session for development and tests (``memory`` is the heap of
    the single JVM, which in local mode runs every task)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app).config("spark.driver.memory", memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, with its scheme.

    Uses the cluster's ``spark.checkpoint.dir`` (a folder every executor can
    reach); when the session names none, the SQL warehouse folder.  A warehouse
    on the local disk only serves a local session: on a cluster every executor
    would write to a disk of its own.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if not context.master.split("[")[0] == "local" and (root.startswith("file:") or "://" not in root):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused output folder for one run of ``job``."""
    return os.path.join(output_root(spark), "ledgerlens", job, uuid.uuid4().hex)
