"""Session settings and shared storage locations.

Jobs never invent machine-local folders: lake tables and checkpoints live
under the folder named by ``spark.checkpoint.dir`` (shared storage on a
cluster).  Only when that setting is missing, as in a local test, is a fresh
scratch folder taken.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_KEY = "lakeshift.lake.root"


def local_session(app: str = "lakeshift", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with UTC time, AQE and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder.  Only a local session may leave it unset; it gets a fresh scratch one."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="lakeshift-ckpt-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def lake_root(spark: SparkSession) -> str:
    """Root folder of lake tables: ``lakeshift.lake.root`` or <checkpoint dir>/lake."""
    root = spark.conf.get(LAKE_ROOT_KEY, None)
    if not root:
        root = os.path.join(checkpoint_root(spark), "lake")
        spark.conf.set(LAKE_ROOT_KEY, root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the lake root for one run of a job; Spark makes the folder when it writes."""
    return f"{lake_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
