"""Spark session settings and the shared work folder.

The settings favour large inputs: adaptive execution re-plans joins and
coalesces partitions at run time, and skew-join splitting copes with a single
hot sensor holding a large share of all readings.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "gaugeline",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session for local runs and tests; on a cluster use the cluster's own session."""
    b = (SparkSession.builder.master(master).appName(app_name)
         .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**SCALE_SETTINGS, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables and streaming checkpoints of one run.

    It lives under the shared folder that the cluster names in
    ``spark.checkpoint.dir``.  Only a local session without that setting gets a
    folder of its own, and the setting is then filled in for later calls.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="gaugeline-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    path = os.path.join(base.removeprefix("file:"), f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in base:
        os.makedirs(path, exist_ok=True)
    return path


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in its own file system, be it local or shared."""
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a path; none if it does not exist."""
    fs, p = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller wrote earlier in the same run."""
    fs, p = _file_system(spark, path)
    fs.delete(p, True)
