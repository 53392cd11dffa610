"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_MADE: set[str] = set()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shoplens") -> SparkSession:
    """Session with the settings the jobs assume: UTC, AQE on, no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  Only a local session without one gets
    a fresh local folder; on a cluster, executors would not see it.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    if not path:
        path = tempfile.mkdtemp(prefix="shoplens-")
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    path = f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
    _MADE.add(path)
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the file system that the path names."""
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path)


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``run_dir`` made in this session."""
    if path in _MADE:
        files, hadoop_path = _file_system(spark, path)
        files.delete(hadoop_path, True)
        _MADE.remove(path)
