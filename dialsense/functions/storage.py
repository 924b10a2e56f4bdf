"""Where jobs write intermediate and final tables.

Jobs that materialise stages write under the shared folder the cluster names
in `spark.checkpoint.dir`, read from the session. Only when that setting is
missing and Spark runs in local mode (one machine, as in tests) is a fresh
local folder taken and registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set for local sessions when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (e.g. on HDFS or object storage)")
    root = tempfile.mkdtemp(prefix="dialsense-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return work_dir(spark, f"{purpose}/{uuid.uuid4().hex}")


def work_dir(spark: SparkSession, name: str) -> str:
    """The folder of that name under the checkpoint root."""
    return _join(checkpoint_root(spark), f"dialsense/{name}")


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def _join(root: str, rel: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + rel
    return os.path.join(root, rel)
