"""Scratch and output folders for jobs that write (sinks, streams, checkpoints).

Folders are created under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the SparkContext checkpoint folder), so every
executor can read them and they survive the loss of any one machine.
Each job run takes a fresh sub-folder. Only a job that works in many steps
removes folders, and only those it made itself.
Only a local-mode session with no such setting gets a new temporary
folder of its own, since there the one machine is the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, also made the SparkContext's checkpoint folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dronewatch-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


#: Folder paths given out by this process.
_given: set[str] = set()


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path for one run of one job (created by the writer)."""
    path = f"{shared_root(spark)}/dronewatch/{label}/{uuid.uuid4().hex}"
    _given.add(path)
    return path


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that `new_run_folder` gave to this process, once no later step reads it."""
    if path not in _given:
        raise ValueError(f"{path} is not a folder that this run made")
    _given.remove(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def make_folder(spark: SparkSession, path: str) -> None:
    """Make an empty folder, so that a stream can wait there for its first file; one that exists is left as it is."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
