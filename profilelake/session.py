"""Where jobs put the intermediate tables they write to cut lineage, and how they remove them."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Jobs that materialise intermediate results write under it, so that a lost executor never
    takes a result with it. It must be a folder every executor can reach; only a local master
    gets a fresh local folder when none is configured.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A local master runs every executor on this machine, so a local folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="profilelake-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint folder is set: configure spark.checkpoint.dir with a folder shared "
            "by all executors before running jobs that materialise intermediate tables"
        )
    return root.rstrip("/")


# The folders this process has handed out; nothing else is ever removed.
_handed_out: set[str] = set()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    _handed_out.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that nothing reads any more; `path` must be a folder that
    `fresh_path` gave out in this process."""
    if path not in _handed_out:
        raise ValueError(f"{path} was not made by this run")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _handed_out.remove(path)
