"""Where jobs write: below the cluster's shared checkpoint folder.

The folder comes from the session (``spark.checkpoint.dir`` or the
SparkContext's checkpoint directory).  Only a local session without one gets
a fresh temporary folder, since a machine-local folder is not visible to the
executors of a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; ``DataFrame.checkpoint`` writes there too."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="stockbook-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder for this library's output below the checkpoint root."""
    return "/".join([checkpoint_root(spark), "stockbook", *parts])


def fresh_workspace(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of a job."""
    return workspace(spark, purpose, uuid.uuid4().hex)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    What follows starts from these files, so a lost executor costs their
    readers nothing and no earlier step runs twice.  Unlike a checkpoint's,
    their size is known when a join is planned.
    """
    path = fresh_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
