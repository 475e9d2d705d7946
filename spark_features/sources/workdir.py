"""Shared working folders for job output, checkpoints and stream state.

Every executor must see these folders, so they live under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting falls back to a fresh folder on this machine, and registers it as the
checkpoint folder so later calls agree.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolderError(RuntimeError):
    """A cluster session has no shared checkpoint folder configured."""


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise NoSharedFolderError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spark-features-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the shared root."""
    return posixpath.join(shared_root(spark), "spark-features", f"{label}-{uuid.uuid4().hex}")


def kept(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back.

    Later steps then start from files that every executor can read: the rows stay the same however often they are
    read, and a lost executor costs one task's work instead of everything before it. The files stay until the
    shared folder is cleared.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
