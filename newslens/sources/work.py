"""Shared working folders for intermediate tables.

Jobs that cut lineage or keep state write under the folder the cluster names
in ``spark.checkpoint.dir`` (a shared file system on a cluster). Only when the
session has none, as in local tests, is a fresh local folder created;
on a cluster that is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set a fresh local one if unset."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        conf = tempfile.mkdtemp(prefix="newslens-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder, cutting lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
