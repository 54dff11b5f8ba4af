"""Where jobs keep the files they write: the session's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a
    local session without the setting gets a fresh folder of its own, which
    is then also made the session's checkpoint folder.
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    d = tempfile.mkdtemp(prefix="tradeloom-")
    sc.setCheckpointDir(d)
    return d


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, inside :func:`work_dir`."""
    return f"{work_dir(spark)}/tradeloom/{name}-{uuid.uuid4().hex}"


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later reads start from those files, so a lost executor costs no recomputation
    and the rows stay in the partitions they were written from.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()
