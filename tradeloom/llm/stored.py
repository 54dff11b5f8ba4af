"""Results between the steps of an operator, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeloom.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read from there.

    Later steps start from those files, so lost executors cost no earlier step.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
