"""Looking at folders and marking work as done, on any file system that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    files, where = _located(spark, path)
    return files.exists(where)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names directly in a folder, none where there is no such folder."""
    files, where = _located(spark, folder)
    return [f.getPath().getName() for f in files.listStatus(where)] if files.exists(where) else []


def mark(spark: SparkSession, path: str) -> None:
    """An empty file that says by being there that something is done."""
    files, where = _located(spark, path)
    files.create(where, True).close()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a working copy, to be called only by the run that wrote it."""
    files, where = _located(spark, path)
    files.delete(where, True)
