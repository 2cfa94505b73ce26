"""Stored tables of which a stream writes one version per micro-batch, and their folders.

A micro-batch that runs again after a crash replaces its version.  Readers take
the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="
DONE = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever store holds it."""
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    fs, hpath = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller has made itself."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def versions(spark: SparkSession, table: str) -> list[int]:
    """Complete versions of ``table``, oldest first."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(VERSION_PREFIX) and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), DONE)):
            out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def version_path(table: str, version: int) -> str:
    return f"{table}/{VERSION_PREFIX}{version:020d}"


def read_latest(spark: SparkSession, table: str, schema: str,
                before: int | None = None) -> DataFrame:
    """The newest complete version (older than ``before`` when given)."""
    vs = [v for v in versions(spark, table) if before is None or v < before]
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table, vs[-1]))
