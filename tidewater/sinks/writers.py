"""User sinks with one connection per task.

A *row writer* has ``open(partition_id, epoch_id) -> bool``, ``process(row)``
and ``close(error)``, the contract of Structured Streaming's ``foreach``.  The
same object drives batch writes through ``foreachPartition``: it is opened once
per task, fed that task's rows, and closed (with the error, if any) at the end.
"""

from __future__ import annotations

import json
import uuid

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession


class JsonLinesWriter:
    """Writes each row as one JSON line to a file of its own per task and
    epoch under ``folder`` (any URI Arrow's file systems open: local, HDFS,
    object stores).  A file gets its final name only once the task has closed
    it without error, so readers never see a partial file, and the final name
    depends only on epoch and partition, so a retried task replaces the file
    of an earlier attempt instead of adding a second copy."""

    def __init__(self, folder: str):
        self.folder = folder
        self._fs = None
        self._out = None
        self._tmp = None
        self._final = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        from pyarrow import fs as pafs
        self._fs, root = pafs.FileSystem.from_uri(self.folder)
        self._fs.create_dir(root, recursive=True)
        name = f"part-{epoch_id:06d}-{partition_id:06d}.json"
        self._final = f"{root}/{name}"
        self._tmp = f"{root}/.{name}.{uuid.uuid4().hex[:8]}.inprogress"
        self._out = self._fs.open_output_stream(self._tmp)
        return True

    def process(self, row) -> None:
        self._out.write((json.dumps(row.asDict(), default=str) + "\n").encode("utf-8"))

    def close(self, error) -> None:
        if self._out is not None:
            self._out.close()
            if error is None:
                self._fs.move(self._tmp, self._final)
            else:
                self._fs.delete_file(self._tmp)


def store_uri(spark: SparkSession, path: str) -> str:
    """``path`` as a URI that Arrow's file systems open.

    A path without a scheme is on the cluster's default store, as it is for
    Spark; S3 is named ``s3`` here whatever Hadoop calls its connector.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    scheme, _, rest = store.makeQualified(hadoop_path).toString().partition(":")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return f"{scheme}://{rest}" if not rest.startswith("//") else f"{scheme}:{rest}"


def write_partitions(df: DataFrame, writer_factory, epoch_id: int = 0) -> None:
    """Batch write: one writer per task, opened before its rows, closed after."""

    def run(rows):
        ctx = TaskContext.get()
        writer = writer_factory()
        writer.open(ctx.partitionId() if ctx else 0, epoch_id)
        error = None
        try:
            for row in rows:
                writer.process(row)
        except Exception as exc:
            error = exc
            raise
        finally:
            writer.close(error)

    df.foreachPartition(run)
