"""Line sources: text files in batch and as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file, value)``: every line of the text files under ``path``."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("file"), "value"))


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they arrive in ``folder`` (parallel and
    replayable, unlike a socket)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(F.col("_metadata.file_path").alias("file"), "value")
