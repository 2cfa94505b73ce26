"""Starting streams over stored tables and running them to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewater.sources.tables import SCHEMAS, table_path

#: Input of one micro-batch at most, unless it is limited by files.
BATCH_BYTES = 64 << 30


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` read as a stream with its schema."""
    return stream_path(spark, table_path(data_dir, name) + "*", SCHEMAS[name],
                       max_files_per_trigger)


def stream_path(spark: SparkSession, path: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` (a folder or a glob) read as a stream.

    A backlog is taken in micro-batches of :data:`BATCH_BYTES`, or of
    ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(path)
    return reader.option("maxBytesPerTrigger", str(BATCH_BYTES)).parquet(path)


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, however long it takes, then stop."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
