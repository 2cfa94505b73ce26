"""Topic readers.

A topic is read either from Kafka (when the connector is on the classpath) or
from a stored *topic log*: a folder of Parquet files in record layout
``offset, partition, key, value, ingest_time``.  Both give the same columns,
so the jobs downstream do not care which one feeds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.prefix import fold_last, running
from tidewater.sources.tables import FEED_SCHEMA


def kafka_options(servers: str, topic: str, *, starting: str = "earliest",
                  committed_only: bool = False, group: str | None = None) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting, "failOnDataLoss": "true"}
    if committed_only:
        opts["kafka.isolation.level"] = "read_committed"
    if group:
        opts["kafka.group.id"] = group
    return opts


def from_kafka_records(df: DataFrame) -> DataFrame:
    """Kafka source rows in record layout (value decoded as UTF-8 text)."""
    return df.select("offset", "partition", "key",
                     F.col("value").cast("string").alias("value"),
                     F.col("timestamp").alias("ingest_time"))


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    return from_kafka_records(spark.readStream.format("kafka").options(**options).load())


def read_log_stream(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored topic log read as a stream with the record schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def decoded(records: DataFrame) -> DataFrame:
    """Record key decoded as UTF-8 text next to the value, nothing filtered."""
    return records.select("offset", "partition",
                          F.decode("key", "UTF-8").alias("key_text"), "value", "ingest_time")


def stable_ends(log: DataFrame) -> DataFrame:
    """``(partition, stable_end)``: the first record of a transaction still open there.

    Partitions without an open transaction have no row."""
    writer = ["partition", "producer_id"]
    ended = log.where("kind <> 'record'").groupBy(*writer).agg(F.max("offset").alias("ended"))
    return (log.where("kind = 'record' AND transactional").select(*writer, "offset").join(ended, writer, "left")
            .where("ended IS NULL OR offset > ended").groupBy("partition").agg(F.min("offset").alias("stable_end")))


def committed_records(log: DataFrame) -> DataFrame:
    """Records of a topic's transaction log that a read-committed consumer sees.

    ``log`` holds records and the markers that end a writer's transaction in a
    partition.  A record in a transaction belongs to its writer's next marker
    there and is kept if that is a commit.  Records outside transactions are
    committed.  A partition is read up to the first record of a transaction
    that is still open; what follows is held back, committed or not.
    """
    marker = F.when(F.col("kind") != "record", F.col("kind"))
    ended = running(log.withColumn("back", -F.col("offset")), ["partition", "producer_id"], ["back"],
                    {"end": fold_last("back", marker)})
    return (ended.where("kind = 'record' AND (NOT transactional OR end.v = 'commit')")
            .join(stable_ends(log), "partition", "left").where("stable_end IS NULL OR offset < stable_end")
            .select("offset", "partition", "key", "value", "ingest_time"))
