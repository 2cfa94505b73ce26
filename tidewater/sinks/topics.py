"""Publishing records to a topic.

Records are ``key BINARY, value BINARY`` plus the source ``offset`` kept as a
deduplication id.  With Kafka the write is at-least-once (Spark has no
transactional Kafka sink), so consumers drop repeats by that id; a stored topic
log written by a checkpointed stream is exactly-once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_by_first_field(value: Column | str = "value", sep: str = ",") -> Column:
    """UTF-8 bytes of the text before the first ``sep`` (the whole text when
    there is none; an empty line gives an empty key)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.encode(F.substring_index(v, sep, 1), "UTF-8")


def value_records(df: DataFrame, value: str = "value", keyed: bool = False) -> DataFrame:
    """``offset, key, value`` records for the lines of ``df``."""
    key = keyed_by_first_field(value) if keyed else F.lit(None).cast("binary")
    return df.select("offset", key.alias("key"), F.encode(value, "UTF-8").alias("value"))


def to_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Write records to Kafka (at-least-once); the source offset rides as a header."""
    out = records.select("key", "value", F.array(F.struct(
        F.lit("source_offset").alias("key"),
        F.col("offset").cast("string").cast("binary").alias("value"))).alias("headers"))
    (out.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def to_log(records: DataFrame, path: str) -> None:
    """Append records to a stored topic log folder."""
    records.write.mode("append").parquet(path)
