"""Readers for the stored tables.

Every reader takes the folder that holds the tables and returns a DataFrame
with an explicit, fixed schema; nothing is inferred from data.  Readers never
drop rows: repeated deliveries and nulls are left for the jobs to handle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Schemas of the keyed-stream tables, as DDL strings.
READINGS_SCHEMA = "seq BIGINT, id STRING, ts BIGINT, vc INT, arrival_time TIMESTAMP"
FLOW_SCHEMA = "seq BIGINT, id STRING, ts BIGINT, n INT, arrival_time TIMESTAMP"
FEED_SCHEMA = ("offset BIGINT, partition INT, key BINARY, value STRING, "
               "ingest_time TIMESTAMP")
TOPIC_LOG_SCHEMA = ("offset BIGINT, partition INT, producer_id BIGINT, transactional BOOLEAN, "
                    "kind STRING, key BINARY, value STRING, ingest_time TIMESTAMP")
TEXT_LINES_SCHEMA = "line_id BIGINT, file STRING, line_no INT, value STRING"
THRESHOLDS_SCHEMA = "seq BIGINT, threshold INT, source STRING, arrival_time TIMESTAMP"
REGISTRY_SCHEMA = ("reg_id BIGINT, id STRING, station STRING, tag STRING, "
                   "installed_at TIMESTAMP, capacity INT")
ASSESSMENTS_SCHEMA = ("assessment_id BIGINT, crew STRING, score INT, weight INT, "
                      "assessed_at TIMESTAMP")

SCHEMAS = {
    "sensor_readings": READINGS_SCHEMA,
    "flow_readings": FLOW_SCHEMA,
    "sensor_feed": FEED_SCHEMA,
    "topic_log": TOPIC_LOG_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "level_thresholds": THRESHOLDS_SCHEMA,
    "sensor_registry": REGISTRY_SCHEMA,
    "assessments": ASSESSMENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema when one is known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level readings ``(seq, id, ts, vc, arrival_time)`` as delivered."""
    return read_table(spark, data_dir, "sensor_readings")


def flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow readings ``(seq, id, ts, n, arrival_time)`` as delivered."""
    return read_table(spark, data_dir, "flow_readings")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed records ``(offset, partition, key, value, ingest_time)``."""
    return read_table(spark, data_dir, "sensor_feed")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of text files ``(line_id, file, line_no, value)``."""
    return read_table(spark, data_dir, "text_lines")


def thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global threshold updates ``(seq, threshold, source, arrival_time)``."""
    return read_table(spark, data_dir, "level_thresholds")


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor installations ``(reg_id, id, station, tag, installed_at, capacity)``."""
    return read_table(spark, data_dir, "sensor_registry")


def assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crew inspection scores ``(assessment_id, crew, score, weight, assessed_at)``."""
    return read_table(spark, data_dir, "assessments")


def once_per(df: DataFrame, *key: str) -> DataFrame:
    """Keep one copy of rows repeated under ``key`` (repeated deliveries).

    Copies are identical in every column, so comparing whole rows keeps the
    same ones as comparing keys, and Spark does so in a hash table, without
    sorting.  Filters and projections placed before it are pushed into the scan.
    """
    missing = set(key) - set(df.columns)
    if missing:
        raise ValueError(f"without {missing}, different records can't be told apart")
    return df.distinct()


def kept_readings(spark: SparkSession, data_dir: str,
                  columns: tuple[str, ...] = ("seq", "id", "ts", "vc")) -> DataFrame:
    """Readings with a non-null id and level, projected to ``columns``.

    The most common input of the per-sensor jobs.  Duplicates are *not*
    removed here: the arrival-order operators remove them inside their own
    shuffle so that no extra exchange is needed.
    """
    return (readings(spark, data_dir)
            .where(F.col("id").isNotNull() & F.col("vc").isNotNull())
            .select(*columns))
