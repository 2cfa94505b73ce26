"""Jobs over the raw line feed: ingest, quality, per-task mapping, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.render import hour_start
from tidewater.operators.lifecycle import map_with_setup
from tidewater.plans._common import distinct_feed
from tidewater.session import scratch_path
from tidewater.sinks import topics as topic_sink
from tidewater.sources import feed as feed_parser
from tidewater.sources import tables


def ingest_sensor_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from the feed lines that parse, once per offset; the
    lines that do not parse go to the quarantine (see :func:`ingest_split`)."""
    return ingest_split(spark, data_dir)[0]


def ingest_split(spark: SparkSession, data_dir: str):
    """``(readings, quarantine)`` for the whole feed."""
    records = distinct_feed(spark, data_dir, ["offset", "partition", "value", "ingest_time"])
    return feed_parser.split_parsed(records)


_FIELDS_SQL = """(SELECT *, CASE WHEN rtrim(value, ',') = '' AND value <> '' THEN []::VARCHAR[]
  ELSE string_split(rtrim(value, ','), ',') END AS f FROM (SELECT DISTINCT * FROM sensor_feed))"""

_OK_SQL = """(len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INT) IS NOT NULL)"""

INGEST_SENSOR_FEED_SQL = f"""
SELECT "offset", "partition", f[1] AS id, CAST(f[2] AS BIGINT) AS ts, CAST(f[3] AS INT) AS vc, ingest_time
FROM {_FIELDS_SQL} WHERE {_OK_SQL}
"""


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour: distinct records, how many parse, how many are
    rejected, and how many extra copies were delivered."""
    f = tables.feed(spark, data_dir).select("offset", "value", "ingest_time")
    per_record = (f.groupBy("offset").agg(F.count(F.lit(1)).alias("copies"),
                                          F.first("value").alias("value"),
                                          F.first("ingest_time").alias("ingest_time")))
    reason = feed_parser.parse_columns("value")["reason"]
    return (per_record.select(hour_start("ingest_time").alias("hour"), "copies",
                              reason.isNull().alias("ok"))
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("ok"), 1)).alias("accepted"),
                 F.count(F.when(~F.col("ok"), 1)).alias("rejected"),
                 F.sum(F.col("copies") - 1).alias("duplicates")))


FEED_QUALITY_REPORT_SQL = f"""
WITH c AS (SELECT "offset", count(*) - 1 AS extra FROM sensor_feed GROUP BY 1)
SELECT date_trunc('hour', ingest_time) AS hour, count(*) AS records,
       count(*) FILTER (WHERE {_OK_SQL}) AS accepted, count(*) FILTER (WHERE NOT {_OK_SQL}) AS rejected,
       sum(extra)::BIGINT AS duplicates
FROM {_FIELDS_SQL} JOIN c USING ("offset") GROUP BY 1
"""


class LevelPlusOne:
    """Per-task function: setup once, add 1 to each level, teardown once."""

    def open(self, task: int) -> None:
        self.task = task

    def process(self, pdf):
        out = pdf[["offset"]].copy()
        out["level_plus_one"] = pdf["level"].astype("int64") + 1
        out["task"] = self.task
        return out

    def close(self) -> None:
        self.task = None


def map_with_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed levels plus one, computed by a function with per-task setup and
    teardown, tagged with the index of the task that ran it."""
    f = distinct_feed(spark, data_dir, ["offset", "value"])
    levels = (f.select("offset", feed_parser.level_field("value").alias("level"))
              .where(F.col("level").isNotNull()))
    return map_with_setup(levels, LevelPlusOne, "offset bigint, level_plus_one bigint, task int")


MAP_WITH_LIFECYCLE_SQL = f"""
SELECT "offset", CAST(f[3] AS BIGINT) + 1 AS level_plus_one
FROM {_FIELDS_SQL} WHERE len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+')
  AND TRY_CAST(f[3] AS INT) IS NOT NULL
"""


def _publish(spark: SparkSession, data_dir: str, keyed: bool, name: str) -> DataFrame:
    """Stream the feed into a topic log with a checkpoint, then read it back."""
    from tidewater.streaming.runner import run_available, stream_table
    out = scratch_path(spark, name)
    feed = stream_table(spark, data_dir, "sensor_feed").select("offset", "value")
    writer = (topic_sink.value_records(feed, keyed=keyed).writeStream.format("parquet")
              .option("path", f"{out}/topic"))
    run_available(writer, f"{out}/checkpoint")
    return spark.read.schema("offset bigint, key binary, value binary").parquet(f"{out}/topic")


def publish_feed_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line published keyed by its first comma field; returns the
    records as written to the topic log."""
    return _publish(spark, data_dir, True, "topic-keyed")


PUBLISH_FEED_KEYED_SQL = """
SELECT "offset", encode(split_part(value, ',', 1)) AS key, encode(value) AS value FROM sensor_feed
"""


def publish_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line published unchanged as a value-only record."""
    return _publish(spark, data_dir, False, "topic-values")


PUBLISH_FEED_VALUES_SQL = """
SELECT "offset", NULL::BLOB AS key, encode(value) AS value FROM sensor_feed
"""
