"""Per-reading jobs: projections, filters, routes, side alerts and renderings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import render
from tidewater.operators import routing
from tidewater.plans._common import distinct_flows, distinct_readings
from tidewater.session import scratch_path
from tidewater.sinks.files import write_table
from tidewater.sinks.writers import JsonLinesWriter, store_uri, write_partitions
from tidewater.sources import tables


def project_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered reading with its ``seq`` and sensor ``id``."""
    return tables.readings(spark, data_dir).select("seq", "id")


PROJECT_SENSOR_IDS_SQL = "SELECT seq, id FROM sensor_readings"


def filter_sensor(spark: SparkSession, data_dir: str, sensor: str = "s1") -> DataFrame:
    """Readings of one sensor, matched exactly (case and spaces count)."""
    return distinct_readings(spark, data_dir, ["seq", "id", "ts", "vc"],
                             F.col("id") == F.lit(sensor))


FILTER_SENSOR_SQL = "SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE id = 's1'"


def route_readings(df: DataFrame) -> DataFrame:
    """Exclusive routes: ``s1``, ``s2`` and ``main`` for every other reading."""
    return routing.route(df, [("s1", F.col("id") == "s1"), ("s2", F.col("id") == "s2")])


def route_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading once, labelled with the one route it belongs to and
    written in a single pass into one folder per route; returns the outputs."""
    r = distinct_readings(spark, data_dir, ["seq", "id", "ts", "vc"])
    routed = route_readings(r).select("seq", "route", "id", "ts", "vc")
    return write_table(routed, scratch_path(spark, "routes"), ["route"])


ROUTE_BY_SENSOR_SQL = """
SELECT seq, CASE WHEN id = 's1' THEN 's1' WHEN id = 's2' THEN 's2' ELSE 'main' END AS route,
       id, ts, vc
FROM (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings)
"""


def split_even_odd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two independent filters on the level: even, and remainder 1 (the
    remainder keeps the dividend's sign, so negative odd levels match neither)."""
    r = distinct_readings(spark, data_dir, ["seq", "id", "vc"])
    out = routing.split_by_filters(r, {"even": F.col("vc") % 2 == 0,
                                       "odd": F.col("vc") % 2 == 1})
    return out.select("seq", "branch", "id", "vc")


SPLIT_EVEN_ODD_SQL = """
WITH r AS (SELECT DISTINCT seq, id, vc FROM sensor_readings)
SELECT seq, 'even' AS branch, id, vc FROM r WHERE vc % 2 = 0
UNION ALL SELECT seq, 'odd', id, vc FROM r WHERE vc % 2 = 1
"""


def level_alerts(df: DataFrame, limit: int = 10):
    """``(main, warnings)``: all readings with an ``alert`` text, and the
    warnings alone, for levels above ``limit``."""
    text = F.concat(F.lit("sensor "), render.text_or_null("id"), F.lit(" level "),
                    F.col("vc").cast("string"), F.lit(f" above {limit}"))
    return routing.with_side_output(df, F.when(F.col("vc") > limit, text))


def threshold_side_alerts_outputs(spark: SparkSession, data_dir: str):
    """``(main, warnings)`` written in one pass: rows are stored in two
    folders by whether they carry a warning, so the main output is both
    folders and the warnings output is one of them (read by partition)."""
    main, _ = level_alerts(distinct_readings(spark, data_dir, ["seq", "id", "vc"]))
    flagged = main.select("seq", "id", "vc", "alert",
                          F.col("alert").isNotNull().alias("warned"))
    path = scratch_path(spark, "side-alerts")
    flagged.write.mode("overwrite").partitionBy("warned").parquet(path)
    stored = spark.read.schema(flagged.schema).parquet(path)
    cols = ["seq", "id", "vc", "alert"]
    return stored.select(*cols), stored.where(F.col("warned")).select(*cols)


def threshold_side_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading passes through; levels above 10 also carry a warning,
    delivered as a separate output (see :func:`threshold_side_alerts_outputs`)."""
    return threshold_side_alerts_outputs(spark, data_dir)[0]


THRESHOLD_SIDE_ALERTS_SQL = """
SELECT seq, id, vc, CASE WHEN vc > 10 THEN 'sensor ' || coalesce(id, 'null') || ' level '
       || CAST(vc AS VARCHAR) || ' above 10' END AS alert
FROM (SELECT DISTINCT seq, id, vc FROM sensor_readings)
"""


def flat_map_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero, one or two text values per reading depending on its sensor."""
    r = distinct_readings(spark, data_dir, ["seq", "id", "ts", "vc"])
    vc, ts = render.text_or_null("vc"), render.text_or_null("ts")
    outputs = (F.when(F.col("id") == "s1", F.array(vc))
               .when(F.col("id") == "s2", F.array(ts, vc))
               .otherwise(F.array().cast("array<string>")))
    return routing.flat_map_positions(r, outputs).select("seq", "pos", "out")


FLAT_MAP_CONDITIONAL_SQL = """
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings)
SELECT seq, 1 AS pos, coalesce(CAST(vc AS VARCHAR), 'null') AS out FROM r WHERE id = 's1'
UNION ALL SELECT seq, 1, coalesce(CAST(ts AS VARCHAR), 'null') FROM r WHERE id = 's2'
UNION ALL SELECT seq, 2, coalesce(CAST(vc AS VARCHAR), 'null') FROM r WHERE id = 's2'
"""


def union_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level and flow readings as one stream of measurements, all rows kept."""
    level = tables.readings(spark, data_dir).select(
        F.lit("level").alias("source"), "seq", "id", "ts", F.col("vc").alias("value"))
    flow = tables.flows(spark, data_dir).select(
        F.lit("flow").alias("source"), "seq", "id", "ts", F.col("n").alias("value"))
    return level.unionByName(flow)


UNION_STREAMS_SQL = """
SELECT 'level' AS source, seq, id, ts, vc AS value FROM sensor_readings
UNION ALL SELECT 'flow', seq, id, ts, n FROM flow_readings
"""


def connect_co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stream mapped by its own function to one labelled text form."""
    level = distinct_readings(spark, data_dir, ["seq", "id", "ts", "vc"]).select(
        "seq", F.concat(F.lit("level:"), render.record_line("id", "ts", "vc")).alias("line"))
    flow = distinct_flows(spark, data_dir, ["seq", "id", "ts", "n"]).select(
        "seq", F.concat(F.lit("flow:"), render.record_line("id", "ts", "n")).alias("line"))
    return level.unionByName(flow)


CONNECT_CO_MAP_SQL = """
SELECT seq, 'level:' || coalesce(id, 'null') || ',' || coalesce(CAST(ts AS VARCHAR), 'null')
       || ',' || coalesce(CAST(vc AS VARCHAR), 'null') AS line
FROM (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings)
UNION ALL
SELECT seq, 'flow:' || coalesce(id, 'null') || ',' || coalesce(CAST(ts AS VARCHAR), 'null')
       || ',' || coalesce(CAST(n AS VARCHAR), 'null')
FROM (SELECT DISTINCT seq, id, ts, n FROM flow_readings)
"""


def render_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text line, event milliseconds, UTC event text, arrival hour bucket and
    the id as UTF-8 bytes and code-point length."""
    r = distinct_readings(spark, data_dir, ["seq", "id", "ts", "vc", "arrival_time"])
    return r.select(
        "seq",
        render.record_line("id", "ts", "vc").alias("line"),
        (F.col("ts") * 1000).alias("event_ms"),
        render.utc_millis_text(F.col("ts") * 1_000_000).alias("event_text"),
        render.utc_hour_bucket(F.unix_micros("arrival_time")).alias("bucket"),
        F.encode("id", "UTF-8").alias("id_bytes"),
        F.char_length("id").cast("int").alias("id_len"))


RENDER_READINGS_SQL = """
SELECT seq,
  coalesce(id, 'null') || ',' || coalesce(CAST(ts AS VARCHAR), 'null') || ','
    || coalesce(CAST(vc AS VARCHAR), 'null') AS line,
  ts * 1000 AS event_ms,
  strftime(make_timestamp(ts * 1000000), '%Y-%m-%d %H:%M:%S.%g') AS event_text,
  strftime(arrival_time, '%Y-%m-%d--%H') AS bucket,
  encode(id) AS id_bytes,
  CAST(length(id) AS INT) AS id_len
FROM (SELECT DISTINCT seq, id, ts, vc, arrival_time FROM sensor_readings)
"""


def processing_time_followups(spark: SparkSession, data_dir: str,
                              delay_ms: int = 5000) -> DataFrame:
    """Follow-ups due ``delay_ms`` after each reading's arrival, merged per
    sensor and due time; replays use the stored arrival time."""
    r = distinct_readings(spark, data_dir, ["seq", "id", "arrival_time"],
                          F.col("id").isNotNull())
    due = F.floor(F.unix_micros("arrival_time") / 1000).cast("long") + F.lit(delay_ms)
    return (r.groupBy("id", due.alias("due_ms"))
            .agg(F.count(F.lit(1)).alias("n")))


PROCESSING_TIME_FOLLOWUPS_SQL = """
SELECT id, floor(epoch_us(arrival_time) / 1000)::BIGINT + 5000 AS due_ms, count(*) AS n
FROM (SELECT DISTINCT seq, id, arrival_time FROM sensor_readings WHERE id IS NOT NULL)
GROUP BY 1, 2
"""


def hourly_summary(df: DataFrame, low: int = 0, high: int = 250) -> DataFrame:
    """Per sensor and event hour: clean readings summarised, glitches counted."""
    ok = (F.col("vc") >= low) & (F.col("vc") <= high)
    clean = F.when(ok, F.col("vc"))
    return (df.withColumn("hour_start", render.floor_to("ts", 3600))
            .groupBy("id", "hour_start")
            .agg(F.count(clean).alias("n"),
                 F.count(F.when(~ok, F.lit(1))).alias("glitches"),
                 F.min(clean).alias("min_vc"), F.max(clean).alias("max_vc"),
                 F.avg(clean).alias("avg_vc")))


def sensor_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's level per event hour; values outside 0..250 are glitches.
    The summary is written partitioned by hour and returned as written."""
    r = distinct_readings(spark, data_dir, ["seq", "id", "ts", "vc"],
                          F.col("id").isNotNull() & F.col("vc").isNotNull())
    return write_table(hourly_summary(r), scratch_path(spark, "hourly-summary"), ["hour_start"])


SENSOR_HOURLY_SUMMARY_SQL = """
SELECT id, ts - ((ts % 3600) + 3600) % 3600 AS hour_start,
  count(*) FILTER (WHERE vc BETWEEN 0 AND 250) AS n,
  count(*) FILTER (WHERE vc < 0 OR vc > 250) AS glitches,
  min(vc) FILTER (WHERE vc BETWEEN 0 AND 250) AS min_vc,
  max(vc) FILTER (WHERE vc BETWEEN 0 AND 250) AS max_vc,
  avg(vc) FILTER (WHERE vc BETWEEN 0 AND 250) AS avg_vc
FROM (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings
      WHERE id IS NOT NULL AND vc IS NOT NULL)
GROUP BY 1, 2
"""


def partition_writer_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings written through a user sink with one connection (here a file)
    per task that writes each row, then closes; returns what was written.

    The files go below the shared checkpoint folder, so every executor writes
    to the same store.
    """
    out = scratch_path(spark, "partition-writer")
    target = store_uri(spark, out)
    r = distinct_readings(spark, data_dir, ["seq", "id", "ts", "vc"])
    write_partitions(r, lambda: JsonLinesWriter(target))
    return spark.read.schema("seq bigint, id string, ts bigint, vc int").json(out)


PARTITION_WRITER_SINK_SQL = "SELECT DISTINCT seq, id, ts, vc FROM sensor_readings"
