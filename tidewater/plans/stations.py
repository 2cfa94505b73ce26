"""Reports by station: levels per hour, and incidents above the threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import prefix
from tidewater.plans._common import kept
from tidewater.plans.feed import INGEST_SENSOR_FEED_SQL
from tidewater.plans.running import DYNAMIC_THRESHOLD_ALERTS_SQL, above_threshold
from tidewater.session import scratch_path
from tidewater.sinks.files import write_table
from tidewater.sources import tables
from tidewater.sources.feed import split_parsed


def with_installation(events: DataFrame, registry: DataFrame, at: str) -> DataFrame:
    """Adds ``station`` and ``capacity`` of the sensor's latest installation not
    after ``at`` (epoch seconds); null without one.

    Events and installations are merged in time order per sensor and each event
    takes the last installation before it, so a busy sensor is spread over tasks.
    """
    second = F.ceil(F.unix_micros("installed_at") / F.lit(1e6)).cast("long")
    installations = registry.select(
        "id", second.alias(at), F.lit(False).alias("_event"),
        F.struct("installed_at", "reg_id", "station", "capacity").alias("_installed"))
    merged = prefix.running(
        events.withColumn("_event", F.lit(True)).unionByName(installations, allowMissingColumns=True),
        ["id"], [at, "_event"], {"_now": prefix.fold_max("_installed")})
    return merged.where("_event").select(*events.columns, "_now.station", "_now.capacity")


def hourly_levels(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Levels per station and event hour; sensors are added up before stations."""
    hour = F.expr("ts div 3600 - if(ts % 3600 < 0, 1, 0)")
    fill = F.when(F.col("capacity") > 0, F.col("vc") / F.col("capacity"))
    per_sensor = (with_installation(readings, registry, "ts")
                  .groupBy("station", hour.alias("event_hour"), "id")
                  .agg(F.count(F.lit(1)).alias("n"), F.max("vc").alias("max_vc"),
                       F.sum(F.col("vc").cast("long")).alias("total"), F.max(fill).alias("peak_fill")))
    return per_sensor.groupBy("station", "event_hour").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("sensors"), F.max("max_vc").alias("max_vc"),
        (F.sum("total") / F.sum("n")).alias("avg_vc"), F.max("peak_fill").alias("peak_fill"))


def station_report(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """``(report, rejected)``: hourly levels per station from the raw feed lines,
    and the lines that do not parse; both are written below ``out``."""
    good, bad = split_parsed(tables.feed(spark, data_dir))
    rejected = write_table(tables.once_per(bad, "offset"), f"{out}/rejected")
    readings = tables.once_per(good.select("offset", "id", "ts", "vc"), "offset")
    return write_table(hourly_levels(readings, tables.registry(spark, data_dir)), f"{out}/report"), rejected


def station_hourly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly level report per station, from the raw feed lines."""
    return station_report(spark, data_dir, scratch_path(spark, "station-levels"))[0]


#: One installation per sensor and second, the one in force at its end.
_INSTALLED_SQL = """(SELECT DISTINCT ON (id, since) id, ceil(epoch_us(installed_at) / 1e6)::BIGINT AS since, station, capacity
FROM sensor_registry ORDER BY id, since, installed_at DESC, reg_id DESC)"""

STATION_HOURLY_LEVELS_SQL = f"""
SELECT station, floor(ts / 3600)::BIGINT AS event_hour, count(*) AS n, count(DISTINCT r.id) AS sensors,
       max(vc) AS max_vc, avg(vc) AS avg_vc, max(CASE WHEN capacity > 0 THEN vc / capacity END) AS peak_fill
FROM ({INGEST_SENSOR_FEED_SQL}) r ASOF LEFT JOIN {_INSTALLED_SQL} g ON r.id = g.id AND r.ts >= g.since
GROUP BY 1, 2
"""


def level_incidents(spark: SparkSession, data_dir: str, quiet: int = 5) -> DataFrame:
    """Incidents per sensor: levels above the threshold in force when they came,
    at most ``quiet`` seconds of event time apart, with peak and station."""
    readings = tables.readings(spark, data_dir).where(kept()).select("seq", "id", "ts", "vc")
    alerts = write_table(above_threshold(readings, tables.thresholds(spark, data_dir)),
                         scratch_path(spark, "threshold-alerts"))
    b = prefix.scan(prefix.block(alerts, ["id"], ["ts", "seq"]), {"_before": prefix.fold_max("ts")}, inclusive=False)
    starts = F.col("_before").isNull() | (F.col("ts") - F.col("_before") > quiet)
    b = prefix.scan(b, {"started_at": prefix.fold_max(F.when(starts, F.col("ts")))})
    incidents = (b.to_df().groupBy("id", "started_at")
                 .agg(F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("alerts"),
                      F.max(F.struct("vc", (-F.col("ts")).alias("before"))).alias("_peak"))
                 .select("id", "started_at", "ended_at", "alerts", F.col("_peak.vc").alias("peak_vc"),
                         (-F.col("_peak.before")).alias("peak_at")))
    return with_installation(incidents, tables.registry(spark, data_dir), "started_at").drop("capacity")


LEVEL_INCIDENTS_SQL = f"""
WITH a AS (SELECT DISTINCT seq, t.id, t.vc, ts FROM ({DYNAMIC_THRESHOLD_ALERTS_SQL}) t
           JOIN sensor_readings USING (seq) WHERE t.id IS NOT NULL),
s AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) > 5, true) AS starts FROM a),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS no FROM s),
i AS (SELECT id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS alerts, max(vc) AS peak_vc,
             -max({{'vc': vc, 'b': -ts}}).b AS peak_at FROM n GROUP BY id, no)
SELECT i.id, started_at, ended_at, alerts, peak_vc, peak_at, station
FROM i ASOF LEFT JOIN {_INSTALLED_SQL} g ON i.id = g.id AND i.started_at >= g.since
"""
