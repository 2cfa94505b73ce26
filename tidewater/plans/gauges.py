"""Levels per sensor and hour: true means of unevenly spaced readings, and gauges that disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.render import floor_to
from tidewater.plans._common import distinct_readings, kept
from tidewater.plans.stations import with_installation
from tidewater.sources import tables

HOUR = 3600
#: Levels that a gauge can measure; others are glitches.
MEASURABLE = "vc BETWEEN 0 AND 250"


def hourly_means(readings: DataFrame) -> DataFrame:
    """Mean level of each sensor and event hour with a reading, weighted by how long each level stood.

    Of readings at the same second the one with the largest ``seq`` counts.
    A level stands until the sensor's next reading, also through hours without
    one.  Repeated deliveries change nothing.  At most 3,600 seconds of a
    sensor's hour are sorted together, and the level carried into an hour comes
    from a table with one row per sensor and hour.
    """
    hour = floor_to("ts", HOUR).alias("hour_start")
    seconds = readings.groupBy("id", hour, "ts").agg(F.max_by(F.col("vc").cast("long"), "seq").alias("vc"))
    end = F.col("hour_start") + HOUR
    until = F.coalesce(F.lead("ts").over(Window.partitionBy("id", "hour_start").orderBy("ts")), end)
    hours = (seconds.withColumn("area", F.col("vc") * (until - F.col("ts"))).groupBy("id", "hour_start")
             .agg(F.min("ts").alias("first_ts"), F.max_by("vc", "ts").alias("last"), F.sum("area").alias("area")))
    before = F.lag("last").over(Window.partitionBy("id").orderBy("hour_start"))
    lead_in = F.col("first_ts") - F.col("hour_start")
    covered = F.when(F.col("before").isNull(), HOUR - lead_in).otherwise(HOUR).cast("long")
    return hours.withColumn("before", before).select(
        "id", "hour_start", covered.alias("covered_s"),
        ((F.col("area") + F.coalesce(F.col("before") * lead_in, F.lit(0))) / covered).alias("avg_vc"))


def time_weighted_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """True mean level of each sensor per hour, however unevenly its readings come."""
    return hourly_means(tables.readings(spark, data_dir).where(kept()).where(MEASURABLE).select("seq", "id", "ts", "vc"))


TIME_WEIGHTED_LEVELS_SQL = """
WITH s AS (SELECT id, ts, arg_max(vc, seq) AS vc FROM sensor_readings
           WHERE id IS NOT NULL AND vc BETWEEN 0 AND 250 GROUP BY id, ts),
n AS (SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS until FROM s),
h AS (SELECT DISTINCT id, floor(ts / 3600)::BIGINT * 3600 AS hour_start FROM s),
c AS (SELECT h.id, hour_start, vc,
             least(coalesce(until, hour_start + 3600), hour_start + 3600) - greatest(ts, hour_start) AS stood
      FROM h JOIN n ON h.id = n.id AND ts < hour_start + 3600 AND (until IS NULL OR until > hour_start))
SELECT id, hour_start, sum(stood)::BIGINT AS covered_s, sum(vc * stood) / sum(stood) AS avg_vc FROM c GROUP BY 1, 2
"""


def gauge_gaps(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """How far the hourly mean levels of two sensors at the same station lie apart.

    Readings are added up per sensor and second before their station is looked
    up, and per hour before sensors meet.  They meet within a station's hour, so
    a large station is spread over its hours; each of its pairs is a result.
    """
    seconds = readings.groupBy("id", "ts").agg(F.sum(F.col("vc").cast("long")).alias("total"),
                                               F.count(F.lit(1)).alias("n"))
    means = (with_installation(seconds, registry, "ts").where("station IS NOT NULL")
             .groupBy("station", floor_to("ts", HOUR).alias("hour"), "id")
             .agg((F.sum("total") / F.sum("n")).alias("level")))
    one, other = (means.withColumnsRenamed({"id": f"id_{side}", "level": f"level_{side}"}) for side in "ab")
    gap = F.abs(F.col("level_a") - F.col("level_b"))
    return (one.join(other, ["station", "hour"]).where("id_a < id_b").groupBy("station", "id_a", "id_b")
            .agg(F.count(F.lit(1)).alias("hours"), F.avg(gap).alias("avg_gap"), F.max(gap).alias("max_gap")))


def gauge_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors at the same station compared hour by hour, to find gauges that stand apart."""
    readings = distinct_readings(spark, data_dir, ["seq", "id", "ts", "vc"], kept() & F.expr(MEASURABLE))
    return gauge_gaps(readings, tables.registry(spark, data_dir))


GAUGE_CROSS_CHECK_SQL = """
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE id IS NOT NULL AND vc BETWEEN 0 AND 250),
s AS (SELECT DISTINCT ON (seq) r.*, station FROM r JOIN sensor_registry g
      ON r.id = g.id AND epoch_us(installed_at) <= ts::HUGEINT * 1000000 ORDER BY seq, installed_at DESC, reg_id DESC),
m AS (SELECT station, floor(ts / 3600) AS hour, id, avg(vc) AS level FROM s GROUP BY 1, 2, 3)
SELECT station, a.id AS id_a, b.id AS id_b, count(*) AS hours, avg(abs(a.level - b.level)) AS avg_gap,
       max(abs(a.level - b.level)) AS max_gap
FROM m a JOIN m b USING (station, hour) WHERE a.id < b.id GROUP BY 1, 2, 3
"""
