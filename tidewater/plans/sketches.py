"""Approximate statistics of the readings with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.render import floor_to
from tidewater.plans._common import distinct_readings
from tidewater.sources import tables

#: HyperLogLog++ relative standard deviation (error bound ~5x this, per hour).
DISTINCT_RSD = 0.01
#: Percentile accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_sensors_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct sensor ids per event hour.  Repeated
    deliveries cannot change a distinct count, so no deduplication is needed."""
    r = tables.readings(spark, data_dir).where(F.col("id").isNotNull()).select("id", "ts")
    return (r.groupBy(floor_to("ts", 3600).alias("hour_start"))
            .agg(F.approx_count_distinct("id", DISTINCT_RSD).cast("double").alias("d_est")))


def approx_level_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of each sensor's level,
    each one of the sensor's own values, from mergeable quantile summaries."""
    r = distinct_readings(spark, data_dir, ["seq", "id", "vc"],
                          F.col("id").isNotNull() & F.col("vc").isNotNull())
    q = F.percentile_approx("vc", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (r.groupBy("id").agg(q.alias("q"))
            .select("id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
