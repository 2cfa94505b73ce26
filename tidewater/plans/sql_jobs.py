"""Jobs written in SQL or the table API, and the SQL-callable functions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import sql as sqlfn
from tidewater.functions.render import floor_to
from tidewater.operators import aggregates, topk
from tidewater.plans._common import distinct_readings
from tidewater.session import scratch_path
from tidewater.sources import tables

FILTER_GROUP_SUM_TEXT = """
SELECT id, SUM(CAST(vc AS BIGINT)) AS sum_vc
FROM {readings}
WHERE vc > 5 AND id IS NOT NULL
GROUP BY id
"""


def filter_group_sum_fluent(readings: DataFrame) -> DataFrame:
    """Table-API form: levels above 5 totalled per sensor."""
    return (readings.where((F.col("vc") > 5) & F.col("id").isNotNull())
            .groupBy("id").agg(F.sum(F.col("vc").cast("long")).alias("sum_vc")))


def filter_group_sum_sql(spark: SparkSession, readings: DataFrame) -> DataFrame:
    """SQL form of :func:`filter_group_sum_fluent` over the same input."""
    return spark.sql(FILTER_GROUP_SUM_TEXT, readings=readings)


def sql_filter_group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a level above 5, totalled per sensor, in SQL."""
    r = distinct_readings(spark, data_dir, ["seq", "id", "vc"], F.col("vc") > 5)
    return filter_group_sum_sql(spark, r)


SQL_FILTER_GROUP_SUM_SQL = """
SELECT id, sum(vc)::BIGINT AS sum_vc
FROM (SELECT DISTINCT seq, id, vc FROM sensor_readings WHERE vc > 5 AND id IS NOT NULL)
GROUP BY id
"""


def sql_view_chain(spark: SparkSession, data_dir: str,
                   view: str = "readings_above_5") -> DataFrame:
    """Register readings above level 5 as a temporary view, then query the view
    again for levels above 7."""
    r = distinct_readings(spark, data_dir, ["seq", "id", "ts", "vc", "arrival_time"])
    r.where(F.col("vc") > 5).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view} WHERE vc > 7")


SQL_VIEW_CHAIN_SQL = """
SELECT * FROM (SELECT DISTINCT seq, id, ts, vc, arrival_time FROM sensor_readings)
WHERE vc > 7
"""

LEVEL_SUMS_DDL = ("CREATE TABLE {name} (id STRING, hour_start BIGINT, n BIGINT, "
                  "sum_vc BIGINT) USING parquet LOCATION '{path}'")


def insert_level_sums(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Declare a sink table, insert hourly level totals per sensor into it and
    return the table's content."""
    name = table or f"level_sums_{uuid.uuid4().hex[:10]}"
    spark.sql(LEVEL_SUMS_DDL.format(name=name, path=scratch_path(spark, name)))
    r = distinct_readings(spark, data_dir, ["seq", "id", "ts", "vc"],
                          F.col("id").isNotNull() & F.col("vc").isNotNull())
    sums = (r.groupBy("id", floor_to("ts", 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("long")).alias("sum_vc")))
    sums.write.insertInto(name)
    return spark.table(name)


INSERT_LEVEL_SUMS_SQL = """
SELECT id, ts - ((ts % 3600) + 3600) % 3600 AS hour_start, count(*) AS n, sum(vc)::BIGINT AS sum_vc
FROM (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE id IS NOT NULL AND vc IS NOT NULL)
GROUP BY 1, 2
"""


def top2_positive(values: DataFrame, column: str, positive_only: bool = True) -> DataFrame:
    """The two largest values with ranks 1 and 2 (equal values take both).
    As in the original table aggregate, values <= 0 are skipped by default."""
    v = values.where(F.col(column).isNotNull())
    if positive_only:
        v = v.where(F.col(column) > 0)
    top = topk.top_n(v.select(F.col(column).alias("value")), [F.col("value").desc()], 2)
    return top.select(F.col("rank").cast("int"), "value")


def top2_table_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two largest positive levels over all readings, with ranks."""
    r = distinct_readings(spark, data_dir, ["seq", "vc"], F.col("vc") > 0)
    return top2_positive(r, "vc")


TOP2_TABLE_AGG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY vc DESC) AS INT) AS rank, vc AS value
FROM (SELECT DISTINCT seq, vc FROM sensor_readings WHERE vc > 0)
ORDER BY vc DESC LIMIT 2
"""


def string_hash_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``jvm_hash`` for SQL and apply it to every distinct sensor id."""
    fn = sqlfn.register_jvm_hash(spark)
    ids = tables.readings(spark, data_dir).where(F.col("id").isNotNull()).select("id").distinct()
    return spark.sql(f"SELECT id, {fn}(id) AS h FROM {{ids}}", ids=ids)


def weighted_avg_udaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crew's weighted average score.

    The SQL-callable ``weighted_avg`` is registered for ad-hoc queries; this job
    computes the same value with the native aggregate so that large or skewed
    crews are partially aggregated before the shuffle.
    """
    sqlfn.register_weighted_avg(spark)
    a = tables.assessments(spark, data_dir)
    return a.groupBy("crew").agg(aggregates.weighted_avg("score", "weight").alias("w_avg"))


WEIGHTED_AVG_UDAF_SQL = """
SELECT crew, CASE WHEN sum(weight) FILTER (WHERE score IS NOT NULL AND weight IS NOT NULL) <> 0
  THEN sum(score::BIGINT * weight) FILTER (WHERE score IS NOT NULL AND weight IS NOT NULL)::DOUBLE
     / sum(weight) FILTER (WHERE score IS NOT NULL AND weight IS NOT NULL) END AS w_avg
FROM assessments GROUP BY crew
"""
