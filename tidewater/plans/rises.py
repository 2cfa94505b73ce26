"""Flash-flood check: how far levels rise within an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.render import floor_to
from tidewater.operators.folds import Fold, fold_rows
from tidewater.sources import tables

#: Levels outside this range are glitches of the gauge.
LEAST_LEVEL, MOST_LEVEL = 0, 250


class LargestRise(Fold):
    """How many levels there are, and the largest rise from one to any later one."""

    state = "n long, least int, most int, max_rise int"

    def one(self, level: int) -> tuple:
        return 1, level, level, 0

    def merge(self, earlier: tuple, later: tuple) -> tuple:
        return (earlier[0] + later[0], min(earlier[1], later[1]), max(earlier[2], later[2]),
                max(earlier[3], later[3], later[2] - earlier[1]))


def hourly_level_rise(spark: SparkSession, data_dir: str, fold: Fold | None = None) -> DataFrame:
    """Each sensor's largest rise in level within each hour of event time.

    Another ``fold`` over the levels of a sensor's hour may be given instead.
    """
    readings = (tables.readings(spark, data_dir).where(F.col("id").isNotNull() & F.col("vc").between(
        LEAST_LEVEL, MOST_LEVEL)).select("seq", "id", "ts", "vc", floor_to("ts", 3600).alias("hour_start")))
    folded = fold_rows(readings, ["id", "hour_start"], ["ts", "seq"], ["vc"], fold or LargestRise(), dedup_on=["seq"])
    return folded if fold else folded.drop("least", "most")


HOURLY_LEVEL_RISE_SQL = """
WITH r AS (SELECT DISTINCT seq, id, ts, vc, ts - ((ts % 3600) + 3600) % 3600 AS hour_start FROM sensor_readings
           WHERE id IS NOT NULL AND vc BETWEEN 0 AND 250),
l AS (SELECT *, vc - min(vc) OVER (PARTITION BY id, hour_start ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS rise FROM r)
SELECT id, hour_start, count(*) AS n, max(rise)::INT AS max_rise FROM l GROUP BY 1, 2
"""
