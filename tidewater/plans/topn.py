"""Most frequent water levels per sliding event-time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import topk, windows
from tidewater.plans._common import distinct_readings

WINDOW_SIZE = 10
WINDOW_SLIDE = 5
TOP = 2


def level_counts_per_window(readings: DataFrame, size: int = WINDOW_SIZE,
                            slide: int = WINDOW_SLIDE) -> DataFrame:
    """``(window_end, vc, n)``: readings per level in every sliding window."""
    w = windows.with_sliding(readings, "ts", size, slide)
    return (w.groupBy("window_start", "vc").agg(F.count(F.lit(1)).alias("n"))
            .select((F.col("window_start") + F.lit(size)).alias("window_end"), "vc", "n"))


def rank_levels(counts: DataFrame, top: int = TOP) -> DataFrame:
    """Keep the ``top`` most frequent levels of each window; ties go to the
    smaller level."""
    ranked = topk.top_n_per_group(counts, ["window_end"],
                                  [F.col("n").desc(), F.col("vc").asc()], top)
    return ranked.select("window_end", F.col("rank").cast("int"), "vc", "n")


def topn_levels_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most frequent levels across all sensors in each 10-second
    event-time window sliding by 5 seconds, every reading counted once."""
    readings = distinct_readings(spark, data_dir, ["seq", "ts", "vc"],
                                 F.col("vc").isNotNull())
    return rank_levels(level_counts_per_window(readings))


TOPN_LEVELS_PER_WINDOW_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, vc FROM sensor_readings WHERE vc IS NOT NULL),
w AS (SELECT vc, ts - (ts % 5 + 5) % 5 AS s FROM r
      UNION ALL SELECT vc, ts - (ts % 5 + 5) % 5 - 5 FROM r),
c AS (SELECT s + 10 AS window_end, vc, count(*) AS n FROM w GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY n DESC, vc) AS rank FROM c)
SELECT window_end, CAST(rank AS INT) AS rank, vc, n FROM k WHERE rank <= 2
"""
