"""Per-sensor time, session and count windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import prefix, windows
from tidewater.plans._common import distinct_readings, kept
from tidewater.sources import tables

_KEPT_SQL = "(SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE id IS NOT NULL AND vc IS NOT NULL)"


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_readings(spark, data_dir, ["seq", "id", "ts", "vc"], kept())


def _kept_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept readings with repeated deliveries still in; the blocked scans
    remove them inside their own shuffle."""
    return tables.readings(spark, data_dir).where(kept()).select("seq", "id", "ts", "vc")


def tumbling_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings and level total in 10-second tumbling windows."""
    w = windows.window_sums(_kept(spark, data_dir), ["id"], "ts", "vc", 10)
    return w.select("id", "window_start", "window_end", "n", "sum_vc")


TUMBLING_WINDOW_STATS_SQL = f"""
SELECT id, ts - ((ts % 10) + 10) % 10 AS window_start,
       ts - ((ts % 10) + 10) % 10 + 10 AS window_end, count(*) AS n, sum(vc)::BIGINT AS sum_vc
FROM {_KEPT_SQL} GROUP BY 1, 2, 3
"""


def sliding_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings and level total in 10-second windows sliding by 2."""
    r = _kept_raw(spark, data_dir)
    # each reading counts in five windows, so tasks are sized by readings
    once = tables.once_per(prefix.dealt(r, r.count(), "seq"), "seq")
    w = windows.window_sums(once, ["id"], "ts", "vc", 10, 2)
    return w.select("id", "window_start", "window_end", "n", "sum_vc")


SLIDING_WINDOW_SUMS_SQL = f"""
WITH r AS {_KEPT_SQL},
w AS (SELECT id, vc, ts - ((ts % 2) + 2) % 2 - 2 * k AS window_start
      FROM r, range(5) t(k))
SELECT id, window_start, window_start + 10 AS window_end, count(*) AS n, sum(vc)::BIGINT AS sum_vc
FROM w GROUP BY 1, 2
"""


def all_sensor_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Across all sensors: readings, level total and peak per 10-second window;
    readings without id or level are counted too."""
    r = distinct_readings(spark, data_dir, ["seq", "ts", "vc"])
    return (windows.with_tumbling(r, "ts", 10)
            .groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("long")).alias("sum_vc"),
                 F.max("vc").alias("max_vc"))
            .select("window_start", (F.col("window_start") + 10).alias("window_end"),
                    "n", "sum_vc", "max_vc"))


ALL_SENSOR_WINDOW_COUNTS_SQL = """
SELECT ts - ((ts % 10) + 10) % 10 AS window_start, ts - ((ts % 10) + 10) % 10 + 10 AS window_end,
       count(*) AS n, sum(vc)::BIGINT AS sum_vc, max(vc) AS max_vc
FROM (SELECT DISTINCT seq, ts, vc FROM sensor_readings) GROUP BY 1, 2
"""


def window_reduce_last_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 10-second window: the time of the last-arrived reading
    and the level total (an incremental reduce, no buffering)."""
    w = windows.with_tumbling(_kept(spark, data_dir), "ts", 10)
    return (w.groupBy("id", "window_start")
            .agg(F.max_by("ts", "seq").alias("last_ts"),
                 F.sum(F.col("vc").cast("long")).alias("sum_vc")))


WINDOW_REDUCE_LAST_TS_SQL = f"""
SELECT id, ts - ((ts % 10) + 10) % 10 AS window_start, arg_max(ts, seq) AS last_ts,
       sum(vc)::BIGINT AS sum_vc
FROM {_KEPT_SQL} GROUP BY 1, 2
"""


def window_collect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 10-second window: bounds, count and the readings in
    arrival order.  A window holds at most the readings of ten seconds."""
    w = windows.with_tumbling(_kept(spark, data_dir), "ts", 10)
    return (w.groupBy("id", "window_start")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sort_array(F.collect_list(F.struct("seq", "ts", "vc"))).alias("readings"))
            .select("id", "window_start", (F.col("window_start") + 10).alias("window_end"),
                    "n", "readings"))


WINDOW_COLLECT_ROWS_SQL = f"""
SELECT id, ts - ((ts % 10) + 10) % 10 AS window_start, ts - ((ts % 10) + 10) % 10 + 10 AS window_end,
       count(*) AS n, list({{'seq': seq, 'ts': ts, 'vc': vc}} ORDER BY seq) AS readings
FROM {_KEPT_SQL} GROUP BY 1, 2, 3
"""


def session_windows(spark: SparkSession, data_dir: str, gap: int = 5) -> DataFrame:
    """Per sensor sessions: each reading opens ``[ts, ts + gap)`` and touching
    or overlapping intervals merge."""
    s = windows.session_totals(_kept_raw(spark, data_dir), ["id"], "ts", F.col("ts") + gap,
                               dedup_on=["seq"])
    return s.select("id", "session_start", "session_end", "n", "sum_vc")


def _sessions_sql(end: str, where: str = "") -> str:
    return f"""
WITH r AS (SELECT *, {end} AS e FROM {_KEPT_SQL} {where}),
p AS (SELECT *, max(e) OVER (PARTITION BY id ORDER BY ts, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM r),
g AS (SELECT *, max(CASE WHEN pe IS NULL OR ts > pe THEN ts END) OVER (PARTITION BY id ORDER BY ts, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start FROM p)
SELECT id, session_start, max(e) AS session_end, count(*) AS n, sum(vc)::BIGINT AS sum_vc
FROM g GROUP BY 1, 2
"""


SESSION_WINDOWS_SQL = _sessions_sql("ts + 5")


def dynamic_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor sessions whose gap comes from each reading: ``vc`` seconds.
    Readings with a level of 0 or below open no interval and are skipped."""
    r = _kept_raw(spark, data_dir).where(F.col("vc") > 0)
    s = windows.session_totals(r, ["id"], "ts", F.col("ts") + F.col("vc"), dedup_on=["seq"])
    return s.select("id", "session_start", "session_end", "n", "sum_vc")


DYNAMIC_GAP_SESSIONS_SQL = _sessions_sql("ts + vc", "WHERE vc > 0")


def _numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.numbered(_kept_raw(spark, data_dir), ["id"], ["seq"], dedup_on=["seq"])


def count_window_tumbling(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Every five consecutive readings of a sensor in arrival order; an
    incomplete tail is not emitted."""
    g = windows.count_tumbling(_numbered(spark, data_dir), ["id"], size)
    return g.select("id", "window_no", "first_seq", "last_seq", "n", "sum_vc")


COUNT_WINDOW_TUMBLING_SQL = f"""
WITH k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS k FROM {_KEPT_SQL})
SELECT id, (k - 1) // 5 + 1 AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       count(*) AS n, sum(vc)::BIGINT AS sum_vc
FROM k GROUP BY 1, 2 HAVING count(*) = 5
"""


def count_window_sliding(spark: SparkSession, data_dir: str, size: int = 5,
                         slide: int = 2) -> DataFrame:
    """At every second reading of a sensor, the last five readings."""
    g = windows.count_sliding(_numbered(spark, data_dir), ["id"], size, slide)
    return g.select("id", "last_seq", "n", "sum_vc")


COUNT_WINDOW_SLIDING_SQL = f"""
WITH k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS k FROM {_KEPT_SQL}),
f AS (SELECT id, seq AS last_seq,
        count(*) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS n,
        sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s, k
      FROM k)
SELECT id, last_seq, n, s::BIGINT AS sum_vc FROM f WHERE k % 2 = 0
"""
