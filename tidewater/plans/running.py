"""Per-sensor running aggregates and stateful alerts in arrival order.

Every job here orders a sensor's readings by ``seq`` and runs on the blocked
prefix scan, which removes repeated deliveries inside its own shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import prefix
from tidewater.operators.running import running_top_k
from tidewater.plans._common import distinct_readings, kept
from tidewater.sources import tables

_KEPT_SQL = ("(SELECT DISTINCT seq, id, ts, vc, arrival_time FROM sensor_readings "
             "WHERE id IS NOT NULL AND vc IS NOT NULL)")
_RUN = "PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_BEFORE = "PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def sensor_blocks(spark: SparkSession, data_dir: str,
                  columns: tuple[str, ...] = ("seq", "id", "ts", "vc")) -> prefix.Blocked:
    """Kept readings cut into per-sensor arrival blocks, once per ``seq``."""
    r = tables.readings(spark, data_dir).where(kept()).select(*columns)
    return prefix.block(r, ["id"], ["seq"], dedup_on=["seq"])


def running_sum_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running level total per sensor after each reading."""
    b = prefix.scan(sensor_blocks(spark, data_dir),
                    {"total": prefix.fold_sum(F.col("vc").cast("long"))})
    return b.to_df().select("seq", "id", "total")


RUNNING_SUM_LEVEL_SQL = f"SELECT seq, id, sum(vc) OVER ({_RUN})::BIGINT AS total FROM {_KEPT_SQL}"


def running_min_max_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest level so far; ``first_ts`` kept from the first reading."""
    b = prefix.scan(sensor_blocks(spark, data_dir), {
        "_first": prefix.fold_min(F.struct("seq", "ts")),
        "min_vc": prefix.fold_min("vc"), "max_vc": prefix.fold_max("vc")})
    return b.to_df().select("seq", "id", F.col("_first.ts").alias("first_ts"),
                            "min_vc", "max_vc")


RUNNING_MIN_MAX_LEVEL_SQL = f"""
SELECT seq, id, first_value(ts) OVER ({_RUN}) AS first_ts, min(vc) OVER ({_RUN}) AS min_vc,
       max(vc) OVER ({_RUN}) AS max_vc FROM {_KEPT_SQL}
"""


def running_max_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole reading holding the highest level so far; the earliest wins ties."""
    best = F.struct(F.col("vc").alias("vc"), (-F.col("seq")).alias("neg_seq"),
                    F.col("seq").alias("seq"), F.col("ts").alias("ts"))
    b = prefix.scan(sensor_blocks(spark, data_dir), {"_best": prefix.fold_max(best)})
    return b.to_df().select("seq", "id", F.col("_best.seq").alias("max_seq"),
                            F.col("_best.ts").alias("max_ts"), F.col("_best.vc").alias("max_vc"))


RUNNING_MAX_BY_LEVEL_SQL = f"""
WITH m AS (SELECT seq, id, max({{'vc': vc, 'neg_seq': -seq, 'seq': seq, 'ts': ts}}) OVER ({_RUN}) AS b
           FROM {_KEPT_SQL})
SELECT seq, id, b.seq AS max_seq, b.ts AS max_ts, b.vc AS max_vc FROM m
"""


def running_reduce_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """A running fold keeping the first reading's time and adding up levels."""
    b = prefix.scan(sensor_blocks(spark, data_dir), {
        "_first": prefix.fold_min(F.struct("seq", "ts")),
        "sum_vc": prefix.fold_sum(F.col("vc").cast("long"))})
    return b.to_df().select("seq", "id", F.col("_first.ts").alias("first_ts"), "sum_vc")


RUNNING_REDUCE_LEVEL_SQL = f"""
SELECT seq, id, first_value(ts) OVER ({_RUN}) AS first_ts, sum(vc) OVER ({_RUN})::BIGINT AS sum_vc
FROM {_KEPT_SQL}
"""


def running_avg_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average level so far per sensor."""
    b = prefix.scan(sensor_blocks(spark, data_dir), {
        "_s": prefix.fold_sum(F.col("vc").cast("long")), "_n": prefix.fold_count()})
    return b.to_df().select("seq", "id", (F.col("_s") / F.col("_n")).alias("avg_vc"))


RUNNING_AVG_LEVEL_SQL = f"SELECT seq, id, avg(vc) OVER ({_RUN}) AS avg_vc FROM {_KEPT_SQL}"


def running_level_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each reading's level has occurred so far for its sensor: the
    sensor's frequency table, kept as one running count per (sensor, level)."""
    r = tables.readings(spark, data_dir).where(kept()).select("seq", "id", "vc")
    out = prefix.running(r, ["id", "vc"], ["seq"], {"n": prefix.fold_count()},
                         dedup_on=["seq"])
    return out.select("seq", "id", "vc", "n")


RUNNING_LEVEL_HISTOGRAM_SQL = f"""
SELECT seq, id, vc, count(*) OVER (PARTITION BY id, vc ORDER BY seq
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM {_KEPT_SQL}
"""


def running_top3_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest levels so far per sensor, highest first."""
    b = sensor_blocks(spark, data_dir, ("seq", "id", "vc"))
    return running_top_k(b, "vc", 3, "top3").select("seq", "id", "top3")


RUNNING_TOP3_LEVELS_SQL = f"""
SELECT seq, id, list_slice(list_sort(list(vc) OVER ({_RUN}), 'DESC'), 1, 3) AS top3
FROM {_KEPT_SQL}
"""


def jump_alerts(spark: SparkSession, data_dir: str, limit: int = 10,
                initial: int | None = 0) -> DataFrame:
    """Readings whose level differs from the sensor's previous one by more
    than ``limit``; the first reading is compared with ``initial``."""
    b = prefix.scan(sensor_blocks(spark, data_dir),
                    {"_prev": prefix.fold_last("seq", "vc")}, inclusive=False)
    prev = F.col("_prev.v")
    if initial is not None:
        prev = F.coalesce(prev, F.lit(initial))
    out = b.to_df().withColumn("prev_vc", prev.cast("int"))
    return (out.where(F.abs(F.col("vc").cast("long") - F.col("prev_vc")) > limit)
            .select("seq", "id", "prev_vc", "vc"))


JUMP_ALERTS_SQL = f"""
SELECT seq, id, prev_vc, vc FROM (
  SELECT seq, id, vc, coalesce(lag(vc) OVER (PARTITION BY id ORDER BY seq), 0) AS prev_vc
  FROM {_KEPT_SQL}) WHERE abs(vc - prev_vc) > 10
"""


def ttl_last_high_level(spark: SparkSession, data_dir: str, ttl_seconds: int = 5,
                        high: int = 10) -> DataFrame:
    """The last level above ``high`` still held in a per-sensor value whose
    time-to-live is refreshed by every reading.

    The value dies when a sensor is silent (in arrival time) for the TTL or
    longer, so each silence of that length starts a new run; a reading reports
    the latest high level earlier in its run.
    """
    b = sensor_blocks(spark, data_dir, ("seq", "id", "vc", "arrival_time"))
    b = prefix.scan(b, {"_prev": prefix.fold_last("seq", "arrival_time"),
                        "_high": prefix.fold_last("seq", F.when(F.col("vc") > high, F.col("vc")))},
                    inclusive=False)
    gap = F.unix_micros("arrival_time") - F.unix_micros(F.col("_prev.v"))
    starts = F.col("_prev").isNull() | (gap >= F.lit(ttl_seconds * 1_000_000))
    b.df = b.df.withColumn("_start", F.when(starts, F.col("seq")))
    b = prefix.scan(b, {"_run": prefix.fold_max("_start")})
    held = F.when(F.col("_high.o") >= F.col("_run"), F.col("_high.v"))
    return b.to_df().select("seq", "id", held.cast("int").alias("held"))


TTL_LAST_HIGH_LEVEL_SQL = f"""
WITH p AS (SELECT *, lag(arrival_time) OVER (PARTITION BY id ORDER BY seq) AS pa FROM {_KEPT_SQL}),
r AS (SELECT *, max(CASE WHEN pa IS NULL OR epoch_us(arrival_time) - epoch_us(pa) >= 5000000
                     THEN seq END) OVER ({_RUN}) AS run,
             max(CASE WHEN vc > 10 THEN {{'o': seq, 'v': vc}} END) OVER ({_BEFORE}) AS h
      FROM p)
SELECT seq, id, CASE WHEN h.o >= run THEN h.v END AS held FROM r
"""


def changes(rows: DataFrame, first: Column, total: Column) -> DataFrame:
    """Changelog entries of readings whose sensor's ``total`` includes them:
    ``+I`` for the ``first`` one, then ``-U`` old and ``+U`` new on each change."""
    def entry(op: str, value: Column) -> Column:
        return F.struct(F.lit(op).alias("op"), value.alias("total"))

    entries = (F.when(first, F.array(entry("+I", total)))
               .when(F.col("vc") != 0, F.array(entry("-U", total - F.col("vc")), entry("+U", total))))
    return rows.select("seq", "id", F.explode(entries).alias("_e")).select("seq", "_e.op", "id", "_e.total")


def sum_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of ``SELECT id, SUM(vc) GROUP BY id`` kept current."""
    b = prefix.scan(sensor_blocks(spark, data_dir), {
        "_k": prefix.fold_count(), "_s": prefix.fold_sum(F.col("vc").cast("long"))})
    return changes(b.to_df(), F.col("_k") == 1, F.col("_s"))


SUM_CHANGELOG_SQL = f"""
WITH s AS (SELECT seq, id, vc, count(*) OVER ({_RUN}) AS k, sum(vc) OVER ({_RUN})::BIGINT AS t
           FROM {_KEPT_SQL})
SELECT seq, '+I' AS op, id, t AS total FROM s WHERE k = 1
UNION ALL SELECT seq, '-U', id, t - vc FROM s WHERE k > 1 AND vc <> 0
UNION ALL SELECT seq, '+U', id, t FROM s WHERE k > 1 AND vc <> 0
"""


SHARD_RUNNING_COUNT_SQL = """
SELECT "offset", "partition", count(*) OVER (PARTITION BY "partition" ORDER BY "offset"
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM (SELECT DISTINCT "offset", "partition" FROM sensor_feed)
"""


def above_threshold(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Readings above the global threshold most recently pushed before them
    (0 before the first update), with that ``threshold``.

    Readings and threshold updates share one arrival order, so the two are
    merged into one ordered stream and each reading takes the last threshold
    seen before it: an as-of join written as a global blocked prefix scan, with
    no broadcast of the (unbounded) update stream.
    """
    r = readings.where(F.col("vc").isNotNull()).withColumn("_reading", F.lit(True))
    t = (updates.where(F.col("threshold").isNotNull())
         .select("seq", F.col("threshold").alias("_thr"), F.lit(False).alias("_reading")))
    merged = prefix.running(r.unionByName(t, allowMissingColumns=True), [], ["seq"],
                            {"_last": prefix.fold_last("seq", "_thr")},
                            inclusive=False, dedup_on=["seq"])
    threshold = F.coalesce(F.col("_last.v"), F.lit(0))
    return (merged.where(F.col("_reading"))
            .withColumn("threshold", threshold.cast("int"))
            .where(F.col("vc") > F.col("threshold"))
            .select(*readings.columns, "threshold"))


def dynamic_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings above the global threshold in force when they came."""
    return above_threshold(tables.readings(spark, data_dir).select("seq", "id", "vc"),
                           tables.thresholds(spark, data_dir))


DYNAMIC_THRESHOLD_ALERTS_SQL = """
WITH u AS (SELECT DISTINCT seq, id, vc, NULL::INT AS thr, true AS reading FROM sensor_readings
           WHERE vc IS NOT NULL
           UNION ALL SELECT seq, NULL, NULL, threshold, false FROM level_thresholds
           WHERE threshold IS NOT NULL),
l AS (SELECT *, coalesce(last_value(thr IGNORE NULLS) OVER (ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS threshold FROM u)
SELECT seq, id, vc, threshold::INT AS threshold FROM l WHERE reading AND vc > threshold
"""


def sensor_level_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's frequency table, ``levels``, with what it tells.

    The table is built as a map from level to count.  ``usual`` is the
    commonest level (the lowest of several), ``glitches`` the number of levels
    outside 0 to 250, and ``dry`` how often the level was 0.
    A sensor has at most as many entries as there are levels.
    """
    levels = (distinct_readings(spark, data_dir, ["seq", "id", "vc"], kept())
              .groupBy("id", "vc").agg(F.count(F.lit(1)).alias("n")))
    table = F.map_from_entries(F.sort_array(F.collect_list(F.struct("vc", "n"))))
    entries = F.map_entries("levels")
    usual = F.aggregate(entries, F.lit(None).cast("struct<key:int,value:bigint>"),
                        lambda best, e: F.when(best.isNull() | (e["value"] > best["value"]), e).otherwise(best))
    strange = F.map_filter("levels", lambda vc, n: ~vc.between(0, 250))
    return (levels.groupBy("id").agg(table.alias("levels"))
            .select("id", F.size("levels").alias("distinct_levels"), usual["key"].alias("usual"),
                    F.coalesce(F.try_element_at("levels", F.lit(0)), F.lit(0).cast("long")).alias("dry"),
                    F.aggregate(F.map_values(strange), F.lit(0).cast("long"), lambda a, b: a + b).alias("glitches"),
                    entries.alias("levels")))


SENSOR_LEVEL_PROFILE_SQL = f"""
WITH l AS (SELECT id, vc, count(*) AS n FROM {_KEPT_SQL} GROUP BY 1, 2)
SELECT id, count(*)::INT AS distinct_levels, arg_max(vc, n * 100000 - vc) AS usual,
       coalesce(sum(n) FILTER (WHERE vc = 0), 0)::BIGINT AS dry,
       coalesce(sum(n) FILTER (WHERE vc NOT BETWEEN 0 AND 250), 0)::BIGINT AS glitches,
       list({{'key': vc, 'value': n}} ORDER BY vc) AS levels
FROM l GROUP BY id
"""
