"""Watermarks, late data and event-time timers over the arrival log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import lateness, prefix
from tidewater.plans.topn import rank_levels
from tidewater.session import scratch_path
from tidewater.sources import tables

WINDOW = 10
DELAY = 3
LATENESS = 2


def _readings_with_prior(spark: SparkSession, data_dir: str,
                         columns=("seq", "id", "ts", "vc")) -> DataFrame:
    """All readings once per ``seq`` with the prior maximum event time."""
    r = tables.readings(spark, data_dir).select(*columns)
    return lateness.with_prior_max(r, dedup_on=["seq"])


def lateness_audit(spark: SparkSession, data_dir: str, delay: int = DELAY) -> DataFrame:
    """Every reading with the watermark it met and its out-of-order / late flags."""
    r = tables.readings(spark, data_dir).select("seq", "ts")
    return lateness.audit(r, delay, dedup_on=["seq"]).select(
        "seq", "ts", "prior_max_ts", "watermark_ms", "out_of_order", "late")


_PRIOR_SQL = """(SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  AS m FROM (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings))"""

LATENESS_AUDIT_SQL = f"""
SELECT seq, ts, m AS prior_max_ts, m * 1000 - 3001 AS watermark_ms,
       coalesce(ts < m, false) AS out_of_order, coalesce(ts * 1000 <= m * 1000 - 3001, false) AS late
FROM {_PRIOR_SQL}
"""


def watermark_windows(spark: SparkSession, data_dir: str, delay: int, size: int = WINDOW):
    """``(windows, dropped)``: per sensor window counts of readings that arrived
    before their window fired, and the number of readings dropped as late."""
    s = lateness.window_status(_readings_with_prior(spark, data_dir), size, delay)
    kept = s.where((F.col("status") == "on_time") & F.col("id").isNotNull()
                   & F.col("vc").isNotNull())
    out = (kept.groupBy("id", "window_start")
           .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("long")).alias("sum_vc"))
           .select("id", "window_start", (F.col("window_start") + size).alias("window_end"),
                   "n", "sum_vc"))
    dropped = s.where(F.col("status") != "on_time").agg(F.count(F.lit(1)).alias("dropped"))
    return out, dropped


def store_watermark_windows(spark: SparkSession, data_dir: str, out: str, delay: int = DELAY,
                            size: int = WINDOW) -> DataFrame:
    """Write each sensor's windows and their dropped readings to ``out`` in one pass.

    Returns the stored table ``(id, window_start, window_end, n, sum_vc,
    dropped)``.  ``dropped`` counts the readings that came after the window
    had fired; a window may have nothing else.
    """
    s = lateness.window_status(_readings_with_prior(spark, data_dir), size, delay)
    on_time = F.col("status") == "on_time"
    level = F.when(on_time & F.col("id").isNotNull(), F.col("vc").cast("long"))
    (s.groupBy("id", "window_start")
     .agg(F.count(level).alias("n"), F.sum(level).alias("sum_vc"),
          F.count(F.when(~on_time, 1)).alias("dropped"))
     .withColumn("window_end", F.col("window_start") + size).write.parquet(out))
    return spark.read.schema("id string, window_start bigint, window_end bigint, n bigint, "
                             "sum_vc bigint, dropped bigint").parquet(out)


def watermark_windows_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-second windows per sensor closed by a watermark 3 s behind the
    largest event time; readings arriving after their window fired are dropped
    and counted (see :func:`store_watermark_windows`)."""
    stored = store_watermark_windows(spark, data_dir, scratch_path(spark, "watermark-windows"))
    return stored.where("n > 0").drop("dropped")


def watermark_windows_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the bounded form with no delay: time is assumed ordered."""
    return watermark_windows(spark, data_dir, 0)[0]


def _watermark_sql(delay: int) -> str:
    return f"""
SELECT id, ts - ((ts % 10) + 10) % 10 AS window_start, ts - ((ts % 10) + 10) % 10 + 10 AS window_end,
       count(*) AS n, sum(vc)::BIGINT AS sum_vc
FROM {_PRIOR_SQL}
WHERE id IS NOT NULL AND vc IS NOT NULL
  AND (m IS NULL OR m < ts - ((ts % 10) + 10) % 10 + 10 + {delay})
GROUP BY 1, 2, 3
"""


WATERMARK_WINDOWS_BOUNDED_SQL = _watermark_sql(DELAY)
WATERMARK_WINDOWS_MONOTONIC_SQL = _watermark_sql(0)


def store_late_output(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the readings once, late and other ones apart, and the windows of the others.

    Returns ``(windows, late)`` as stored in ``out``.
    """
    s = lateness.window_status(_readings_with_prior(spark, data_dir), WINDOW, DELAY, LATENESS)
    (s.where(F.col("id").isNotNull() & F.col("vc").isNotNull())
     .select("seq", "id", "ts", "vc", "window_start", (F.col("status") == "closed").alias("late"))
     .write.partitionBy("late").parquet(f"{out}/readings"))
    routed = spark.read.schema("seq bigint, id string, ts bigint, vc int, window_start bigint, "
                               "late boolean").parquet(f"{out}/readings")
    (routed.where("NOT late").groupBy("id", "window_start")
     .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("long")).alias("sum_vc"))
     .write.parquet(f"{out}/windows"))
    windows = spark.read.schema("id string, window_start bigint, n bigint, sum_vc bigint").parquet(f"{out}/windows")
    return windows, routed.where("late").drop("late")


def window_late_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrived after their 10-second window closed (3 s delay,
    2 s allowed lateness), routed to their own output; the others are
    aggregated into the main one."""
    return store_late_output(spark, data_dir, scratch_path(spark, "late-output"))[1]


WINDOW_LATE_OUTPUT_SQL = f"""
SELECT seq, id, ts, vc, ts - ((ts % 10) + 10) % 10 AS window_start FROM {_PRIOR_SQL}
WHERE id IS NOT NULL AND vc IS NOT NULL AND m >= ts - ((ts % 10) + 10) % 10 + 10 + 5
"""


def window_allowed_lateness(spark: SparkSession, data_dir: str, size: int = WINDOW,
                            delay: int = DELAY, allowed: int = LATENESS) -> DataFrame:
    """Per sensor windows that fire at the watermark and re-emit a corrected
    result for each reading arriving within the allowed lateness.

    Version 0 is the firing (when the window then holds readings); each late
    reading adds one version, in arrival order, with totals over everything
    the window has received so far.
    """
    s = lateness.window_status(_readings_with_prior(spark, data_dir), size, delay, allowed)
    s = s.where(F.col("id").isNotNull() & F.col("vc").isNotNull())
    fired = (s.where(F.col("status") == "on_time").groupBy("id", "window_start")
             .agg(F.count(F.lit(1)).alias("on_n"), F.sum(F.col("vc").cast("long")).alias("on_sum")))
    w = Window.partitionBy("id", "window_start").orderBy("seq")
    revisions = (s.where(F.col("status") == "revision")
                 .withColumn("i", F.row_number().over(w))
                 .withColumn("rsum", F.sum(F.col("vc").cast("long")).over(
                     w.rowsBetween(Window.unboundedPreceding, 0))))
    rev = revisions.join(fired, ["id", "window_start"], "left")
    base_n = F.coalesce(F.col("on_n"), F.lit(0))
    rev_out = rev.select(
        "id", "window_start",
        (F.col("i") - 1 + F.when(base_n > 0, 1).otherwise(0)).cast("int").alias("version"),
        (base_n + F.col("i")).alias("n"),
        (F.coalesce(F.col("on_sum"), F.lit(0)) + F.col("rsum")).alias("sum_vc"))
    fire_out = fired.select("id", "window_start", F.lit(0).alias("version"),
                            F.col("on_n").alias("n"), F.col("on_sum").alias("sum_vc"))
    return fire_out.unionByName(rev_out)


WINDOW_ALLOWED_LATENESS_SQL = f"""
WITH s AS (SELECT *, ts - ((ts % 10) + 10) % 10 AS window_start,
  CASE WHEN m IS NULL OR m < ts - ((ts % 10) + 10) % 10 + 13 THEN 'on_time'
       WHEN m < ts - ((ts % 10) + 10) % 10 + 15 THEN 'revision' ELSE 'closed' END AS status
  FROM {_PRIOR_SQL} WHERE id IS NOT NULL AND vc IS NOT NULL),
f AS (SELECT id, window_start, count(*) AS on_n, sum(vc)::BIGINT AS on_sum FROM s
      WHERE status = 'on_time' GROUP BY 1, 2),
r AS (SELECT id, window_start, row_number() OVER w AS i, sum(vc) OVER w AS rsum
      FROM s WHERE status = 'revision'
      WINDOW w AS (PARTITION BY id, window_start ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT id, window_start, 0 AS version, on_n AS n, on_sum AS sum_vc FROM f
UNION ALL
SELECT r.id, r.window_start, CAST(i - 1 + CASE WHEN coalesce(on_n, 0) > 0 THEN 1 ELSE 0 END AS INT),
       coalesce(on_n, 0) + i, (coalesce(on_sum, 0) + rsum)::BIGINT
FROM r LEFT JOIN f USING (id, window_start)
"""


def event_time_deadline_alerts(spark: SparkSession, data_dir: str, after: int = 5,
                               delay: int = DELAY) -> DataFrame:
    """One alert per sensor deadline ``ts + after``, raised after the first row
    at which the watermark (``delay`` seconds behind, less 1 ms) passes it.

    The watermark passes deadline ``d`` once the largest event time reaches
    ``d + delay + 1``; the first such row is the earliest-arriving row with
    that event time, looked up for all deadlines in one scan.
    """
    r = tables.readings(spark, data_dir).select("seq", "id", "ts")
    deadlines = (r.where(F.col("id").isNotNull())
                 .groupBy("id", (F.col("ts") + after).alias("deadline"))
                 .agg(F.min("seq").alias("set_at")))
    q = deadlines.withColumn("_reach", F.col("deadline") + delay + 1)
    found = lateness.first_order_at_or_above(r, q, "ts", "seq", "_reach", "_first")
    fired = F.when(F.col("_first").isNotNull(), F.greatest("set_at", "_first"))
    return found.select("id", "deadline", fired.alias("fired_after_seq"))


EVENT_TIME_DEADLINE_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT seq, id, ts FROM sensor_readings),
d AS (SELECT id, ts + 5 AS deadline, min(seq) AS s0 FROM r WHERE id IS NOT NULL GROUP BY 1, 2),
m AS (SELECT seq, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mx FROM r)
SELECT id, deadline, (SELECT min(seq) FROM m WHERE m.seq >= d.s0 AND m.mx >= d.deadline + 4)
  AS fired_after_seq
FROM d
"""


def watermarked_topn_levels(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 5,
                            delay: int = DELAY) -> DataFrame:
    """Top-2 levels per sliding window with the watermark of a live stream:
    a reading counts in a window only if the window had not yet fired when it
    arrived; all windows close at the end of input."""
    r = _readings_with_prior(spark, data_dir, ("seq", "ts", "vc")).where(F.col("vc").isNotNull())
    starts = F.sequence(F.col("ts") - F.pmod("ts", F.lit(slide)) - (size - slide),
                        F.col("ts") - F.pmod("ts", F.lit(slide)), F.lit(slide).cast("long"))
    w = r.withColumn("window_start", F.explode(starts))
    end = F.col("window_start") + size
    w = w.where(F.col("prior_max_ts").isNull() | (F.col("prior_max_ts") < end + delay))
    counts = (w.groupBy("window_start", "vc").agg(F.count(F.lit(1)).alias("n"))
              .select((F.col("window_start") + size).alias("window_end"), "vc", "n"))
    return rank_levels(counts)


WATERMARKED_TOPN_LEVELS_SQL = f"""
WITH r AS (SELECT * FROM {_PRIOR_SQL} WHERE vc IS NOT NULL),
w AS (SELECT vc, ts - ((ts % 5) + 5) % 5 - 5 * k + 10 AS window_end, m FROM r, range(2) t(k)),
c AS (SELECT window_end, vc, count(*) AS n FROM w WHERE m IS NULL OR m < window_end + 3 GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY n DESC, vc) AS rank FROM c)
SELECT window_end, CAST(rank AS INT) AS rank, vc, n FROM k WHERE rank <= 2
"""


def idle_source_report(spark: SparkSession, data_dir: str, idle_seconds: int = 5) -> DataFrame:
    """Silent spans of each topic partition: consecutive records (by offset)
    whose arrival times are ``idle_seconds`` or more apart."""
    f = tables.feed(spark, data_dir).select("offset", "partition", "ingest_time")
    out = prefix.running(f, ["partition"], ["offset"],
                         {"_prev": prefix.fold_last("offset", "ingest_time")},
                         inclusive=False, dedup_on=["offset"])
    gap = F.unix_micros("ingest_time") - F.unix_micros(F.col("_prev.v"))
    return (out.where(gap >= idle_seconds * 1_000_000)
            .select("partition", F.col("_prev.v").alias("silent_from"),
                    F.col("ingest_time").alias("silent_to"), gap.alias("gap_us")))


IDLE_SOURCE_REPORT_SQL = """
WITH f AS (SELECT DISTINCT "offset", "partition", ingest_time FROM sensor_feed),
l AS (SELECT "partition", lag(ingest_time) OVER (PARTITION BY "partition" ORDER BY "offset") AS p,
             ingest_time FROM f)
SELECT "partition", p AS silent_from, ingest_time AS silent_to,
       epoch_us(ingest_time) - epoch_us(p) AS gap_us
FROM l WHERE epoch_us(ingest_time) - epoch_us(p) >= 5000000
"""


def late_readings_per_hour(spark: SparkSession, data_dir: str, delay: int = DELAY) -> DataFrame:
    """Hourly data-quality view of event-time progress: per event hour, the
    readings, how many arrived out of order and how many were late for a
    watermark ``delay`` seconds behind."""
    audited = lateness_audit(spark, data_dir, delay)
    return (audited.groupBy((F.col("ts") - F.pmod("ts", F.lit(3600))).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("out_of_order"), 1)).alias("out_of_order"),
                 F.count(F.when(F.col("late"), 1)).alias("late")))


LATE_READINGS_PER_HOUR_SQL = f"""
SELECT ts - ((ts % 3600) + 3600) % 3600 AS hour_start, count(*) AS readings,
       count(*) FILTER (WHERE ts < m) AS out_of_order, count(*) FILTER (WHERE ts < m - 3) AS late
FROM {_PRIOR_SQL} GROUP BY 1
"""
