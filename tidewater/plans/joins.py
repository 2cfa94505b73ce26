"""Joins of level readings with registrations and with flow readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import joins, prefix
from tidewater.plans._common import distinct_flows, distinct_readings, kept
from tidewater.session import scratch_path
from tidewater.sources import tables

_PAIR_COLUMNS = ["level_seq", "flow_seq", "id", "level_ts", "flow_ts", "vc", "n"]


def join_registry_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading paired with every registration of its sensor.

    Spark broadcasts the registrations if their size in bytes allows it, and
    otherwise splits the readings of busy sensors."""
    r = distinct_readings(spark, data_dir, ["seq", "id", "vc"], F.col("id").isNotNull())
    reg = tables.registry(spark, data_dir).select("reg_id", "id", "station")
    return r.join(reg, "id").select("seq", "reg_id", "id", "vc", "station")


JOIN_REGISTRY_FULL_SQL = """
SELECT r.seq, g.reg_id, r.id, r.vc, g.station
FROM (SELECT DISTINCT seq, id, vc FROM sensor_readings WHERE id IS NOT NULL) r
JOIN sensor_registry g ON r.id = g.id
"""


def _level(readings: DataFrame) -> DataFrame:
    return (readings.where(F.col("id").isNotNull())
            .select(F.col("seq").alias("level_seq"), "id", F.col("ts").alias("level_ts"), "vc"))


def _flow(flows: DataFrame) -> DataFrame:
    return (flows.where(F.col("id").isNotNull())
            .select(F.col("seq").alias("flow_seq"), "id", F.col("ts").alias("flow_ts"), "n"))


def window_pairs(readings: DataFrame, flows: DataFrame, size: int = 5, repeats: bool = True) -> DataFrame:
    """Level and flow readings of one sensor in the same window of ``size`` seconds.

    Without ``repeats``, no delivery is repeated in the input."""
    out = joins.window_join(_level(readings), _flow(flows), "id", "level_ts", "flow_ts", size,
                            left_dedup=["level_seq"] if repeats else None,
                              right_dedup=["flow_seq"] if repeats else None)
    return out.select("level_seq", "flow_seq", "id", "window_start", "level_ts", "flow_ts",
                      "vc", "n")


def window_join_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level and flow readings of one sensor in the same 5-second window."""
    return window_pairs(tables.readings(spark, data_dir), tables.flows(spark, data_dir))


WINDOW_JOIN_FLOW_SQL = """
WITH l AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE id IS NOT NULL),
f AS (SELECT DISTINCT seq, id, ts, n FROM flow_readings WHERE id IS NOT NULL)
SELECT l.seq AS level_seq, f.seq AS flow_seq, l.id, l.ts - ((l.ts % 5) + 5) % 5 AS window_start,
       l.ts AS level_ts, f.ts AS flow_ts, l.vc, f.n
FROM l JOIN f ON l.id = f.id AND l.ts - ((l.ts % 5) + 5) % 5 = f.ts - ((f.ts % 5) + 5) % 5
"""


def near_pairs(readings: DataFrame, flows: DataFrame, lower: int = -2, upper: int = 2,
               repeats: bool = True) -> DataFrame:
    """Each level reading with the same sensor's flow readings from ``lower`` to
    ``upper`` seconds after it.  Without ``repeats``, no delivery is repeated in the input."""
    out = joins.interval_join(_level(readings), _flow(flows), "id", "level_ts", "flow_ts", lower, upper,
                              left_dedup=["level_seq"] if repeats else None,
                              right_dedup=["flow_seq"] if repeats else None)
    return out.select(*_PAIR_COLUMNS)


def interval_join_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each level reading with the same sensor's flow readings within 2 s."""
    return near_pairs(tables.readings(spark, data_dir), tables.flows(spark, data_dir))


INTERVAL_JOIN_FLOW_SQL = """
WITH l AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE id IS NOT NULL),
f AS (SELECT DISTINCT seq, id, ts, n FROM flow_readings WHERE id IS NOT NULL)
SELECT l.seq AS level_seq, f.seq AS flow_seq, l.id, l.ts AS level_ts, f.ts AS flow_ts, l.vc, f.n
FROM l JOIN f ON l.id = f.id AND f.ts BETWEEN l.ts - 2 AND l.ts + 2
"""


def mark_late_sides(rows: DataFrame, delay: int, latest_level: int | None = None,
                    latest_flow: int | None = None) -> DataFrame:
    """Rows of both streams in one arrival order, each marked ``late`` or not.

    For a row, the largest level (``side`` left) and flow event times among
    earlier rows give the two input watermarks; the join's ``watermark`` is
    their minimum less the delay, and exists once both inputs have a row.  A
    global blocked prefix scan computes both maxima, from ``latest_level`` and
    ``latest_flow`` on if given.
    """
    scanned = prefix.running(
        rows, [], ["seq"],
        {"_ml": prefix.fold_max(F.when(F.col("side") == "left", F.col("ts"))),
         "_mr": prefix.fold_max(F.when(F.col("side") == "right", F.col("ts")))},
        inclusive=False, dedup_on=["seq"])
    level = F.greatest("_ml", F.lit(latest_level).cast("long"))
    flow = F.greatest("_mr", F.lit(latest_flow).cast("long"))
    wm = F.when(level.isNotNull() & flow.isNotNull(), F.least(level, flow) - F.lit(delay))
    return (scanned.withColumn("watermark", wm)
            .withColumn("late", F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False)))
            .drop("_ml", "_mr"))


def late_marked_sides(spark: SparkSession, data_dir: str, delay: int = 3) -> DataFrame:
    """Both stored streams in one arrival order (see :func:`mark_late_sides`)."""
    level = tables.readings(spark, data_dir).select(
        "seq", "id", "ts", F.col("vc").alias("value"), F.lit("left").alias("side"))
    flow = tables.flows(spark, data_dir).select(
        "seq", "id", "ts", F.col("n").alias("value"), F.lit("right").alias("side"))
    return mark_late_sides(level.unionByName(flow), delay)


def interval_join_with_late_outputs(spark: SparkSession, data_dir: str, out: str, lower: int = -2,
                                    upper: int = 2, delay: int = 3):
    """``(pairs, late_level, late_flow)``: the interval join of on-time rows
    and the two side outputs of late rows (null ids are left out of all three).

    The marked rows are written to ``out`` once, each side's late rows in a
    folder of their own, and the join reads the rest from there.
    """
    (late_marked_sides(spark, data_dir, delay).where(F.col("id").isNotNull())
     .select("seq", "id", "ts", "value", "watermark", "late", "side")
     .write.partitionBy("late", "side").parquet(out))
    marked = spark.read.schema("seq bigint, id string, ts bigint, value int, watermark bigint, "
                               "late boolean, side string").parquet(out)
    on_time, late = marked.where("NOT late"), marked.where("late")
    level = on_time.where("side = 'left'").select(
        F.col("seq").alias("level_seq"), "id", F.col("ts").alias("level_ts"), F.col("value").alias("vc"))
    flow = on_time.where("side = 'right'").select(
        F.col("seq").alias("flow_seq"), "id", F.col("ts").alias("flow_ts"), F.col("value").alias("n"))
    pairs = joins.interval_join(level, flow, "id", "level_ts", "flow_ts", lower, upper)
    late_level = late.where("side = 'left'").select("seq", "id", "ts", F.col("value").alias("vc"), "watermark")
    late_flow = late.where("side = 'right'").select("seq", "id", "ts", F.col("value").alias("n"), "watermark")
    return pairs.select(*_PAIR_COLUMNS), late_level, late_flow


def interval_join_with_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval join of level and flow readings that diverts late rows."""
    return interval_join_with_late_outputs(spark, data_dir, scratch_path(spark, "late-join"))[0]


INTERVAL_JOIN_WITH_LATE_SQL = """
WITH u AS (SELECT DISTINCT seq, id, ts, vc AS value, 'L' AS side FROM sensor_readings
           UNION ALL SELECT DISTINCT seq, id, ts, n, 'R' FROM flow_readings),
m AS (SELECT *, max(CASE WHEN side = 'L' THEN ts END) OVER w AS ml,
                max(CASE WHEN side = 'R' THEN ts END) OVER w AS mr
      FROM u WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
k AS (SELECT * FROM m WHERE id IS NOT NULL
      AND NOT coalesce(ts < least(ml, mr) - 3, false))
SELECT l.seq AS level_seq, f.seq AS flow_seq, l.id, l.ts AS level_ts, f.ts AS flow_ts,
       l.value AS vc, f.value AS n
FROM k l JOIN k f ON l.side = 'L' AND f.side = 'R' AND l.id = f.id
 AND f.ts BETWEEN l.ts - 2 AND l.ts + 2
"""


def sensor_registry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors seen on only one side: ids that report but have no
    registration (``unregistered``) and registered ids that never report
    (``silent``), with their reading and registration counts.  Both sides are
    reduced to one row per id before the full outer join."""
    seen = (distinct_readings(spark, data_dir, ["seq", "id"], F.col("id").isNotNull())
            .groupBy("id").agg(F.count(F.lit(1)).alias("readings")))
    registered = (tables.registry(spark, data_dir).groupBy("id")
                  .agg(F.count(F.lit(1)).alias("registrations")))
    both = seen.join(registered, "id", "full_outer")
    status = F.when(F.col("registrations").isNull(), "unregistered").otherwise("silent")
    return (both.where(F.col("readings").isNull() | F.col("registrations").isNull())
            .select("id", status.alias("status"),
                    F.coalesce("readings", F.lit(0)).alias("readings"),
                    F.coalesce("registrations", F.lit(0)).alias("registrations")))


SENSOR_REGISTRY_GAPS_SQL = """
WITH s AS (SELECT id, count(*) AS readings FROM (SELECT DISTINCT seq, id FROM sensor_readings
           WHERE id IS NOT NULL) GROUP BY id),
g AS (SELECT id, count(*) AS registrations FROM sensor_registry GROUP BY id)
SELECT coalesce(s.id, g.id) AS id,
       CASE WHEN g.registrations IS NULL THEN 'unregistered' ELSE 'silent' END AS status,
       coalesce(s.readings, 0) AS readings, coalesce(g.registrations, 0) AS registrations
FROM s FULL OUTER JOIN g ON s.id = g.id
WHERE s.readings IS NULL OR g.registrations IS NULL
"""


def flow_by_level(spark: SparkSession, data_dir: str, reach: int = 2) -> DataFrame:
    """Rating table of each sensor: the flow measured within ``reach`` seconds of
    each water level.

    Readings of the same second are added up before the join, so the pairs
    themselves, many for a busy sensor, are counted and never listed.
    """
    levels = (distinct_readings(spark, data_dir, ["seq", "id", "ts", "vc"], kept())
              .groupBy("id", F.col("ts").alias("level_ts"), "vc").agg(F.count(F.lit(1)).alias("levels")))
    flows = (distinct_flows(spark, data_dir, ["seq", "id", "ts", "n"], F.col("id").isNotNull() & F.col("n").isNotNull())
             .groupBy("id", F.col("ts").alias("flow_ts"))
             .agg(F.count(F.lit(1)).alias("flows"), F.sum(F.col("n").cast("long")).alias("total"),
                  F.min("n").alias("least"), F.max("n").alias("most")))
    near = joins.interval_join(levels, flows, "id", "level_ts", "flow_ts", -reach, reach)
    count = F.sum(F.col("levels") * F.col("flows"))
    return near.groupBy("id", "vc").agg(
        count.alias("pairs"), F.min("least").alias("min_n"), F.max("most").alias("max_n"),
        (F.sum(F.col("levels") * F.col("total")) / count).alias("avg_n"))


FLOW_BY_LEVEL_SQL = f"""
SELECT id, vc, count(*) AS pairs, min(n) AS min_n, max(n) AS max_n, avg(n) AS avg_n
FROM ({INTERVAL_JOIN_FLOW_SQL}) WHERE vc IS NOT NULL AND n IS NOT NULL GROUP BY id, vc
"""
