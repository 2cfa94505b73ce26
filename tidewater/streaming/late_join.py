"""An interval join of two live streams under one watermark from both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import joins
from tidewater.plans.joins import mark_late_sides
from tidewater.session import scratch_path
from tidewater.streaming.deliveries import batch_files, both_sides, first_deliveries, read_batches
from tidewater.streaming.runner import run_available, stream_table
from tidewater.streaming.state import State, stored, totals

ROW_SCHEMA = "side string, seq long, id string, ts long, value int"
PAIR_SCHEMA = "level_seq long, flow_seq long, id string, level_ts long, flow_ts long, vc int, n int"


def near_rows(rows: DataFrame, held: DataFrame, lower: int, upper: int) -> DataFrame:
    """Pairs of level and flow rows near in time of which at least one is in ``rows``."""
    def levels(of: DataFrame) -> DataFrame:
        return of.where("side = 'left'").select(
            F.col("seq").alias("level_seq"), "id", F.col("ts").alias("level_ts"), F.col("value").alias("vc"))

    def flows(of: DataFrame) -> DataFrame:
        return of.where("side = 'right'").select(
            F.col("seq").alias("flow_seq"), "id", F.col("ts").alias("flow_ts"), F.col("value").alias("n"))

    columns = [field.split()[0] for field in PAIR_SCHEMA.split(", ")]
    pairs = joins.interval_join(levels(rows), flows(rows.unionByName(held)), "id", "level_ts", "flow_ts", lower, upper)
    late = joins.interval_join(levels(held), flows(rows), "id", "level_ts", "flow_ts", lower, upper)
    return pairs.select(*columns).unionByName(late.select(*columns))


def interval_join_late(spark: SparkSession, level: DataFrame, flow: DataFrame, out: str, lower: int = -2,
                       upper: int = 2, delay: int = 3, ended: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(pairs, late_level, late_flow)`` of two streams that number their rows in one order, ``seq``.

    The watermark is the smaller of both streams' latest times, less ``delay``
    seconds; a row behind it is late and joins nothing.  Whether a row is late
    depends on all rows before it, so each waits until both streams have been
    read up to its place.  Rows then stay only as long as a row that isn't late
    can still be near them.  Waiting rows, open rows and both clocks are state
    and outlast a restart.  With ``ended``, waiting rows are settled at the end.
    """
    waiting, held = State(f"{out}/waiting", ROW_SCHEMA), State(f"{out}/open", ROW_SCHEMA)
    reached = State(f"{out}/reached", "side string, seq long", totals(["side"], seq="max"))
    clocks = State(f"{out}/clocks", "side string, ts long", totals(["side"], ts="max"))
    pairs, late = batch_files(f"{out}/pairs"), batch_files(f"{out}/late")

    def settled(rows: DataFrame, before: int | None) -> DataFrame:
        """Rows of known sensors, each marked ``late`` or not."""
        latest = {r["side"]: r["ts"] for r in clocks.read(spark, before).collect()}
        return mark_late_sides(rows, delay, latest.get("left"), latest.get("right")).where("id IS NOT NULL")

    def step(rows: DataFrame, batch_id: int) -> None:
        reached.add(rows.groupBy("side").agg(F.max("seq").alias("seq")), batch_id)
        seen = {r["side"]: r["seq"] for r in reached.read(spark, batch_id + 1).collect()}
        both = F.lit(min(seen.values()) if len(seen) == 2 else None).cast("long")
        rows = waiting.read(spark, batch_id).unionByName(
            rows.select("side", "seq", "id", "ts", F.coalesce("vc", "n").alias("value")))
        waits = F.coalesce(F.col("seq") > both, F.lit(True))
        waiting.replace(rows.where(waits), batch_id)
        rows = rows.where(~waits)
        clocks.add(rows.groupBy("side").agg(F.max("ts").alias("ts")), batch_id)
        latest = [r["ts"] for r in clocks.read(spark, batch_id + 1).collect()]
        with stored(settled(rows, batch_id), f"{out}/settled") as rows:
            late(rows.where("late").select("side", "seq", "id", "ts", "value"), batch_id)
            new, known = rows.where("NOT late").select("side", "seq", "id", "ts", "value"), held.read(spark, batch_id)
            pairs(near_rows(new, known, lower, upper), batch_id)
            # a row in time is never more than the delay behind both clocks
            least = F.lit(min(latest) - delay - max(upper, -lower) if len(latest) == 2 else None).cast("long")
            held.replace(known.unionByName(new).where(F.coalesce(F.col("ts") >= least, F.lit(True))), batch_id)

    columns = both_sides(level, flow)
    run_available(columns.writeStream.foreachBatch(first_deliveries(f"{out}/seen", "delivery", "arrival_time", step)),
                  f"{out}/checkpoint")
    found, behind = read_batches(spark, f"{out}/pairs", PAIR_SCHEMA), read_batches(spark, f"{out}/late", ROW_SCHEMA)
    if ended:
        rest = settled(waiting.read(spark), None)
        kept = [field.split()[0] for field in ROW_SCHEMA.split(", ")]
        found = found.unionByName(near_rows(rest.where("NOT late").select(*kept), held.read(spark), lower, upper))
        behind = behind.unionByName(rest.where("late").select(*kept))
    return (found, behind.where("side = 'left'").drop("side").withColumnRenamed("value", "vc"),
            behind.where("side = 'right'").drop("side").withColumnRenamed("value", "n"))


def streaming_interval_join_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live level and flow readings within 2 seconds, late rows of either side apart."""
    return interval_join_late(spark, stream_table(spark, data_dir, "sensor_readings"),
                              stream_table(spark, data_dir, "flow_readings"), scratch_path(spark, "late-pairs"))[0]
