"""Live windows over a partitioned topic whose event time passes over silent partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.render import floor_to
from tidewater.operators import prefix
from tidewater.session import scratch_path
from tidewater.sources.feed import split_parsed
from tidewater.streaming.deliveries import batch_files, first_deliveries, read_batches
from tidewater.streaming.runner import run_available, stream_table
from tidewater.streaming.state import State, stored, totals

WINDOW_SCHEMA = "id string, window_start long, n long, sum_vc long, late long"


def with_event_time(readings: DataFrame, clocks: dict[int, tuple[int, int]], reached: int | None,
                    idle_seconds: int) -> DataFrame:
    """Adds ``event_time``: how far time had come when each reading arrived.

    ``clocks`` holds the latest time and arrival (in microseconds) of every
    partition, None for one that has yet to deliver, and ``reached`` the event
    time before these readings.  Time follows the slowest partition heard
    within ``idle_seconds``, or the fastest if there is none, and never falls.
    """
    arrived = F.unix_micros("ingest_time")
    folds, since, latest = {}, {}, {}
    for p, (ts, at) in clocks.items():
        own = F.col("partition") == p
        folds |= {f"_ts{p}": prefix.fold_max(F.when(own, F.col("ts"))),
                  f"_at{p}": prefix.fold_max(F.when(own, arrived))}
        latest[p] = F.greatest(F.col(f"_ts{p}"), F.lit(ts).cast("long"))
        since[p] = arrived - F.greatest(F.col(f"_at{p}"), F.lit(at).cast("long"))
    nothing = F.lit(None).cast("long")
    heard = F.least(*(F.when(since[p] < idle_seconds * 1_000_000, latest[p]) for p in clocks), nothing)
    scanned = prefix.scan(prefix.block(readings, [], ["offset"]), folds, inclusive=False)
    scanned.df = scanned.df.withColumn("_low", F.coalesce(heard, F.greatest(*latest.values(), nothing)))
    scanned = prefix.scan(scanned, {"_event": prefix.fold_max("_low")})
    return scanned.to_df().withColumn("event_time", F.greatest("_event", F.lit(reached).cast("long"))).select(
        *readings.columns, "event_time")


def feed_windows(spark: SparkSession, topic: DataFrame, out: str, size: int = 10, idle_seconds: int = 5,
                 ended: bool = True) -> DataFrame:
    """Count and level total of each sensor's windows, and how many readings came too late for them.

    The topic's records come in the order of ``offset``; lines that don't parse
    play no part.  A window is released when event time (see
    :func:`with_event_time`) passes its end; readings that come later are only
    counted.  Open windows and the partitions' clocks are state and outlast a
    restart.  With ``ended``, open windows are added as they are.
    """
    held = State(f"{out}/open", "id string, window_start long, n long, sum_vc long")
    partitions = State(f"{out}/partitions", "partition int, ts long, at long", totals(["partition"], ts="max", at="max"))
    progress = State(f"{out}/progress", "event_time long", totals([], event_time="max"))
    windows = batch_files(f"{out}/windows")
    key = ["id", "window_start"]

    def step(rows: DataFrame, batch_id: int) -> None:
        readings = split_parsed(rows)[0]
        partitions.add(readings.groupBy("partition").agg(
            F.max("ts").alias("ts"), F.max(F.unix_micros("ingest_time")).alias("at")), batch_id)
        # one row for each partition of the topic
        clocks = {r["partition"]: (None, None) for r in partitions.read(spark, batch_id + 1).collect()}
        clocks |= {r["partition"]: (r["ts"], r["at"]) for r in partitions.read(spark, batch_id).collect()}
        if not clocks:
            return
        before = progress.read(spark, batch_id).first()
        timed = with_event_time(readings, clocks, before["event_time"] if before else None, idle_seconds)
        start = floor_to("ts", size)
        timed = timed.select("id", start.alias("window_start"), "vc", "event_time",
                             F.coalesce(F.col("event_time") >= start + size, F.lit(False)).alias("late"))
        with stored(timed, f"{out}/timed") as timed:
            progress.add(timed.agg(F.max("event_time").alias("event_time")), batch_id)
            now = F.lit(progress.read(spark, batch_id + 1).first()["event_time"]).cast("long")
            level = F.col("vc").cast("long")
            in_time = timed.where("NOT late").groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.sum(level).alias("sum_vc"))
            late = timed.where("late").groupBy(*key).agg(F.count(F.lit(1)).alias("late"))
            current = held.read(spark, batch_id).unionByName(in_time).groupBy(*key).agg(
                F.sum("n").alias("n"), F.sum("sum_vc").alias("sum_vc"))
            with stored(current, f"{out}/current") as current:
                over = F.coalesce(F.col("window_start") + size <= now, F.lit(False))
                none = F.lit(0).cast("long")
                windows(current.where(over).withColumn("late", none).unionByName(
                    late.withColumns({"n": none, "sum_vc": none})), batch_id)
                held.replace(current.where(~over), batch_id)

    run_available(topic.writeStream.foreachBatch(first_deliveries(f"{out}/seen", "offset", "ingest_time", step)),
                  f"{out}/checkpoint")
    found = read_batches(spark, f"{out}/windows", WINDOW_SCHEMA)
    if ended:
        found = found.unionByName(held.read(spark).withColumn("late", F.lit(0).cast("long")))
    return found.groupBy(*key).agg(*(F.sum(c).alias(c) for c in ("n", "sum_vc", "late")))


def streaming_feed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live 10-second windows over the feed topic; partitions silent for 5 seconds don't hold them back."""
    return feed_windows(spark, stream_table(spark, data_dir, "sensor_feed"), scratch_path(spark, "feed-windows"))
