"""Live alerts against a threshold that operators change while the stream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.running import above_threshold
from tidewater.session import scratch_path
from tidewater.streaming.deliveries import batch_files, both_sides, first_deliveries, read_batches
from tidewater.streaming.runner import run_available, stream_table
from tidewater.streaming.state import State

ALERT_SCHEMA = "seq long, id string, vc int, threshold int"


def threshold_alerts(spark: SparkSession, readings: DataFrame, updates: DataFrame, out: str,
                     ended: bool = True) -> DataFrame:
    """Readings above the global threshold most recently pushed before them, 0 at first.

    Both streams number their rows in one arrival order, ``seq``, but may be
    read at different speed.  A reading therefore waits until the stream of
    updates has reached its place; then no update can still come before it.
    Updates without a threshold change nothing but show how far their stream
    is.  Waiting readings and updates are state and outlast a restart.  With
    ``ended``, readings that still wait are judged by the updates known.
    """
    waiting = State(f"{out}/waiting", "seq long, id string, vc int")
    pushed = State(f"{out}/pushed", "seq long, threshold int")
    alerts = batch_files(f"{out}/alerts")

    def step(rows: DataFrame, batch_id: int) -> None:
        new = rows.where("side = 'left'").select("seq", "id", "vc")
        pushed.add(rows.where("side = 'right'"), batch_id)
        known = pushed.read(spark, batch_id + 1)
        earlier = pushed.read(spark, batch_id).agg(F.max("seq")).first()[0]
        reached = known.agg(F.max("seq")).first()[0]
        if reached == earlier:
            ready = new.where(F.col("seq") <= F.lit(reached))
            waiting.add(new.where(F.coalesce(F.col("seq") > F.lit(reached), F.lit(True))), batch_id)
        else:
            held = waiting.read(spark, batch_id).unionByName(new)
            ready = held.where(F.col("seq") <= reached)
            waiting.replace(held.where(F.col("seq") > reached), batch_id)
        alerts(above_threshold(ready, known), batch_id)

    both = both_sides(readings.where("vc IS NOT NULL"), updates.drop("source"))
    run_available(both.writeStream.foreachBatch(first_deliveries(f"{out}/seen", "delivery", "arrival_time", step)),
                  f"{out}/checkpoint")
    found = read_batches(spark, f"{out}/alerts", ALERT_SCHEMA)
    return found.unionByName(above_threshold(waiting.read(spark), pushed.read(spark))) if ended else found


def streaming_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live readings above the threshold in force when they came."""
    return threshold_alerts(spark, stream_table(spark, data_dir, "sensor_readings"),
                            stream_table(spark, data_dir, "level_thresholds"), scratch_path(spark, "threshold-alerts"))
