"""A live watch for sensors that fall silent.

Every reading that takes a sensor's time forward sets its timer anew.  A timer
runs out once the watermark, which follows the readings of all sensors, has
passed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import lateness
from tidewater.session import scratch_path
from tidewater.streaming.deliveries import batch_files, first_deliveries, read_batches
from tidewater.streaming.runner import run_available, stream_table
from tidewater.streaming.state import State, newest, stored, totals

ALERT_SCHEMA = "id string, last_ts long, noticed_seq long"


def silent_sensors(spark: SparkSession, readings: DataFrame, out: str, after: int = 5, delay: int = 3,
                   ended: bool = True) -> DataFrame:
    """Alerts for sensors without a new reading for ``after`` seconds of event time.

    ``readings`` come in the order of ``seq``.  An alert holds the sensor's
    last time and the reading of any sensor that took the watermark, ``delay``
    seconds and a millisecond behind the latest time, past the timer.  A
    reading that replaces a timer with the same step still counts in time.
    Timers are state: they go on after a restart.  With ``ended``, those still
    running at the end are reported with a null ``noticed_seq``; they are kept
    all the same, in case the stream goes on.
    """
    timers = State(f"{out}/timers", "id string, last_ts long, set_at long, running boolean", newest("id"))
    progress = State(f"{out}/progress", "latest long", totals([], latest="max"))
    alerts = batch_files(f"{out}/alerts")

    def step(rows: DataFrame, batch_id: int) -> None:
        before = progress.read(spark, batch_id).first()
        latest = F.lit(before["latest"] if before else None).cast("long")
        order = Window.partitionBy("id").orderBy("set_at")
        # one row for each second in which a sensor reports is enough, however busy it is
        heard = rows.where("id IS NOT NULL").groupBy("id", F.col("ts").alias("last_ts")).agg(F.min("seq").alias("set_at"))
        known = timers.read(spark, batch_id).withColumn("new", F.lit(False))
        started = (known.unionByName(heard.withColumns({"running": F.lit(True), "new": F.lit(True)}))
                   .withColumn("_top", F.max("last_ts").over(order.rowsBetween(Window.unboundedPreceding, -1)))
                   .where("_top IS NULL OR last_ts > _top")
                   .withColumn("replaced_at", F.lead("set_at").over(order))
                   .where("new OR running")
                   .withColumn("passed_at", F.col("last_ts") + after + delay + 1))
        with stored(started.drop("_top"), f"{out}/started") as started:
            timed = lateness.first_order_at_or_above(rows, started.where("running"), "ts", "seq", "passed_at", "_first")
            passed = F.when(latest >= F.col("passed_at"), F.col("set_at")).otherwise(
                F.when(F.col("_first").isNotNull(), F.greatest("set_at", "_first")))
            timed = timed.withColumn("noticed_seq", passed).where(
                "replaced_at IS NULL OR replaced_at > noticed_seq")
            with stored(timed, f"{out}/timed") as timed:
                alerts(timed.where("noticed_seq IS NOT NULL").select("id", "last_ts", "noticed_seq"), batch_id)
                timers.add(timed.where("replaced_at IS NULL")
                           .withColumn("running", F.col("noticed_seq").isNull()), batch_id)
        progress.add(rows.agg(F.max("ts").alias("latest")), batch_id)

    run_available(readings.writeStream.foreachBatch(first_deliveries(f"{out}/seen", "seq", "arrival_time", step)),
                  f"{out}/checkpoint")
    found = read_batches(spark, f"{out}/alerts", ALERT_SCHEMA)
    if not ended:
        return found
    return found.unionByName(timers.read(spark).where("running").select(
        "id", "last_ts", F.lit(None).cast("long").alias("noticed_seq")))


def silent_sensor_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors silent for 5 seconds of event time, noticed with a watermark 3 seconds behind."""
    return silent_sensors(spark, stream_table(spark, data_dir, "sensor_readings"), scratch_path(spark, "silence"))


SILENT_SENSOR_WATCH_SQL = """
WITH r AS (SELECT DISTINCT seq, id, ts FROM sensor_readings),
m AS (SELECT seq, id, ts, max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS latest FROM r),
t AS (SELECT *, max(ts) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
      FROM r WHERE id IS NOT NULL),
s AS (SELECT id, ts, seq, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS replaced_at
      FROM t WHERE top IS NULL OR ts > top),
f AS (SELECT latest, min(seq) AS first_seq FROM m GROUP BY latest),
n AS (SELECT s.*, CASE WHEN f.first_seq IS NOT NULL THEN greatest(s.seq, f.first_seq) END AS noticed_seq FROM s ASOF LEFT JOIN f ON s.ts + 9 <= f.latest)
SELECT id, ts AS last_ts, noticed_seq FROM n WHERE replaced_at IS NULL OR replaced_at > noticed_seq
"""
