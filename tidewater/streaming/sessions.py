"""Live sessions that late readings extend, open or join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import windows
from tidewater.session import scratch_path
from tidewater.streaming.deliveries import first_deliveries
from tidewater.streaming.runner import run_available, stream_table
from tidewater.streaming.state import State, newest, stored

SESSION_SCHEMA = "id string, session_start long, session_end long, n long, sum_vc long"


def _present(rows: DataFrame) -> DataFrame:
    """The newest row of each session, unless it says that the session has become part of another."""
    return newest("id", "session_start")(rows).where("n IS NOT NULL")


def live_sessions(spark: SparkSession, readings: DataFrame, out: str, ended: bool = True) -> DataFrame:
    """The table of each sensor's sessions after all readings that have come.

    A reading keeps its session open for ``vc`` seconds; readings of 0 or less
    open none.  Readings count however late they come, and their order changes
    nothing: intervals of a micro-batch are merged with the stored sessions
    that lie within its time.  Only sessions that change are written.
    ``ended`` makes no difference, since sessions may always grow.
    """
    sessions = State(f"{out}/sessions", SESSION_SCHEMA, _present)

    def step(rows: DataFrame, batch_id: int) -> None:
        end = F.max(F.col("ts") + F.col("vc")).alias("session_end")
        new = (rows.where("id IS NOT NULL AND vc > 0").groupBy("id", F.col("ts").alias("session_start"))
               .agg(end, F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("long")).alias("sum_vc")))
        with stored(new, f"{out}/new") as new:
            first, last = new.agg(F.min("session_start"), F.max("session_end")).first()
            old = sessions.read(spark, batch_id).where(
                (F.col("session_end") >= F.lit(first)) & (F.col("session_start") <= F.lit(last)))
            pieces = (new.withColumn("new", F.lit(True)).unionByName(old.withColumn("new", F.lit(False)))
                      .withColumnRenamed("session_start", "from").withColumn("seq", F.lit(0)))
            with stored(windows.interval_sessions(pieces, ["id"], "from", F.col("session_end")),
                        f"{out}/pieces") as pieces:
                merged = (pieces.groupBy("id", "session_start").agg(
                    F.max("session_end").alias("session_end"), F.sum("n").alias("n"), F.sum("sum_vc").alias("sum_vc"),
                    F.max("new").alias("changed")).where("changed").drop("changed"))
                nothing = F.lit(None).cast("long")
                joined = pieces.where("NOT new AND `from` <> session_start").select(
                    "id", F.col("from").alias("session_start"), *(nothing.alias(c) for c in ("session_end", "n", "sum_vc")))
                sessions.add(merged.unionByName(joined), batch_id)

    run_available(readings.writeStream.foreachBatch(first_deliveries(f"{out}/seen", "seq", "arrival_time", step)),
                  f"{out}/checkpoint")
    return sessions.read(spark)


def streaming_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live sessions per sensor, each reading keeping its session open for its own gap."""
    return live_sessions(spark, stream_table(spark, data_dir, "sensor_readings"), scratch_path(spark, "sessions"))
