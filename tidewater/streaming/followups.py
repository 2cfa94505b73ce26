"""Follow-ups of readings that the clock sets off, whether or not more input comes."""

from __future__ import annotations

import time
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import scratch_path
from tidewater.streaming.deliveries import first_deliveries
from tidewater.streaming.runner import run_available, stream_table
from tidewater.streaming.tables import file_names, path_exists

FOLLOWUP_SCHEMA = "seq long, id string, taken_at timestamp, due_at timestamp, fired_at timestamp"


class Followups:
    """Readings taken in, and their follow-ups once fired, in the folder ``out``.

    The readings of a micro-batch are taken in at one time, so their follow-ups
    fall due together and are written as one part.  A part that is complete is
    never written again: follow-ups fire once, also over a restart.
    """

    def __init__(self, spark: SparkSession, out: str, wait_seconds: int = 5):
        self.spark, self.out, self.wait = spark, out, timedelta(seconds=wait_seconds)

    def take_in(self, rows: DataFrame, batch_id: int) -> None:
        """A micro-batch writer that sets the timers of its readings."""
        if path_exists(self.spark, f"{self.out}/fired/batch={batch_id}/_SUCCESS"):
            return
        now = datetime.now(timezone.utc)
        (rows.select("seq", "id", F.lit(now).alias("taken_at"), F.lit(now + self.wait).alias("due_at"))
         .write.mode("overwrite").parquet(f"{self.out}/taken/batch={batch_id}"))

    def pending(self) -> list[str]:
        """Parts taken in and not yet followed up."""
        def complete(kind: str) -> set[str]:
            return {name for name in file_names(self.spark, f"{self.out}/{kind}") if name.startswith("batch=")
                    and path_exists(self.spark, f"{self.out}/{kind}/{name}/_SUCCESS")}

        return sorted(complete("taken") - complete("fired"))

    def fire(self) -> None:
        """Writes the follow-ups that are due now."""
        for part in self.pending():
            taken = self.spark.read.schema("seq long, id string, taken_at timestamp, due_at timestamp").parquet(
                f"{self.out}/taken/{part}")
            now = F.lit(datetime.now(timezone.utc))
            if taken.where(F.col("due_at") > now).isEmpty():
                taken.withColumn("fired_at", now).write.mode("overwrite").parquet(f"{self.out}/fired/{part}")


def follow_up(spark: SparkSession, readings: DataFrame, out: str, wait_seconds: int = 5,
              ended: bool = True) -> DataFrame:
    """A follow-up of every reading, ``wait_seconds`` of clock time after it was taken in.

    A second stream that ticks every second drives the clock, so follow-ups
    fire while the readings' stream is silent.  With ``ended``, the job waits
    for the last of them; otherwise they stay pending until it is started again.
    """
    followups = Followups(spark, out, wait_seconds)
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    clock = (ticks.writeStream.foreachBatch(lambda _, __: followups.fire())
             .option("checkpointLocation", f"{out}/clock").trigger(processingTime="1 second").start())
    try:
        known = readings.where("id IS NOT NULL")
        run_available(known.writeStream.foreachBatch(
            first_deliveries(f"{out}/seen", "seq", "arrival_time", followups.take_in)), f"{out}/checkpoint")
        while ended and followups.pending():
            if clock.exception():
                raise clock.exception()
            time.sleep(0.5)
    finally:
        clock.stop()
    if not path_exists(spark, f"{out}/fired"):
        return spark.createDataFrame([], FOLLOWUP_SCHEMA)
    return spark.read.schema(f"{FOLLOWUP_SCHEMA}, batch long").parquet(f"{out}/fired").drop("batch")


def streaming_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live reading followed up 5 seconds of clock time after it was taken in."""
    return follow_up(spark, stream_table(spark, data_dir, "sensor_readings"), scratch_path(spark, "followups"))
