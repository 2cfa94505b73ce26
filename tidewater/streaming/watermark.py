"""Per-sensor event-time windows on a live stream with an exact watermark.

Like :mod:`tidewater.streaming.topn`, each micro-batch carries the largest
event time seen so far and the totals of windows still open.  Every reading
is compared with the exact watermark it met (the prior maximum, seeded with
the carried one): readings whose window had already fired are counted as
dropped, the rest are added to their window, and the windows the new maximum
closes are appended to the output.  State, output and the dropped count of
batch ``b`` go to folders named by ``b``, so a replayed batch rewrites them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.render import floor_to
from tidewater.operators import prefix
from tidewater.streaming import tables as versioned

OPEN_SCHEMA = "id string, window_start long, n long, sum_vc long"
MAX_SCHEMA = "m long"
OUT_SCHEMA = "id string, window_start long, window_end long, n long, sum_vc long"


class WatermarkWindows:
    def __init__(self, state: str, output: str, size: int = 10, delay: int = 3):
        self.state, self.output, self.size, self.delay = state, output, size, delay

    def _previous(self, spark: SparkSession, batch_id: int | None):
        counts = versioned.read_latest(spark, f"{self.state}/open", OPEN_SCHEMA, before=batch_id)
        m = versioned.read_latest(spark, f"{self.state}/max", MAX_SCHEMA, before=batch_id).first()
        return counts, (m["m"] if m else None)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("seq", "id", "ts", "vc").persist()
        try:
            # an empty batch changes nothing: the previous state stays the latest
            if not rows.isEmpty():
                self._step(rows, batch_id)
        finally:
            rows.unpersist()

    def _step(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        counts, carried = self._previous(spark, batch_id)
        scanned = prefix.running(rows, [], ["seq"], {"_p": prefix.fold_max("ts")}, inclusive=False)
        prior = F.greatest(F.col("_p"), F.lit(carried).cast("long"))
        start = floor_to("ts", self.size)
        fired = prior.isNotNull() & (prior >= start + self.size + self.delay)
        marked = scanned.withColumn("window_start", start).withColumn("_late", fired)
        # written once so that the outputs below do not recompute the batch
        marked.write.mode("overwrite").parquet(f"{self.state}/marked/{batch_id}")
        marked = spark.read.schema(marked.schema).parquet(f"{self.state}/marked/{batch_id}")
        marked.where(F.col("_late")).agg(F.count(F.lit(1)).alias("dropped")).write.mode(
            "overwrite").parquet(f"{self.state}/dropped/batch={batch_id}")
        fresh = (marked.where(~F.col("_late") & F.col("id").isNotNull() & F.col("vc").isNotNull())
                 .groupBy("id", "window_start")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("long")).alias("sum_vc")))
        merged = (counts.unionByName(fresh).groupBy("id", "window_start")
                  .agg(F.sum("n").alias("n"), F.sum("sum_vc").alias("sum_vc")))
        top = marked.agg(F.max("ts").alias("m")).first()["m"]
        known = [x for x in (carried, top) if x is not None]
        new_m = max(known) if known else None
        closed = (F.lit(False) if new_m is None
                  else F.col("window_start") + self.size + self.delay <= F.lit(new_m))
        merged.write.mode("overwrite").parquet(f"{self.state}/merged/{batch_id}")
        merged = spark.read.schema(OPEN_SCHEMA).parquet(f"{self.state}/merged/{batch_id}")
        self._emit(merged.where(closed), f"batch={batch_id}")
        merged.where(~closed).write.mode("overwrite").parquet(
            versioned.version_path(f"{self.state}/open", batch_id))
        spark.createDataFrame([(new_m,)], MAX_SCHEMA).write.mode("overwrite").parquet(
            versioned.version_path(f"{self.state}/max", batch_id))

    def _emit(self, windows: DataFrame, part: str) -> None:
        (windows.select("id", "window_start", (F.col("window_start") + self.size).alias("window_end"),
                        "n", "sum_vc")
         .write.mode("overwrite").parquet(f"{self.output}/{part}"))

    def flush(self, spark: SparkSession) -> None:
        """Fire every window still open (the input has ended)."""
        counts, _ = self._previous(spark, None)
        self._emit(counts, "batch=final")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(OUT_SCHEMA).parquet(self.output).select(
            "id", "window_start", "window_end", "n", "sum_vc")

    def dropped(self, spark: SparkSession) -> int:
        return (spark.read.schema("dropped long").parquet(f"{self.state}/dropped")
                .agg(F.sum("dropped")).first()[0] or 0)
