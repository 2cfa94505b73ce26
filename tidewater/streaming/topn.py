"""Windowed top-N levels on a live stream, ranked as windows are released.

Each micro-batch carries forward the largest event time seen so far ``M`` and
the counts of windows still open.  Inside the batch every reading gets the
exact prior maximum (a prefix scan seeded with ``M``), counts in the windows
that had not yet fired when it arrived, and the windows the new ``M`` closes
are ranked and appended to the output.  State and output of batch ``b`` go to
folders named by ``b``, so a replayed batch rewrites them.  ``flush`` releases
the windows still open when the input has ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import prefix
from tidewater.plans.topn import rank_levels
from tidewater.streaming import tables as versioned

OPEN_SCHEMA = "window_end long, vc int, n long"
MAX_SCHEMA = "m long"


class WindowRanker:
    def __init__(self, state: str, output: str, size: int = 10, slide: int = 5,
                 delay: int = 3, top: int = 2):
        self.state, self.output = state, output
        self.size, self.slide, self.delay, self.top = size, slide, delay, top

    def _previous(self, spark: SparkSession, batch_id: int | None):
        counts = versioned.read_latest(spark, f"{self.state}/open", OPEN_SCHEMA, before=batch_id)
        m = versioned.read_latest(spark, f"{self.state}/max", MAX_SCHEMA, before=batch_id).first()
        return counts, (m["m"] if m else None)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("seq", "ts", "vc").persist()
        try:
            # an empty batch changes nothing: the previous state stays the latest
            if not rows.isEmpty():
                self._step(rows, batch_id)
        finally:
            rows.unpersist()

    def _step(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        counts, carried = self._previous(spark, batch_id)
        scanned = prefix.running(rows, [], ["seq"], {"_p": prefix.fold_max("ts")},
                                 inclusive=False)
        prior = F.greatest(F.col("_p"), F.lit(carried).cast("long"))
        starts = F.sequence(F.col("ts") - F.pmod("ts", F.lit(self.slide)) - (self.size - self.slide),
                            F.col("ts") - F.pmod("ts", F.lit(self.slide)),
                            F.lit(self.slide).cast("long"))
        w = (scanned.where(F.col("vc").isNotNull()).withColumn("_prior", prior)
             .withColumn("window_end", F.explode(F.transform(starts, lambda x: x + self.size))))
        w = w.where(F.col("_prior").isNull() | (F.col("_prior") < F.col("window_end") + self.delay))
        fresh = w.groupBy("window_end", "vc").agg(F.count(F.lit(1)).alias("n"))
        merged = counts.unionByName(fresh).groupBy("window_end", "vc").agg(F.sum("n").alias("n"))
        top = rows.agg(F.max("ts").alias("m")).first()["m"]
        new_m = max(x for x in (carried, top) if x is not None) if (carried, top) != (None, None) else None
        closed = F.lit(False) if new_m is None else F.col("window_end") + self.delay <= F.lit(new_m)
        # written once so that the two outputs below do not recompute the batch
        merged.write.mode("overwrite").parquet(f"{self.state}/merged/{batch_id}")
        merged = spark.read.schema(OPEN_SCHEMA).parquet(f"{self.state}/merged/{batch_id}")
        rank_levels(merged.where(closed), self.top).write.mode("overwrite").parquet(
            f"{self.output}/batch={batch_id}")
        merged.where(~closed).write.mode("overwrite").parquet(
            versioned.version_path(f"{self.state}/open", batch_id))
        spark.createDataFrame([(new_m,)], MAX_SCHEMA).write.mode("overwrite").parquet(
            versioned.version_path(f"{self.state}/max", batch_id))

    def flush(self, spark: SparkSession) -> None:
        """Release every window still open (the input has ended)."""
        counts, _ = self._previous(spark, None)
        rank_levels(counts, self.top).write.mode("overwrite").parquet(f"{self.output}/batch=final")

    def read(self, spark: SparkSession) -> DataFrame:
        return (spark.read.schema("window_end long, rank int, vc int, n long")
                .parquet(self.output).select("window_end", "rank", "vc", "n"))
