"""Live event-time windows that publish early and correct themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import lateness, prefix
from tidewater.session import scratch_path
from tidewater.streaming.deliveries import batch_files, first_deliveries, read_batches
from tidewater.streaming.runner import run_available, stream_table
from tidewater.streaming.state import State, stored, totals

WINDOW_SCHEMA = "id string, window_start long, version int, n long, sum_vc long"
LATE_SCHEMA = "seq long, id string, ts long, vc int, window_start long"


def corrected_windows(spark: SparkSession, readings: DataFrame, out: str, size: int = 10, delay: int = 3,
                      allowed: int = 2, ended: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(windows, late)``: count and level total of each sensor's windows, in numbered versions.

    ``readings`` come in the order of ``seq``.  A window is published when the
    latest time of all readings reaches its end and ``delay`` seconds more.
    Each reading that comes within ``allowed`` seconds after that publishes the
    next version; later ones go to ``late``.  Open windows, published or not,
    are state and outlast a restart.  With ``ended``, the windows that have not
    been published yet are added; they stay open in case the stream goes on.
    """
    # published: how many versions have been sent
    held = State(f"{out}/open", "id string, window_start long, n long, sum_vc long, published int")
    progress = State(f"{out}/progress", "latest long", totals([], latest="max"))
    windows, late = batch_files(f"{out}/windows"), batch_files(f"{out}/late")
    key = ["id", "window_start"]

    def step(rows: DataFrame, batch_id: int) -> None:
        before = progress.read(spark, batch_id).first()
        latest = F.lit(before["latest"] if before else None).cast("long")
        progress.add(rows.agg(F.max("ts").alias("latest")), batch_id)
        now = progress.read(spark, batch_id + 1).first()["latest"]
        seen = (prefix.running(rows, [], ["seq"], {"_p": prefix.fold_max("ts")}, inclusive=False)
                .withColumn("prior_max_ts", F.greatest("_p", latest)))
        marked = (lateness.window_status(seen, size, delay, allowed).where("id IS NOT NULL AND vc IS NOT NULL")
                  .select("seq", "id", "ts", "vc", "window_start", "status"))
        with stored(marked, f"{out}/marked") as marked:
            late(marked.where("status = 'closed'").drop("status"), batch_id)
            counted = (F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("long")).alias("sum_vc"))
            in_time = marked.where("status = 'on_time'").groupBy(*key).agg(*counted).withColumn("published", F.lit(0))
            current = (held.read(spark, batch_id).unionByName(in_time).groupBy(*key)
                       .agg(F.sum("n").alias("n"), F.sum("sum_vc").alias("sum_vc"), F.max("published").alias("sent"))
                       .withColumn("fires", (F.col("sent") == 0) & (F.col("window_start") + size + delay <= now))
                       .withColumn("published", F.col("sent") + F.col("fires").cast("int")))
            with stored(current, f"{out}/current") as current:
                revised = marked.where("status = 'revision'")
                order = Window.partitionBy(*key).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
                base = current.select(*key, F.col("n").alias("_n"), F.col("sum_vc").alias("_sum"), "published")
                versions = (revised.select(*key, F.count(F.lit(1)).over(order).alias("i"),
                                           F.sum(F.col("vc").cast("long")).over(order).alias("more"))
                            .join(base, key, "left").select(
                                *key, (F.coalesce("published", F.lit(0)) + F.col("i") - 1).cast("int").alias("version"),
                                (F.coalesce("_n", F.lit(0)) + F.col("i")).alias("n"),
                                (F.coalesce("_sum", F.lit(0)) + F.col("more")).alias("sum_vc")))
                fired = current.where("fires").select(*key, F.lit(0).alias("version"), "n", "sum_vc")
                windows(fired.unionByName(versions), batch_id)
                added = revised.groupBy(*key).agg(*counted).withColumn("published", F.col("n").cast("int"))
                after = (current.select(*key, "n", "sum_vc", "published").unionByName(added).groupBy(*key)
                         .agg(*(F.sum(c).alias(c) for c in ("n", "sum_vc", "published"))))
                held.replace(after.where(F.col("window_start") + size + delay + allowed > now), batch_id)

    run_available(readings.writeStream.foreachBatch(first_deliveries(f"{out}/seen", "seq", "arrival_time", step)),
                  f"{out}/checkpoint")
    found = read_batches(spark, f"{out}/windows", WINDOW_SCHEMA)
    if ended:
        found = found.unionByName(held.read(spark).where("published = 0").select(
            *key, F.lit(0).alias("version"), "n", "sum_vc"))
    return found, read_batches(spark, f"{out}/late", LATE_SCHEMA)


def streaming_window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live 10-second windows per sensor, corrected by readings up to 2 seconds late."""
    return corrected_windows(spark, stream_table(spark, data_dir, "sensor_readings"),
                             scratch_path(spark, "corrections"))[0]
