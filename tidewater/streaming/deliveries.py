"""Each record of a stream once, however late and in whatever order its copies arrive.

A watermark would bound the state but drop every record behind it, first
copies included.  Instead, each micro-batch is compared with a ledger of the
keys that earlier ones have written.  Copies of a record are identical, so they
share the arrival hour, and only the ledger's files of the hours that a
micro-batch touches are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.streaming.state import stored
from tidewater.streaming.tables import path_exists

BatchWriter = Callable[[DataFrame, int], None]


def first_deliveries(ledger: str, key: str, arrival: str, write: BatchWriter) -> BatchWriter:
    """A ``foreachBatch`` function that hands ``write`` the records not written before.

    The new records are worked out once and stored while ``write`` runs.
    ``write`` must replace what it wrote for the same batch number, so that a
    micro-batch repeated after a crash has the same effect.  The ledger is
    written last; a repeated micro-batch only looks at earlier ones.  Empty
    micro-batches are passed over.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("_hour", F.date_format(arrival, "yyyyMMddHH"))
        hours = [r["_hour"] for r in rows.select("_hour").distinct().collect()]
        if not hours:
            return
        rows = rows.dropDuplicates([key])
        if path_exists(spark, ledger):
            written = (spark.read.schema(f"{key} long, _hour string, batch long").parquet(ledger)
                       .where(F.col("_hour").isin(hours) & (F.col("batch") < batch_id)))
            rows = rows.join(written.select(key, "_hour"), [key, "_hour"], "left_anti")
        with stored(rows, f"{ledger}-new") as rows:
            write(rows.select(*batch.columns), batch_id)
            (rows.select(key, "_hour").write.mode("overwrite").partitionBy("_hour")
             .parquet(f"{ledger}/batch={batch_id}"))

    return each


def both_sides(left: DataFrame, right: DataFrame, key: str = "seq") -> DataFrame:
    """One stream of two, with ``side`` (left or right) and a ``delivery`` number
    that tells rows of either side apart; ``key`` numbers the rows of each side."""
    return (left.withColumns({"side": F.lit("left"), "delivery": F.col(key) * 2})
            .unionByName(right.withColumns({"side": F.lit("right"), "delivery": F.col(key) * 2 + 1}),
                         allowMissingColumns=True))


def batch_files(folder: str) -> BatchWriter:
    """Writes each micro-batch to its own part of the table in ``folder``."""
    return lambda rows, batch_id: rows.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The table written by :func:`batch_files`; empty if no record has come yet."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch long").parquet(folder).drop("batch")
