"""Generated streams and tables, for demos and load tests.

* :func:`numbered_lines` -- ``prefix + index`` for ``n`` rows (batch) or at a
  fixed rate (stream, ``rate`` source); the index starts at 0.
* :func:`generated_readings` -- readings with ``id`` in ``[1, 10]``, ``ts`` a
  sequence and ``vc`` in ``[1, 100]``, drawn by an integer mix of the index and
  a seed, so the same seed always gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _mix(index: Column, seed: int) -> Column:
    """A repeatable integer hash of ``index`` (non-negative)."""
    return F.abs(F.xxhash64(index, F.lit(seed)))


def numbered_lines(spark: SparkSession, prefix: str, n: int | None = None,
                   rows_per_second: int = 10) -> DataFrame:
    if n is not None:
        base = spark.range(n).withColumnRenamed("id", "index")
    else:
        base = (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
                .select(F.col("value").alias("index")))
    return base.select(F.concat(F.lit(prefix), F.col("index").cast("string")).alias("value"))


def generated_readings(spark: SparkSession, n: int, seed: int = 42, id_range=(1, 10),
                       vc_range=(1, 100)) -> DataFrame:
    idx = F.col("id")
    span_id = id_range[1] - id_range[0] + 1
    span_vc = vc_range[1] - vc_range[0] + 1
    return spark.range(n).select(
        (F.pmod(_mix(idx, seed), F.lit(span_id)) + id_range[0]).cast("int").alias("id"),
        (idx + 1).alias("ts"),
        (F.pmod(_mix(idx, seed + 1), F.lit(span_vc)) + vc_range[0]).cast("int").alias("vc"))
