"""Explicit placement of rows into partitions.

* :func:`by_key`        -- hash placement: equal keys share a partition.
* :func:`by_rule`       -- a user rule gives each row its partition number
  (``repartitionById``), e.g. ``pmod(key, n)``.
* :func:`round_robin`   -- exact round-robin: a global row index from
  per-partition counts (a tiny prefix sum), then ``index mod n``; sizes differ
  by at most one.
* :func:`seeded_random` -- placement by a seeded hash of row content:
  repeatable whatever the input partitioning, and a hot key is spread over all
  partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33


def by_key(df: DataFrame, keys: list[str], partitions: int) -> DataFrame:
    return df.repartition(partitions, *[F.col(k) for k in keys])


def by_rule(df: DataFrame, rule: Column, partitions: int, name: str = "part") -> DataFrame:
    """Place each row in partition ``rule`` (an int in ``[0, partitions)``)."""
    out = df.withColumn(name, rule)
    return out.repartitionById(partitions, F.col(name))


def round_robin(df: DataFrame, partitions: int) -> DataFrame:
    """Deal rows to partitions in turn, by a global index."""
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    tagged = (tagged.withColumn("_pid", F.shiftrightunsigned("_mid", _POS_BITS))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))))
    counts = tagged.groupBy("_pid").agg((F.max("_pos") + 1).alias("_cnt"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"))
    # one row per input partition, so the offsets table is tiny
    placed = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        "_part", F.pmod(F.col("_off") + F.col("_pos"), F.lit(partitions)).cast("int"))
    return placed.repartitionById(partitions, F.col("_part")).drop(
        "_mid", "_pid", "_pos", "_off", "_part")


def seeded_random(df: DataFrame, partitions: int, seed: int, columns: list[str]) -> DataFrame:
    part = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]),
                  F.lit(partitions)).cast("int")
    return df.withColumn("_part", part).repartitionById(partitions, F.col("_part")).drop("_part")
