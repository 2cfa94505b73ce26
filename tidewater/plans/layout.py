"""Repartitioning jobs: placement of rows, not their content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import partitioning
from tidewater.sources import tables

#: Partitions of the modulo rule.
PARTITIONS = 8


def session_partitions(spark: SparkSession) -> int:
    """As many partitions as the session's shuffles have."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_sensor(spark: SparkSession, data_dir: str,
                          partitions: int | None = None) -> DataFrame:
    """All readings, with every sensor's rows in one partition."""
    return partitioning.by_key(tables.readings(spark, data_dir), ["id"],
                               partitions or session_partitions(spark))


def repartition_balanced(spark: SparkSession, data_dir: str, partitions: int | None = None,
                         mode: str = "round_robin", seed: int = 7) -> DataFrame:
    """All readings spread evenly: exact round-robin, or seeded hash placement."""
    df, partitions = tables.readings(spark, data_dir), partitions or session_partitions(spark)
    if mode == "round_robin":
        return partitioning.round_robin(df, partitions)
    return partitioning.seeded_random(df, partitions, seed, ["seq"])


def repartition_custom_modulo(spark: SparkSession, data_dir: str,
                              partitions: int = PARTITIONS) -> DataFrame:
    """Each reading placed in partition ``ts mod n`` (non-negative)."""
    df = tables.readings(spark, data_dir).select("seq", "id", "ts", "vc")
    return partitioning.by_rule(df, F.pmod(F.col("ts"), F.lit(partitions)).cast("int"),
                                partitions, "part")
