"""Inputs shared by the jobs: readings with repeated deliveries removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources import tables


def distinct_readings(spark: SparkSession, data_dir: str, columns: list[str],
                      where: Column | None = None) -> DataFrame:
    """Readings once per ``seq``, filtered by ``where`` and projected first so
    the scan reads only the needed columns."""
    df = tables.readings(spark, data_dir)
    if where is not None:
        df = df.where(where)
    return tables.once_per(df.select(*columns), "seq")


def distinct_flows(spark: SparkSession, data_dir: str, columns: list[str],
                   where: Column | None = None) -> DataFrame:
    df = tables.flows(spark, data_dir)
    if where is not None:
        df = df.where(where)
    return tables.once_per(df.select(*columns), "seq")


def distinct_feed(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return tables.once_per(tables.feed(spark, data_dir).select(*columns), "offset")


def kept() -> Column:
    """Readings with both an id and a level."""
    return F.col("id").isNotNull() & F.col("vc").isNotNull()
