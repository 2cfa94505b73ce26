"""Console output with a label, in batch and as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(df: DataFrame, label: str) -> DataFrame:
    return df.select(F.lit(label).alias("label"), "*")


def show(df: DataFrame, label: str, n: int = 20) -> None:
    """Print the first ``n`` rows with ``label`` (a report, not a data path)."""
    labelled(df, label).show(n, truncate=False)


def console_stream(df: DataFrame, label: str, checkpoint: str, mode: str = "append"):
    return (labelled(df, label).writeStream.format("console").outputMode(mode)
            .option("truncate", "false").option("checkpointLocation", checkpoint).start())
