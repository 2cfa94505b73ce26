"""Top-k per group and overall.

Per-group ranks use ``row_number() <= k``; Spark plans this with a
``WindowGroupLimit`` that trims every partition to ``k`` rows per group before
the shuffle.  The overall top-k is ``orderBy().limit()``, a partial top-k per
partition merged in one small final step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered 1..n."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows overall, numbered 1..n."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
