"""Running (per-row) aggregates in arrival order.

Each function takes rows with a key, an order column and values, and adds the
aggregate over the key's rows up to the current one.  All of them run on the
blocked prefix scan (:mod:`tidewater.operators.prefix`), so one very hot key
is spread over many tasks and no key is ever sorted in a single task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators import prefix


def largest(values: Column, k: int) -> Column:
    """The ``k`` largest elements of an array, largest first."""
    return F.slice(F.sort_array(values, asc=False), 1, k)


def running_top_k(b: prefix.Blocked, value: str, k: int = 3, out: str = "top") -> DataFrame:
    """Add ``out``: the ``k`` largest values of the key so far, largest first,
    duplicates kept.

    Within a block this is a chain of ``k`` running maxima: of a new value and
    the largest so far, the smaller one moves on to the next rank.  The best
    values of a split key's earlier blocks are merged in; they come from a small
    table with ``k`` values per block.
    """
    rows = b.df
    before = (Window.partitionBy(*b.part_cols).orderBy(*b.order)
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks, moving = [f"_rank{i}" for i in range(k)], F.col(value)
    for i, rank in enumerate(ranks):
        rows = rows.withColumn("_moving", moving).withColumn("_held", F.max("_moving").over(before))
        rows = rows.withColumn(rank, F.greatest("_moving", "_held"))
        # nothing moves on until the rank is taken
        moving = F.when(F.col("_held").isNotNull(), F.least("_moving", "_held"))
    best = F.array_compact(F.array(*ranks))
    if b.nblocks > 1:
        rows = rows.join(_earlier_blocks(b, value, k), on=b.keys + [prefix.BLOCK], how="left")
        best = largest(F.concat(best, F.coalesce("_carry", F.array().cast("array<int>"))), k)
    return rows.withColumn(out, best).drop("_moving", "_held", "_carry", *ranks, prefix.BLOCK, prefix.SPLIT)


def _earlier_blocks(b: prefix.Blocked, value: str, k: int) -> DataFrame:
    """``_carry`` per key and block: the ``k`` largest values of the key's earlier blocks."""
    keys, blk = b.keys, prefix.BLOCK
    split = b.df.where(F.col(prefix.SPLIT)) if prefix.SPLIT in b.df.columns else b.df
    rank = F.row_number().over(Window.partitionBy(*b.part_cols).orderBy(F.col(value).desc()))
    best = (split.withColumn("_r", rank).where(F.col("_r") <= k)
            .groupBy(*keys, blk).agg(F.collect_list(value).alias("_best")))
    schema = best.select(*keys, blk, F.col("_best").alias("_carry")).schema

    def fold(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values(blk)
        held, carries = [], []
        for values in blocks["_best"]:
            carries.append(held)
            held = sorted([*held, *values], reverse=True)[:k]
        return blocks[[*keys, blk]].assign(_carry=carries)

    return best.groupBy(*keys).applyInPandas(fold, schema)
