"""Deals the rows of many groups into tasks so that all pairs of a group meet.

Groups of any size are allowed.  A large group is cut into blocks, and every
two blocks meet in a cell of their own, so no task ever holds a whole group
and no pair of rows is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one group that meet in one cell at most, twice this for two blocks.
BLOCK_ROWS = 4096
#: Pairs of rows written out at a time inside a task.
PAIRS_AT_ONCE = 1_000_000


def deal_pairs(rows: DataFrame, key: str, item: str, batch_rows: int = 200_000) -> DataFrame:
    """Adds ``cell``, ``block`` and ``batch`` to ``rows`` of groups with two rows or more.

    Rows of one ``key`` are spread over blocks by a hash of ``item``.  Within a
    cell, either all rows have the same ``block`` and every two of them are a
    pair, or they have two blocks and only rows of different blocks are.  Each
    pair of a group meets in exactly one cell.  ``batch`` gathers many cells
    for one call of a grouped function, about ``batch_rows`` rows; rows with a
    null key meet nothing.
    """
    sizes = rows.groupBy(key).count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    dealt = (rows.join(sizes, key)
             .withColumn("blocks", blocks)
             .withColumn("block", F.pmod(F.xxhash64(item), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("cell", F.xxhash64(key, F.least("block", "other"),
                                            F.greatest("block", "other"))))
    total = sizes.agg(F.sum(F.col("count") * blocks)).first()[0] or 0
    batches = max(1, int(total // batch_rows) + 1)
    return (dealt.withColumn("batch", F.pmod(F.xxhash64("cell"), F.lit(batches)))
            .drop("count", "blocks", "other"))


def meetings(cell: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ranges ``(a0, a1, b0, b1)`` of rows that are to meet, for rows sorted by cell and block.

    For a cell with one block both ranges are the same.
    """
    starts = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]) | (block[1:] != block[:-1])])
    ends = np.r_[starts[1:], len(cell)]
    second = np.flatnonzero(np.r_[False, cell[starts][1:] == cell[starts][:-1]])
    alone = np.ones(len(starts), dtype=bool)
    alone[second] = alone[second - 1] = False
    left, right = (np.r_[np.flatnonzero(alone), x] for x in (second - 1, second))
    return starts[left], ends[left], starts[right], ends[right]


def pairs_of(a0: np.ndarray, a1: np.ndarray, b0: np.ndarray,
             b1: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs ``i < j`` between the two ranges of each entry, a bounded number at a time."""
    # long first ranges are cut, so that one entry cannot make too many pairs
    step = np.maximum(1, PAIRS_AT_ONCE // np.maximum(b1 - b0, 1))
    pieces = -(-(a1 - a0) // step)
    entry = np.repeat(np.arange(len(a0)), pieces)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    a0 = a0[entry] + nth * step[entry]
    a1 = np.minimum(a0 + step[entry], a1[entry])
    b0, width = b0[entry], (b1 - b0)[entry]
    sizes = (a1 - a0) * width
    chunk = np.cumsum(sizes) // PAIRS_AT_ONCE
    for part in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(chunk)) + 1):
        n = sizes[part]
        of = np.repeat(part, n)
        k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        i, j = a0[of] + k // np.maximum(width[of], 1), b0[of] + k % np.maximum(width[of], 1)
        yield i[i < j], j[i < j]
