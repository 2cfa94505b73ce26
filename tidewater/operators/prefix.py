"""Distributed prefix scans over an arrival order.

Many jobs need, for every row, an aggregate over the rows of the same key that
came *before* it (a running total, the previous value, the largest event time
seen so far).  The direct form, ``Window.partitionBy(key).orderBy(seq)``, puts a
whole key into one task; a hot key holding a third of all rows then becomes a
single straggler, and a global order (no key) runs on one core.

Here the order is cut into ``B`` contiguous *blocks* of about equal size
(quantile ranges of its first column, so outlying values cannot pull the rows
into one block).  Rows are shuffled once by ``(key, block)``, so even the hottest key is
spread over ``B`` tasks.  Each block computes its local running fold with an
ordinary window; a tiny table with one summary per ``(key, block)`` is
prefix-folded over blocks and joined back as the *carry* of all earlier blocks.
Every fold is associative (sum, min or max; "last value" is the max of a
``struct(order, value)``), so ``combine(carry, local)`` is exact.

Only *hot* keys are split: a Bernoulli sample of the keys (about 16 rows per
block's worth of data) estimates each key's size, and keys estimated above
half a block get ``ceil(size / block)`` blocks.  The hot-key table is capped
at :data:`MAX_HOT_KEYS` rows and broadcast; every other key keeps one block
and needs no carry, so the summary table holds only the hot keys' blocks.
Whether a key is split never changes results, only how the work is spread.
For a global order (no key) the carry table has ``B`` rows and is broadcast
(its size is the block count, known before the job runs).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Upper bound of rows per block; a hot key never puts more than this many
#: rows of one block into a task.  Overridable per session with
#: ``spark.tidewater.scan.rowsPerBlock``.
DEFAULT_ROWS_PER_BLOCK = 1 << 18
#: Rows of a task on average, once there are more tasks than cores.
ROWS_PER_TASK = 1 << 18
#: Largest carry table (global scans) that is broadcast instead of shuffled.
MAX_BROADCAST_BLOCKS = 200_000
#: Most keys split into several blocks (the broadcast hot-key table's bound).
MAX_HOT_KEYS = 100_000
#: Sampled rows per block's worth of data when looking for hot keys.
SAMPLES_PER_BLOCK = 16
#: Quantiles of the order read together with the row count.
QUANTILE_GRID = 64

BLOCK = "_blk"
SPLIT = "_split"


@dataclass(frozen=True)
class Fold:
    """An associative running aggregate: ``kind`` (sum, max, min) of ``value``."""

    kind: str
    value: Column


def fold_sum(value: Column | str) -> Fold:
    return Fold("sum", F.col(value) if isinstance(value, str) else value)


def fold_count(condition: Column | None = None) -> Fold:
    one = F.lit(1).cast("long")
    return Fold("sum", one if condition is None else F.when(condition, one).otherwise(0))


def fold_max(value: Column | str) -> Fold:
    return Fold("max", F.col(value) if isinstance(value, str) else value)


def fold_min(value: Column | str) -> Fold:
    return Fold("min", F.col(value) if isinstance(value, str) else value)


def fold_last(order: Column | str, value: Column | str) -> Fold:
    """Value of the latest row (largest ``order``) where ``value`` is not null.

    Read the value back with ``col(name).v``; ``col(name).o`` is its order.
    """
    o = F.col(order) if isinstance(order, str) else order
    v = F.col(value) if isinstance(value, str) else value
    return Fold("max", F.when(v.isNotNull(), F.struct(o.alias("o"), v.alias("v"))))


_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, local: Column, carry: Column) -> Column:
    if kind == "sum":
        return F.coalesce(local + carry, local, carry)
    if kind == "max":
        return F.greatest(local, carry)
    if kind == "min":
        return F.least(local, carry)
    raise ValueError(kind)


@dataclass
class Blocked:
    """Rows cut into order blocks; ``shuffled`` if already hash-partitioned by :attr:`part_cols`."""

    df: DataFrame
    keys: list[str]
    order: list[str]
    nblocks: int
    shuffled: bool = False

    @property
    def part_cols(self) -> list[str]:
        """Partitioning columns; a single block adds nothing to the keys (a
        constant column would be folded away and break partitioning reuse)."""
        return self.keys + [BLOCK] if self.nblocks > 1 else list(self.keys)

    def to_df(self) -> DataFrame:
        return self.df.drop(BLOCK, SPLIT)


def _rows_per_block(df: DataFrame, rows_per_block: int | None) -> int:
    if rows_per_block:
        return rows_per_block
    conf = df.sparkSession.conf.get("spark.tidewater.scan.rowsPerBlock", None)
    return int(conf) if conf else DEFAULT_ROWS_PER_BLOCK


def dealt(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """Hash-partition ``df``, which has ``rows`` rows, by ``columns``.

    The number of tasks follows the rows, so what a task holds in memory doesn't
    grow with the table.  Adaptive execution sizes tasks by their compressed
    bytes, and small rows pack so well that millions would share one.
    """
    spark = df.sparkSession
    tasks = math.ceil(rows / ROWS_PER_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(*columns)
    return df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *columns)


def block(df: DataFrame, keys: list[str], order: list[str], *,
          dedup_on: list[str] | None = None,
          rows_per_block: int | None = None,
          min_blocks: int | None = None,
          seed: int = 17) -> Blocked:
    """Assign order blocks; scans then shuffle the rows once, by ``(keys, block)``.

    Blocks are equi-depth ranges of ``order[0]`` (numeric), cut at approximate
    quantiles, so outlying values do not pull the rows into one block; the
    block number never decreases along a key's order.  Keys must be non-null.
    ``dedup_on`` removes repeated rows (identical copies sharing those columns)
    inside the same shuffle.  Two small jobs size the blocks: count, min and max
    of ``order[0]``, then its quantiles (a mergeable sketch; the driver receives
    one boundary per block).
    """
    first = order[0]
    grid = [i / QUANTILE_GRID for i in range(1, QUANTILE_GRID)]
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.min(first).alias("lo"),
                   F.max(first).alias("hi"),
                   F.percentile_approx(first, grid, 16 * QUANTILE_GRID).alias("q")).first()
    n, lo, hi = stats["n"] or 0, stats["lo"], stats["hi"]
    per = _rows_per_block(df, rows_per_block)
    if not keys:
        if min_blocks is None:
            min_blocks = df.sparkSession.sparkContext.defaultParallelism
        wanted = max(1, math.ceil(n / per), min_blocks)
    else:
        wanted = max(1, math.ceil(n / per))
    if lo is None or hi is None or hi == lo or n <= 1:
        wanted = 1
    if wanted == 1:
        out = df.withColumn(BLOCK, F.lit(0).cast("long"))
        nblocks = 1
    else:
        out, nblocks = _with_ranks(df, first, wanted, stats["q"])
        if keys:
            fraction = min(1.0, SAMPLES_PER_BLOCK / per)
            threshold = max(per / 2.0, n / MAX_HOT_KEYS)
            hot = (df.select(*keys).sample(fraction=fraction, seed=seed)
                   .groupBy(*keys).agg((F.count(F.lit(1)) / F.lit(fraction)).alias("_est"))
                   .where(F.col("_est") >= threshold)
                   .orderBy(F.col("_est").desc()).limit(MAX_HOT_KEYS)
                   .select(*keys, F.least(F.ceil(F.col("_est") / per), F.lit(nblocks))
                           .cast("long").alias("_kb")))
            out = out.join(F.broadcast(hot), on=keys, how="left")
            kb = F.coalesce(F.col("_kb"), F.lit(1).cast("long"))
            out = (out.withColumn(BLOCK, F.floor(F.col(BLOCK) * kb / F.lit(nblocks)).cast("long"))
                   .withColumn(SPLIT, F.col("_kb") > 1).drop("_kb"))
    b = Blocked(out, list(keys), list(order), nblocks)
    if dedup_on:
        b.shuffled = bool(b.part_cols)
        if b.shuffled:
            out = dealt(out, n, *b.part_cols)
        # identical copies fall together as whole rows, which needs no sort
        b.df = out.distinct()
    return b


def _with_ranks(df: DataFrame, first: str, wanted: int, grid: list | None):
    """Add ``BLOCK``: the equi-depth range of ``first`` among ``wanted``.

    Up to :data:`QUANTILE_GRID` blocks the boundaries come from the quantile
    grid read with the row count; more blocks need one more quantile job.
    """
    from pyspark.ml.feature import Bucketizer

    if grid and wanted <= QUANTILE_GRID:
        step = QUANTILE_GRID / wanted
        picked = [grid[min(len(grid) - 1, int(round(k * step)) - 1)] for k in range(1, wanted)]
    else:
        probs = [i / wanted for i in range(1, wanted)]
        picked = df.approxQuantile(first, probs, max(1.0 / (4 * wanted), 1e-6))
    bounds = sorted(set(float(b) for b in picked if b is not None))
    splits = [-math.inf] + [float(b) for b in bounds] + [math.inf]
    tmp = "_order_value"
    ranked = Bucketizer(splits=splits, inputCol=tmp, outputCol=BLOCK, handleInvalid="keep") \
        .transform(df.withColumn(tmp, F.col(first).cast("double")))
    ranked = ranked.withColumn(BLOCK, F.col(BLOCK).cast("long")).drop(tmp)
    return ranked, len(splits) - 1


def scan(b: Blocked, folds: dict[str, Fold], *, inclusive: bool = True) -> Blocked:
    """Add one column per fold: its value over the key's rows up to the current
    row (``inclusive``) or strictly before it."""
    df = b.df
    names = list(folds)
    for name in names:
        df = df.withColumn(f"_v_{name}", folds[name].value)
    frame_end = Window.currentRow if inclusive else -1
    w = (Window.partitionBy(*b.part_cols).orderBy(*b.order)
         .rowsBetween(Window.unboundedPreceding, frame_end))
    local = df.select("*", *[_AGG[folds[nm].kind](f"_v_{nm}").over(w).alias(f"_l_{nm}")
                             for nm in names])
    if b.nblocks > 1:
        # keys kept in one block need no carry: only the split keys are summarised
        split = F.col(SPLIT) if b.keys else F.lit(True)
        sums = [_AGG[folds[nm].kind](f"_v_{nm}").alias(f"_s_{nm}") for nm in names]
        if b.shuffled:
            # The rows' own shuffle serves here too if the same columns and rows
            # are asked of it, so other keys go after the aggregation.  The count
            # keeps Spark from leaving out the deduplication below a maximum.
            summary = (df.groupBy(*b.keys, BLOCK).agg(*sums, F.max(split).alias(SPLIT), F.count(F.lit(1)).alias("_n"))
                       .where(F.col(SPLIT) & (F.col("_n") > 0)))
        else:
            summary = df.where(split).groupBy(*b.keys, BLOCK).agg(*sums)
        wc = (Window.partitionBy(*b.keys).orderBy(BLOCK)
              .rowsBetween(Window.unboundedPreceding, -1))
        carry = summary.select(*b.keys, BLOCK, *[
            _AGG[folds[nm].kind](f"_s_{nm}").over(wc).alias(f"_c_{nm}") for nm in names])
        if not b.keys and b.nblocks <= MAX_BROADCAST_BLOCKS:
            carry = F.broadcast(carry)
        local = local.join(carry, on=b.keys + [BLOCK], how="left")
        result = [_combine(folds[nm].kind, F.col(f"_l_{nm}"), F.col(f"_c_{nm}")).alias(nm)
                  for nm in names]
        drop = [f"_c_{nm}" for nm in names]
    else:
        result = [F.col(f"_l_{nm}").alias(nm) for nm in names]
        drop = []
    out = local.select("*", *result).drop(
        *drop, *[f"_l_{nm}" for nm in names], *[f"_v_{nm}" for nm in names])
    return Blocked(out, b.keys, b.order, b.nblocks, b.shuffled)


def running(df: DataFrame, keys: list[str], order: list[str], folds: dict[str, Fold], *,
            inclusive: bool = True, dedup_on: list[str] | None = None,
            rows_per_block: int | None = None) -> DataFrame:
    """One-call form: block, scan once, drop the block column."""
    b = block(df, keys, order, dedup_on=dedup_on, rows_per_block=rows_per_block)
    return scan(b, folds, inclusive=inclusive).to_df()
