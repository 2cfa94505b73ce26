"""Time and count windows over epoch-second event times.

Windows are ``[start, start + size)`` with ``start`` a multiple of ``slide``
(``slide == size`` for tumbling windows), aligned to the epoch also for small
or negative times, and exist only once a row falls in them.  Batch windows are
computed with integer arithmetic on the ``ts`` column, so the aggregation is a
plain hash aggregate with map-side combine; streaming jobs use Spark's
``window`` on an event-time column (see ``tidewater.streaming``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.render import floor_to
from tidewater.operators import prefix


def tumbling_start(ts: Column | str, size: int) -> Column:
    """Start of the tumbling window of ``size`` seconds holding ``ts``."""
    return floor_to(ts, size)


def sliding_starts(ts: Column | str, size: int, slide: int) -> Column:
    """Array of the starts of every ``size``/``slide`` window holding ``ts``.

    A row falls in ``ceil(size / slide)`` windows at most; the array is built
    with ``sequence`` so no row is joined against a window table.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    last = floor_to(t, slide)
    first = floor_to(t - F.lit(size) + F.lit(slide), slide)
    return F.sequence(first, last, F.lit(slide).cast("long"))


def with_tumbling(df: DataFrame, ts: str, size: int, name: str = "window_start") -> DataFrame:
    return df.withColumn(name, tumbling_start(F.col(ts), size))


def with_sliding(df: DataFrame, ts: str, size: int, slide: int,
                 name: str = "window_start") -> DataFrame:
    """One row per (input row, window holding it)."""
    starts = sliding_starts(F.col(ts).cast("long"), size, slide)
    return df.withColumn(name, F.explode(starts)).where(
        (F.col(name) <= F.col(ts)) & (F.col(ts) < F.col(name) + F.lit(size)))


def window_sums(df: DataFrame, keys: list[str], ts: str, value: str, size: int,
                slide: int | None = None) -> DataFrame:
    """Per key and window: row count ``n`` and BIGINT ``sum_<value>``."""
    slide = slide or size
    w = with_tumbling(df, ts, size) if slide == size else with_sliding(df, ts, size, slide)
    return (w.groupBy(*keys, "window_start")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.col(value).cast("long")).alias(f"sum_{value}"))
            .withColumn("window_end", F.col("window_start") + F.lit(size)))


def interval_sessions(df: DataFrame, keys: list[str], ts: str, end: Column, *,
                      dedup_on: list[str] | None = None,
                      rows_per_block: int | None = None) -> DataFrame:
    """Label rows with ``session_start``: each row opens ``[ts, end)`` and
    overlapping or touching intervals of one key merge.

    Rows are ordered by event time.  A row starts a new session when its ``ts``
    lies beyond the largest ``end`` of all earlier rows of its key; the session
    start is then the latest such starting ``ts``.  Both are blocked prefix
    scans, so a key with most of the rows is still spread over many tasks.
    """
    d = df.withColumn("_end", end.cast("long"))
    b = prefix.block(d, keys, [ts, "seq"], dedup_on=dedup_on, rows_per_block=rows_per_block)
    b = prefix.scan(b, {"_prev_end": prefix.fold_max("_end")}, inclusive=False)
    starts = F.col("_prev_end").isNull() | (F.col(ts) > F.col("_prev_end"))
    b.df = b.df.withColumn("_start", F.when(starts, F.col(ts)))
    b = prefix.scan(b, {"session_start": prefix.fold_max("_start")}, inclusive=True)
    return b.to_df().drop("_prev_end", "_start")


def session_totals(df: DataFrame, keys: list[str], ts: str, end: Column,
                   value: str = "vc", *, dedup_on: list[str] | None = None,
                   rows_per_block: int | None = None) -> DataFrame:
    """One row per session: start, end (largest interval end), n, BIGINT sum."""
    labelled = interval_sessions(df, keys, ts, end, dedup_on=dedup_on,
                                 rows_per_block=rows_per_block)
    return (labelled.groupBy(*keys, "session_start")
            .agg(F.max("_end").alias("session_end"), F.count(F.lit(1)).alias("n"),
                 F.sum(F.col(value).cast("long")).alias(f"sum_{value}")))


def numbered(df: DataFrame, keys: list[str], order: list[str], *,
             dedup_on: list[str] | None = None,
             rows_per_block: int | None = None) -> DataFrame:
    """Add ``k``: the row's 1-based position within its key in ``order``."""
    return prefix.running(df, keys, order, {"k": prefix.fold_count()},
                          dedup_on=dedup_on, rows_per_block=rows_per_block)


def count_tumbling(numbered_df: DataFrame, keys: list[str], size: int,
                   value: str = "vc", order: str = "seq") -> DataFrame:
    """Every ``size`` consecutive rows of a key; incomplete tails are dropped."""
    g = numbered_df.withColumn("window_no", F.floor((F.col("k") - 1) / size).cast("long") + 1)
    return (g.groupBy(*keys, "window_no")
            .agg(F.min(order).alias(f"first_{order}"), F.max(order).alias(f"last_{order}"),
                 F.count(F.lit(1)).alias("n"),
                 F.sum(F.col(value).cast("long")).alias(f"sum_{value}"))
            .where(F.col("n") == size))


def count_sliding(numbered_df: DataFrame, keys: list[str], size: int, slide: int,
                  value: str = "vc", order: str = "seq") -> DataFrame:
    """At every ``slide``-th row ``K`` of a key, fold rows ``max(1, K-size+1)..K``.

    Each row ``k`` is sent to the firings ``K`` in ``[k, k + size)`` that are
    multiples of ``slide`` (at most ``ceil(size / slide)`` of them) and the
    firings are summed with an ordinary aggregate; a firing exists only if row
    ``K`` itself exists.  No self-join and no per-key sort is needed.
    """
    k = F.col("k")
    first_fire = ((k + slide - 1) / slide).cast("long") * slide
    fires = F.sequence(first_fire, k + size - 1, F.lit(slide).cast("long"))
    e = numbered_df.withColumn("_fire", F.explode(
        F.when(first_fire <= k + size - 1, fires).otherwise(F.array().cast("array<long>"))))
    return (e.groupBy(*keys, "_fire")
            .agg(F.max("k").alias("_maxk"), F.max(order).alias(f"last_{order}"),
                 F.count(F.lit(1)).alias("n"),
                 F.sum(F.col(value).cast("long")).alias(f"sum_{value}"))
            .where(F.col("_maxk") == F.col("_fire"))
            .drop("_maxk", "_fire"))
