"""Stream-style joins expressed as equi-joins Spark can partition.

* :func:`window_join`  -- pairs in the same key and tumbling window.
* :func:`interval_join` -- pairs with ``left.t + lower <= right.t <= left.t +
  upper``.  Both sides are cut into time buckets of the interval's width; a
  right row is copied into the (at most two) buckets its interval touches, so
  the join is an equi-join on ``(key, bucket)`` and a hot key is spread over
  its buckets instead of forming one giant cross product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.render import floor_to

def co_partition(df: DataFrame, keys: list[str], dedup_on: list[str] | None = None) -> DataFrame:
    """Hash-partition by ``keys`` and drop repeated rows (identical copies
    sharing ``dedup_on``) inside that same shuffle."""
    out = df.repartition(*[F.col(k) for k in keys])
    if dedup_on:
        out = out.dropDuplicates(keys + list(dedup_on))
    return out


def window_join(left: DataFrame, right: DataFrame, key: str, lt: str, rt: str, size: int, *,
                left_dedup: list[str] | None = None,
                right_dedup: list[str] | None = None) -> DataFrame:
    """Pairs with equal ``key`` whose times fall in the same ``size`` window;
    adds ``window_start``.  Column names of the two sides must not clash."""
    lw = co_partition(left.withColumn("window_start", floor_to(lt, size)),
                      [key, "window_start"], left_dedup)
    rw = co_partition(right.withColumn("window_start", floor_to(rt, size)),
                      [key, "window_start"], right_dedup)
    return lw.join(rw, on=[key, "window_start"], how="inner")


def interval_join(left: DataFrame, right: DataFrame, key: str, lt: str, rt: str,
                  lower: int, upper: int, *, left_dedup: list[str] | None = None,
                  right_dedup: list[str] | None = None) -> DataFrame:
    """Pairs with equal ``key`` and ``left.lt + lower <= right.rt <= left.lt + upper``
    (bounds inclusive).  Column names of the two sides must not clash."""
    width = max(1, upper - lower)
    lb = left.withColumn("_b", F.floor(F.col(lt) / width).cast("long"))
    # left time lies in [rt - upper, rt - lower]: copy the right row into those buckets
    first = F.floor((F.col(rt) - upper) / width).cast("long")
    last = F.floor((F.col(rt) - lower) / width).cast("long")
    rb = right.withColumn("_b", F.explode(F.sequence(first, last)))
    lb = co_partition(lb, [key, "_b"], left_dedup)
    rb = co_partition(rb, [key, "_b"], right_dedup)
    cond = ((F.col(rt) >= F.col(lt) + lower) & (F.col(rt) <= F.col(lt) + upper))
    return lb.join(rb, on=[key, "_b"], how="inner").where(cond).drop("_b")
