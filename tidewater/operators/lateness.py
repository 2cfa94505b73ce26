"""Event-time progress replayed exactly from the arrival order.

A streaming engine's watermark is the largest event time seen so far less a
delay.  For a stored arrival log the exact value each row met is the prefix
maximum of event time over the rows that arrived before it; it is computed
with a global blocked prefix scan (see :mod:`tidewater.operators.prefix`), so
the audit runs in parallel over blocks of the log, never in one task.
Watermark-driven results (window firing, dropping, lateness revisions,
deadline timers) are then ordinary filters and aggregates, identical however
a live stream would have been cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.render import floor_to
from tidewater.operators import prefix


def with_prior_max(df: DataFrame, ts: str = "ts", order: str = "seq",
                   name: str = "prior_max_ts", dedup_on: list[str] | None = None) -> DataFrame:
    """Add ``name``: the largest ``ts`` among rows strictly earlier in ``order``."""
    return prefix.running(df, [], [order], {name: prefix.fold_max(ts)},
                          inclusive=False, dedup_on=dedup_on)


def audit(df: DataFrame, delay_seconds: int, ts: str = "ts", order: str = "seq",
          dedup_on: list[str] | None = None) -> DataFrame:
    """Label rows with the watermark they met and whether they were out of
    order or late.  Watermark = prior max * 1000 - delay * 1000 - 1 (ms)."""
    out = with_prior_max(df, ts, order, dedup_on=dedup_on)
    prior = F.col("prior_max_ts")
    wm = prior * 1000 - F.lit(delay_seconds * 1000 + 1)
    return (out.withColumn("watermark_ms", wm)
            .withColumn("out_of_order", F.coalesce(F.col(ts) < prior, F.lit(False)))
            .withColumn("late", F.coalesce(F.col(ts) * 1000 <= F.col("watermark_ms"),
                                           F.lit(False))))


def window_status(df: DataFrame, size: int, delay: int, lateness: int = 0,
                  ts: str = "ts", prior: str = "prior_max_ts") -> DataFrame:
    """Add ``window_start`` and ``status`` for tumbling windows of ``size``:

    * ``on_time``  -- the window had not fired when the row arrived
      (``prior < end + delay``);
    * ``revision`` -- it had fired but was still open for late rows
      (``end + delay <= prior < end + delay + lateness``);
    * ``closed``   -- it had already been discarded.
    """
    start = floor_to(ts, size)
    end = start + F.lit(size)
    p = F.col(prior)
    status = (F.when(p.isNull() | (p < end + delay), F.lit("on_time"))
              .when(p < end + delay + lateness, F.lit("revision"))
              .otherwise(F.lit("closed")))
    return df.withColumn("window_start", start).withColumn("status", status)


def first_order_at_or_above(data: DataFrame, queries: DataFrame, ts: str, order: str,
                            query_ts: str, name: str) -> DataFrame:
    """For every query row, the smallest ``order`` among data rows whose ``ts``
    is at least ``query_ts`` (null if none): when event time first reached it.

    Only the first row of each point in time and each time asked for once take
    part.  They are merged into one sequence by descending time (data first on
    ties), over which a running minimum of ``order`` is taken as a global
    blocked prefix scan.  Query rows then look up their time.
    """
    first = data.groupBy(F.col(ts).alias("_t")).agg(F.min(order).alias("_v"))
    asked = queries.select(F.col(query_ts).alias("_q")).where("_q IS NOT NULL").distinct()
    steps = first.select((F.col("_t") * -2).alias("_o"), "_v", F.lit(None).cast("long").alias("_q")).unionByName(
        asked.select((F.col("_q") * -2 + 1).alias("_o"), F.lit(None).cast("long").alias("_v"), "_q"))
    found = prefix.running(steps, [], ["_o"], {name: prefix.fold_min("_v")}).where("_q IS NOT NULL")
    return queries.join(found.select("_q", name), F.col(query_ts) == F.col("_q"), "left").drop("_q")
