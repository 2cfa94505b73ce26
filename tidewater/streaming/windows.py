"""Event-time windows on live streams with Spark's own watermark.

These are the native streaming forms: ``withWatermark`` on the event time
(``ts`` seconds as a timestamp), ``window`` / ``session_window`` grouping, and
append mode, which emits a window once the watermark has passed its end and
drops rows behind the watermark.  Spark advances the watermark once per
micro-batch, so which rows count as late depends on how the input is cut;
the exact per-row replay is :mod:`tidewater.operators.lateness`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_event_time(stream: DataFrame, ts: str = "ts", name: str = "event_time") -> DataFrame:
    return stream.withColumn(name, F.timestamp_seconds(F.col(ts)))


def window_sums(stream: DataFrame, keys: list[str], size: str, slide: str | None = None,
                delay: str = "3 seconds", value: str = "vc") -> DataFrame:
    """Per key and window: count and BIGINT sum, emitted when the window closes."""
    s = with_event_time(stream).withWatermark("event_time", delay)
    w = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return (s.groupBy(*keys, w.alias("window"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("long")).alias(f"sum_{value}"))
            .select(*keys, F.unix_seconds("window.start").alias("window_start"),
                    F.unix_seconds("window.end").alias("window_end"), "n", f"sum_{value}"))


def session_sums(stream: DataFrame, keys: list[str], gap: str | None = None,
                 gap_seconds: str | None = None, delay: str = "3 seconds",
                 value: str = "vc") -> DataFrame:
    """Per key sessions with a fixed gap, or a gap in seconds from a column."""
    s = with_event_time(stream).withWatermark("event_time", delay)
    g = F.make_interval(secs=F.col(gap_seconds)) if gap_seconds else F.lit(gap)
    return (s.groupBy(*keys, F.session_window("event_time", g).alias("session"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("long")).alias(f"sum_{value}"))
            .select(*keys, F.unix_seconds("session.start").alias("session_start"),
                    F.unix_seconds("session.end").alias("session_end"), "n", f"sum_{value}"))


def window_sums_with_lateness(stream: DataFrame, keys: list[str], size: str,
                              delay_and_lateness: str = "5 seconds", value: str = "vc") -> DataFrame:
    """Per key windows in update mode: a window's row is re-emitted whenever a
    reading arrives before the watermark (delay plus allowed lateness) has
    passed its end, each time with the corrected totals."""
    s = with_event_time(stream).withWatermark("event_time", delay_and_lateness)
    return (s.groupBy(*keys, F.window("event_time", size).alias("window"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("long")).alias(f"sum_{value}"))
            .select(*keys, F.unix_seconds("window.start").alias("window_start"), "n", f"sum_{value}"))
