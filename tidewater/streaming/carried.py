"""Running results on a stream that go on where the last micro-batch ended.

A micro-batch is scanned like a stored table, so a busy key is spread over many
tasks.  What earlier micro-batches add to a key (its count, total, last level or
best levels) is one row of a small state, joined to the key's results; a
micro-batch writes the rows of its own keys.
Records count in the order in which they come: one that comes late is counted
then, and none is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators import prefix
from tidewater.operators.running import largest, running_top_k
from tidewater.plans.running import changes
from tidewater.streaming.deliveries import BatchWriter
from tidewater.streaming.state import State

#: From the state before a micro-batch and its rows to ``(results, rows added to the state)``.
Step = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


def carry_on(state: State, step: Step, write: BatchWriter) -> BatchWriter:
    """A micro-batch writer that passes ``step`` the state before the micro-batch.

    The state is written last and under the number of the micro-batch, so one
    that is repeated after a crash starts from the same state again.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        results, added = step(state.read(batch.sparkSession, batch_id), batch)
        write(results, batch_id)
        state.add(added, batch_id)

    return each


def counts(keys: list[str], order: str) -> Step:
    """Adds ``n``: how many records with the same ``keys`` have come so far.

    State: ``keys`` and ``n``, added up.
    """

    def step(before: DataFrame, batch: DataFrame):
        rows = (prefix.running(batch, keys, [order], {"_new": prefix.fold_count()})
                .join(before, keys, "left")
                .withColumn("n", F.col("_new") + F.coalesce("n", F.lit(0))).drop("_new"))
        return rows, batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    return step


def jumps(limit: int = 10, initial: int = 0) -> Step:
    """Readings more than ``limit`` away from the sensor's previous level
    (``initial`` at first).  State: ``id``, ``seq`` and ``vc`` of the last reading, the newest row."""

    def step(before: DataFrame, batch: DataFrame):
        rows = (prefix.running(batch, ["id"], ["seq"], {"_last": prefix.fold_last("seq", "vc")}, inclusive=False)
                .join(before.select("id", F.col("vc").alias("_held")), "id", "left")
                .withColumn("prev_vc", F.coalesce("_last.v", "_held", F.lit(initial)))
                .where(F.abs(F.col("vc").cast("long") - F.col("prev_vc")) > limit)
                .select("seq", "id", "prev_vc", "vc"))
        # the batch's last reading replaces the one held, even if it is an older one that came late
        return rows, batch.groupBy("id").agg(F.max("seq").alias("seq"), F.max_by("vc", "seq").alias("vc"))

    return step


def total_changes(before: DataFrame, batch: DataFrame):
    """Changelog of each sensor's level total.  State: ``id`` and ``total``, added up."""
    level = F.col("vc").cast("long")
    rows = (prefix.running(batch, ["id"], ["seq"], {"_k": prefix.fold_count(), "_s": prefix.fold_sum(level)})
            .join(before, "id", "left"))
    log = changes(rows, (F.col("_k") == 1) & F.col("total").isNull(),
                  F.col("_s") + F.coalesce("total", F.lit(0)))
    return log, batch.groupBy("id").agg(F.sum(level).alias("total"))


def top_levels(k: int = 3) -> Step:
    """Adds ``top``: the sensor's ``k`` highest levels so far.  State: ``id`` and ``best`` (see :func:`best_of`)."""

    def step(before: DataFrame, batch: DataFrame):
        rows = running_top_k(prefix.block(batch, ["id"], ["seq"]), "vc", k, "_new").join(before, "id", "left")
        held = F.coalesce("best", F.array().cast("array<int>"))
        rows = rows.withColumn("top", largest(F.concat(held, "_new"), k)).drop("_new", "best")
        rank = F.row_number().over(Window.partitionBy("id").orderBy(F.col("vc").desc()))
        added = (batch.select("id", "vc", rank.alias("_r")).where(F.col("_r") <= k)
                 .groupBy("id").agg(F.collect_list("vc").alias("best")))
        return rows, added

    return step


def best_of(k: int = 3) -> Callable[[DataFrame], DataFrame]:
    """The ``k`` highest of several lists of each sensor."""
    return lambda rows: rows.groupBy("id").agg(largest(F.flatten(F.collect_list("best")), k).alias("best"))
