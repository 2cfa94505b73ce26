"""Per-key state on live streams (``applyInPandasWithState``).

Each micro-batch hands a key's new rows to a function together with the key's
state; the function sorts the rows by the arrival column, folds them starting
from the stored state and writes the state back.  Delivery order across
micro-batches stands, so a stream cut into any number of micro-batches gives
the same rows as the batch form in :mod:`tidewater.plans.running`.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

TUMBLING_OUT = "id string, window_no long, first_seq long, last_seq long, n long, sum_vc long"
SLIDING_OUT = "id string, last_seq long, n long, sum_vc long"


def count_windows_stream(stream: DataFrame, size: int = 5, slide: int | None = None) -> DataFrame:
    """Count windows per sensor on a live stream: every ``size`` readings
    (``slide`` None) or, at every ``slide``-th reading, the last ``size``.
    State: the number of readings so far, the last ``seq`` counted and the
    most recent ``size`` readings."""
    kept = stream.where("id IS NOT NULL AND vc IS NOT NULL").select("seq", "id", "vc").dropDuplicates(["seq"])
    sliding = slide is not None

    def step(key, batches, state):
        if state.exists:
            k, last, seqs, vals = state.get
            seqs, vals = list(seqs), list(vals)
        else:
            k, last, seqs, vals = 0, None, [], []
        pdf = pd.concat(list(batches)).sort_values("seq")
        out = []
        for seq, vc in zip(pdf["seq"].to_numpy(), pdf["vc"].to_numpy()):
            k += 1
            last = int(seq)
            seqs.append(last)
            vals.append(int(vc))
            seqs, vals = seqs[-size:], vals[-size:]
            if sliding and k % slide == 0:
                out.append((key[0], last, len(vals), sum(vals)))
            elif not sliding and k % size == 0:
                out.append((key[0], k // size, seqs[0], last, size, sum(vals)))
        if last is not None:
            state.update((k, last, seqs, vals))
        cols = (["id", "last_seq", "n", "sum_vc"] if sliding else
                ["id", "window_no", "first_seq", "last_seq", "n", "sum_vc"])
        yield pd.DataFrame(out, columns=cols)

    return kept.groupBy("id").applyInPandasWithState(
        step, SLIDING_OUT if sliding else TUMBLING_OUT,
        "k long, last_seq long, seqs array<long>, vals array<int>", "append",
        GroupStateTimeout.NoTimeout)


TTL_OUT = "seq long, id string, held int"


def ttl_last_high_stream(stream: DataFrame, ttl_seconds: int = 5, high: int = 10) -> DataFrame:
    """The last level above ``high`` held in per-sensor state with a
    time-to-live refreshed by every reading (arrival time).  Each reading
    first reports the held value (null once expired), then stores its level
    if above ``high``."""
    kept = stream.where("id IS NOT NULL AND vc IS NOT NULL").select(
        "seq", "id", "vc", F.unix_micros("arrival_time").alias("arrival_us")).dropDuplicates(["seq"])
    ttl_us = ttl_seconds * 1_000_000

    def step(key, batches, state):
        held, touched, last = state.get if state.exists else (None, None, None)
        pdf = pd.concat(list(batches)).sort_values("seq")
        out = []
        for seq, vc, at in zip(pdf["seq"].to_numpy(), pdf["vc"].to_numpy(),
                               pdf["arrival_us"].to_numpy()):
            seq, vc, at = int(seq), int(vc), int(at)
            if touched is not None and at - touched >= ttl_us:
                held = None
            out.append((seq, key[0], held))
            touched = at
            if vc > high:
                held = vc
            last = seq
        if last is not None:
            state.update((held, touched, last))
        yield pd.DataFrame(out, columns=["seq", "id", "held"]).astype({"held": "Int32"})

    return kept.groupBy("id").applyInPandasWithState(
        step, TTL_OUT, "held int, touched long, last_seq long", "append",
        GroupStateTimeout.NoTimeout)
