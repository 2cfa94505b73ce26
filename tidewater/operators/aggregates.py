"""Aggregate expressions with partial (map-side) aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_avg(score: Column | str, weight: Column | str) -> Column:
    """``sum(score * weight) / sum(weight)`` as a double over rows where both
    are set; BIGINT products, null when the weights add up to 0."""
    s = F.col(score) if isinstance(score, str) else score
    w = F.col(weight) if isinstance(weight, str) else weight
    both = s.isNotNull() & w.isNotNull()
    num = F.sum(F.when(both, s.cast("long") * w.cast("long")))
    den = F.sum(F.when(both, w.cast("long")))
    return F.when(den != 0, num.cast("double") / den.cast("double"))
