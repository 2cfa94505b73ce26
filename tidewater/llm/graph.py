"""Connected components of a link table, and a local helper for link lists."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links(a, b)`` as ``(node, component)``.

    The component is named by its smallest node.  Alternating large-star and
    small-star steps move every node's links to the smallest node it knows;
    the number of steps grows with the logarithm of the component's size.  A
    step only takes minima (combined before the shuffle) and joins links with
    one row per node, so a node with very many links is split like any skewed
    join.  Each step is checkpointed, so a lost executor costs one step.
    Links with a null end and links from a node to itself join nothing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .distinct().checkpoint())
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.union(edges.select("low", "high"))
        nearest = both.groupBy("high").agg(F.min("low").alias("least"))
        large = (both.join(nearest, "high").where("low > high")
                 .select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
                 .distinct())
        nearest = large.groupBy("high").agg(F.min("low").alias("least"))
        edges = (large.join(nearest, "high").where("low > least")
                 .select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .union(nearest).distinct().checkpoint())
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(edges.select("low", "low").distinct()))


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free hash sum of the links, to see whether a step changed them."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)


def spanning_links(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest index reachable from each of ``size`` items by links ``a[i]-b[i]``.

    Used inside a task to replace a dense set of links by one link per item
    before anything is shuffled.
    """
    label = np.arange(size)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while True:
            jumped = new[new]
            if np.array_equal(jumped, new):
                break
            new = jumped
        label = new[label]
        open_links = label[a] != label[b]
        a, b = a[open_links], b[open_links]
    return label
