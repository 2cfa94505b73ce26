"""Near-duplicate vectors by counting collisions on one-dimensional projections."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.graph import connected_components, spanning_links
from tidewater.llm.pairing import deal_pairs, meetings, pairs_of
from tidewater.session import ensure_checkpoint_dir

#: Projections on which the collisions of a pair are counted.
WINDOWS = 64
#: Half the width of the window around a query's projection, in standard
#: deviations of the difference of a pair at the threshold.
WINDOW_WIDTH = 2.0
#: Vectors of one table that fall together by chance, on average.
CHANCE_ROWS = 8
_SEED = 20240501


class Calibration:
    """How many collisions to ask for, and how often to deal the vectors out.

    A pair at exactly the least cosine is found with probability ``recall`` or
    more; closer pairs are found more often.
    """

    def __init__(self, cosine: float, recall: float, vectors: int):
        distance = math.sqrt(2 - 2 * cosine)
        self.half_width = WINDOW_WIDTH * distance
        hit = math.erf(WINDOW_WIDTH / math.sqrt(2))
        # of the pairs that may be missed, a tenth is missed by the count
        left, self.collisions = 1.0, 0
        while left > 1 - (1 - recall) / 10:
            left -= math.comb(WINDOWS, self.collisions) * hit ** self.collisions \
                * (1 - hit) ** (WINDOWS - self.collisions)
            self.collisions += 1
        self.collisions -= 1
        self.sides = max(2, round(math.log2(max(vectors, 1) / CHANCE_ROWS + 1)))
        together = (1 - math.acos(cosine) / math.pi) ** self.sides
        self.tables = math.ceil(math.log((1 - recall) * 0.9) / math.log(1 - together))


def _directions(seed: int, size: int, count: int) -> np.ndarray:
    return np.random.default_rng([_SEED, seed, size]).standard_normal((size, count)).astype(np.float32)


def _keys(unit: np.ndarray, plan: Calibration) -> np.ndarray:
    """For each vector and table, on which side of the middle its projections lie."""
    size = unit.shape[1]
    weights = 1 << np.arange(plan.sides, dtype=np.int64)
    return np.stack([(unit @ _directions(1 + t, size, plan.sides) > 0) @ weights
                     for t in range(plan.tables)], axis=1)


def _unit(vectors: pa.Array) -> np.ndarray:
    """Vectors of one size as rows of length 1, in double precision."""
    rows = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    table = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    # scaling first keeps very large and very small components exact enough
    table = table / np.abs(table).max(axis=1, keepdims=True)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.97) -> DataFrame:
    """Links vectors with a cosine of ``cosine`` or more and names their groups.

    Takes ``vectors(vec_id, embedding)`` and returns ``(vec_id, n_links,
    component_id, kept)``, one row for each input row: the number of other
    rows linked directly, the smallest id reachable, and whether that is the
    row's own.  Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, and only vectors of one length link.  Equal
    vectors count in full but are compared once.  A null id is never kept nor
    names a group, unless nothing else can.

    A window on a single projection holds a fixed share of all vectors, so
    windows alone would compare a share of all pairs.  Vectors are therefore
    dealt out by the sides on which several projections put them, many times
    over, and the collisions of pairs that fall together are counted on
    :data:`WINDOWS` further projections.  Pairs with enough collisions are
    verified in double precision where they meet, each in one place only;
    what leaves a task is a count and one link for each vector.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = F.expr("size(embedding) > 0 AND exists(embedding, x -> x <> 0) AND forall(embedding, x -> "
                    "x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    rows = rows.withColumn("node", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")))
    distinct = (rows.where("embedding IS NOT NULL").groupBy("node")
                .agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"),
                     F.min("vec_id").alias("least")).checkpoint())
    plan = Calibration(cosine, recall, distinct.count())

    @F.arrow_udf("array<long>")
    def tables(embeddings: pa.Array) -> pa.Array:
        keys = np.zeros((len(embeddings), plan.tables), dtype=np.int64)
        sizes = embeddings.value_lengths().to_numpy()
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            keys[own] = _keys(_unit(embeddings.take(pa.array(own))).astype(np.float32), plan)
        ends = np.arange(len(embeddings) + 1, dtype=np.int32) * plan.tables
        return pa.ListArray.from_arrays(ends, keys.ravel())

    dealt = (distinct.select("node", "embedding", "copies", F.posexplode(tables("embedding")).alias("table", "side"))
             .withColumn("key", F.xxhash64(F.size("embedding"), "table", "side")))

    def count_and_verify(batch: pa.Table) -> pa.Table:
        found = [_links(batch.filter(pa.array(batch_sizes == size)), plan, cosine)
                 for batch_sizes in [batch["embedding"].combine_chunks().value_lengths().to_numpy()]
                 for size in np.unique(batch_sizes)]
        return pa.concat_tables(found)

    links = (deal_pairs(dealt, "key", "node", batch_rows=50_000).groupBy("batch")
             .applyInArrow(count_and_verify, "a long, b long, links long").checkpoint())
    groups = connected_components(links)
    known = (distinct.select("node", "copies", "least")
             .join(links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
             .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    ids = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(ids, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    grouped = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        grouped.cast("long").alias("component_id"),
        F.coalesce(F.col("vec_id") == grouped, F.lit(False)).alias("kept"))


def _links(rows: pa.Table, plan: Calibration, cosine: float) -> pa.Table:
    """For the vectors of a batch, how many rows they link with and one vector they reach."""
    order = np.lexsort((rows["block"].to_numpy(), rows["cell"].to_numpy()))
    rows = rows.take(pa.array(order))
    node, copies, table = (rows[c].to_numpy() for c in ("node", "copies", "table"))
    unit = _unit(rows["embedding"])
    single = unit.astype(np.float32)
    spots = single @ _directions(0, unit.shape[1], WINDOWS)
    keys = _keys(single, plan)
    count = np.zeros(len(node), dtype=np.int64)
    ends: list[tuple[np.ndarray, np.ndarray]] = []
    for i, j in pairs_of(*meetings(rows["cell"].to_numpy(), rows["block"].to_numpy())):
        for part in np.array_split(np.arange(len(i)), len(i) // 100_000 + 1):
            a, b = i[part], j[part]
            hits = (np.abs(spots[a] - spots[b]) <= plan.half_width).sum(axis=1)
            a, b = a[hits >= plan.collisions], b[hits >= plan.collisions]
            # a pair that falls together in several tables counts in the first
            first = (keys[a] == keys[b]).argmax(axis=1) == table[a]
            a, b = a[first], b[first]
            near = np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine
            a, b = a[near], b[near]
            np.add.at(count, a, copies[b])
            np.add.at(count, b, copies[a])
            ends.append((a, b))
    label = spanning_links(*(np.concatenate(x) for x in zip(*ends)), len(node)) if ends else np.arange(len(node))
    linked = count > 0
    return pa.table({"a": node[linked], "b": node[label[linked]], "links": count[linked]})
