"""SimHash fingerprints and a binary-trie self-join for near-duplicate texts."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.graph import connected_components, spanning_links
from tidewater.llm.pairing import BLOCK_ROWS, deal_pairs, meetings, pairs_of
from tidewater.session import ensure_checkpoint_dir

BITS = 64
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Shingles hashed at a time, so that a very long text needs little memory.
_PIECE = 200_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    Letters A-Z are lower-cased; words are runs without ASCII white space; a
    text with fewer than ``shingle`` words is one shingle.  A bit is set where
    more than half of the shingles' XXH64 hashes (seed 42) have it.  Null and
    blank texts give 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    total = len(words) - shingle + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, total, _PIECE):
        piece = words[at:at + _PIECE + shingle - 1]
        parts = zip(*(piece[k:] for k in range(shingle)))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int, text: str = "text") -> DataFrame:
    """Adds ``fingerprint`` (long) of column ``text``."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", simhash(text))


def close_pairs(prints: np.ndarray, cell: np.ndarray, block: np.ndarray, budget: int,
                skip: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of fingerprints of one cell that differ in at most ``budget`` bits.

    The arrays are sorted by cell, block and fingerprint, so each cell's block
    is a binary trie whose nodes are ranges.  Pairs of nodes are walked from
    the roots downwards together; going to different sides costs one bit, and
    a pair of nodes over the budget is left with all that is below it.  The
    first ``skip`` bits are equal within a cell.  Node pairs with few
    fingerprints are finished by comparing these directly.
    """
    roots = meetings(cell, block)
    pairs = [*roots, np.zeros(len(roots[0]), dtype=np.int64)]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for bit in range(BITS - skip - 1, -2, -1):
        a0, a1, b0, b1, err = pairs
        few = (a1 - a0) * (b1 - b0) <= 64 if bit >= 0 else np.ones(len(a0), dtype=bool)
        for i, j in pairs_of(*(x[few] for x in pairs[:4])):
            near = np.bitwise_count(prints[i] ^ prints[j]) <= budget
            found.append((i[near], j[near]))
        a0, a1, b0, b1, err = (x[~few] for x in pairs)
        if not len(a0):
            break
        set_before = np.r_[0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1))].astype(np.int64)
        am = a1 - (set_before[a1] - set_before[a0])
        bm = b1 - (set_before[b1] - set_before[b0])
        cross = a0 != b0
        pairs = [np.concatenate(x) for x in zip(
            (a0, am, b0, bm, err), (am, a1, bm, b1, err), (a0, am, bm, b1, err + 1),
            tuple(x[cross] for x in (am, a1, b0, bm, err + 1)))]
        keep = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= budget)
        pairs = [x[keep] for x in pairs]
    if not found:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def trie_runs(rows: int, max_bits: int) -> int:
    """Number of runs to cut the bits into, so that a node of the trie holds few of ``rows`` fingerprints."""
    runs = max_bits + 1
    while rows >> BITS // runs * (runs - max_bits) > BLOCK_ROWS and runs < BITS:
        runs += 1
    return runs


def linked_fingerprints(prints: DataFrame, max_bits: int, runs: int | None = None) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` bits.

    With the bits cut into ``runs`` runs, two such fingerprints agree in all
    but ``max_bits`` of them.  The trie is therefore built once for each choice
    of the other runs, with their bits turned to the top, and dealt out by its
    nodes at that depth: no walk has to leave such a node.  More runs give
    more, smaller nodes; :func:`trie_runs` picks their number for the table's
    size, and the links connect the same fingerprints with any.  Of the pairs
    found in a task only as many links are returned as connect the same
    fingerprints.
    """
    runs = runs or trie_runs(prints.count(), max_bits)
    width = BITS // runs
    parts = [(k * width, BITS if k == runs - 1 else (k + 1) * width) for k in range(runs)]
    tops = list(combinations(range(runs), runs - max_bits))
    masks = np.array([sum((1 << parts[k][1]) - (1 << parts[k][0]) for k in top) for top in tops], dtype=np.uint64)
    tries = F.array(*(F.struct(F.lit(n).alias("trie"), F.lit(int(mask)).alias("mask"))
                      for n, mask in enumerate(masks.view(np.int64))))
    turned = prints.select("fingerprint", F.inline(tries)).select(
        "fingerprint", "trie", F.xxhash64("trie", F.col("fingerprint").bitwiseAND(F.col("mask").cast("long")))
        .alias("node"))

    def turn(value: np.ndarray, top: tuple[int, ...]) -> np.ndarray:
        """Fingerprints with the runs ``top`` moved before the others."""
        moved, place = np.zeros_like(value), BITS
        for k in (*top, *(k for k in range(runs) if k not in top)):
            low, high = parts[k]
            place -= high - low
            moved |= (value >> np.uint64(low) & np.uint64((1 << high - low) - 1)) << np.uint64(place)
        return moved

    def walk(table: pa.Table) -> pa.Table:
        trie, value = table["trie"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
        turned = np.empty_like(value)
        for n in np.unique(trie):
            turned[trie == n] = turn(value[trie == n], tops[n])
        cell, block = table["cell"].to_numpy(), table["block"].to_numpy()
        order = np.lexsort((turned, block, cell))
        i, j = close_pairs(turned[order], cell[order], block[order], max_bits, width * (runs - max_bits))
        value = value[order].view(np.int64)
        label = spanning_links(i, j, len(value))
        moved = np.flatnonzero(label != np.arange(len(value)))
        return pa.table({"a": value[moved], "b": value[label[moved]]})

    return (deal_pairs(turned, "node", "fingerprint").groupBy("batch")
            .applyInArrow(walk, "a long, b long").where("a <> b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Groups texts whose fingerprints are linked by steps of ``max_bits`` bits or fewer.

    Returns ``(doc_id, text_hash, fingerprint, component_id, component)``, one
    row for each row of ``docs(doc_id, text)``; ``component_id`` is the
    smallest id in the group and ``component`` names the group by one of its
    fingerprints.  Equal fingerprints are joined first, so a text repeated any
    number of times takes part once.  Rows with a null id take part and get
    their group's id, null where no row of the group has one; repeated rows are
    returned as often as they come.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = (with_fingerprint(docs.select("doc_id", "text"), shingle)
              .select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint").checkpoint())
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    components = connected_components(linked_fingerprints(distinct, max_bits))
    grouped = (distinct.join(components, distinct["fingerprint"] == components["node"], "left")
               .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    ids = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    return (prints.join(grouped.drop("least").join(ids, "component"), "fingerprint")
            .select("doc_id", "text_hash", "fingerprint", "component_id", "component"))


def keep_one_each(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Rows of ``docs`` without near duplicates: of each group, one row with the smallest id.

    Among rows that repeat this id, one with the smallest text hash stays.  A
    group whose rows all have a null id keeps one of them.  All columns stay.
    """
    groups = near_duplicates(docs, shingle, max_bits).checkpoint()
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    kept = (groups.groupBy("component").agg(F.min(first).alias("first"))
            .select(F.col("first.doc_id").alias("_kept_id"), F.col("first.text_hash").alias("_kept_hash")))
    copies = groups.groupBy("doc_id", "text_hash").agg((F.count("*") > 1).alias("repeated"))
    kept = kept.join(copies, F.expr("_kept_id <=> doc_id AND _kept_hash = text_hash")).select(
        "_kept_id", "_kept_hash", F.col("repeated").alias("_repeated")).checkpoint()
    rows = docs.alias("d").join(kept, F.expr("d.doc_id <=> _kept_id AND xxhash64(d.text) = _kept_hash"))
    repeated = rows.where("_repeated").dropDuplicates(["_kept_id", "_kept_hash"])
    return rows.where("NOT _repeated").select("d.*").union(repeated.select("d.*"))
