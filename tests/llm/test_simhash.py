"""SimHash near-duplicate groups against a brute-force comparison of all pairs."""

import numpy as np
import pytest
import xxhash

from tidewater.llm.graph import connected_components
from tidewater.llm.simhash import (close_pairs, fingerprint, keep_one_each, linked_fingerprints, near_duplicates,
                                   trie_runs)

SCHEMA = "doc_id long, text string, fingerprint string"


def slow_fingerprint(text, n=3):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lower = lower.replace(space, " ")
    words = [w for w in lower.split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: copies, near copies, short, blank, null and repeated rows."""
    rng = np.random.default_rng(5)
    words = ["river", "Level", "gauge", "été", "水位", "flow", "x y", "gate", "Rain", "dry"]
    out = []
    for k in range(60):
        base = [str(w) for w in rng.choice(words, 120)]
        out.append((100 + k, " ".join(base)))
        if k % 3 == 0:
            base[int(rng.integers(120))] = "changed"
            out.append((300 + k, "\n".join(base)))
        if k % 5 == 0:
            out.append((500 + k, " ".join(base).upper()))
    out += [(1, ""), (2, None), (3, " \t"), (4, "one"), (5, "One"), (None, "one"), (None, "lone text"),
            (7, "same id"), (7, "same id"), (7, "other text of this id"), (8, "word " * 30000)]
    return out


def brute_force(rows, budget=3):
    prints = [slow_fingerprint(t) for _, t in rows]
    label = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(i):
                if (prints[i] ^ prints[j]).bit_count() <= budget and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    least = {}
    for (doc, _), group in zip(rows, label):
        if doc is not None:
            least[group] = min(doc, least.get(group, doc))
    return prints, [least.get(g) for g in label], label


def test_fingerprint_matches_definition(rows):
    for _, text in rows:
        assert fingerprint(text, 3) % 2**64 == slow_fingerprint(text)


def test_groups_match_brute_force(spark, rows):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    got = near_duplicates(docs).collect()
    prints, components, _ = brute_force(rows)
    key = lambda x: tuple((v is None, v) for v in x)
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got), key=key) == \
        sorted(((i, p, c) for (i, _), p, c in zip(rows, prints, components)), key=key)


def test_one_row_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    kept = keep_one_each(docs)
    assert kept.columns == docs.columns
    _, components, label = brute_force(rows)
    assert sorted(str(r.doc_id) for r in kept.collect()) == \
        sorted(str(c) for c in {g: c for g, c in zip(label, components)}.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(docs).count() == 0 and keep_one_each(docs).count() == 0


def test_trie_walk_finds_all_close_pairs():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 48, (40, 30, 3)).astype(np.uint64)
    prints = np.unique(np.bitwise_xor.reduce(flips, axis=2) ^ centres[:, None])
    prints &= np.uint64(2**48 - 1)
    cell = np.zeros(len(prints), dtype=np.int64)
    for blocks in (1, 2):
        block = np.arange(len(prints)) % blocks
        order = np.lexsort((prints, block, cell))
        p, b = prints[order], block[order]
        i, j = close_pairs(p, cell, b, 3, 16)
        want = {(x, y) for x in range(len(p)) for y in range(x + 1, len(p))
                if int(p[x] ^ p[y]).bit_count() <= 3 and (blocks == 1 or b[x] != b[y])}
        assert set(zip(i.tolist(), j.tolist())) == want and len(i) == len(want)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}


def test_links_do_not_depend_on_the_number_of_runs(spark):
    rng = np.random.default_rng(8)
    centres = rng.integers(0, 2**63, 60, dtype=np.uint64) * np.uint64(2)
    flips = np.uint64(1) << rng.integers(0, 64, (60, 5, 2)).astype(np.uint64)
    prints = np.unique(np.bitwise_xor.reduce(flips, axis=2) ^ centres[:, None])
    values = prints.view(np.int64).tolist()
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    close = [(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= 3]
    want = components(close)
    assert len(set(want.values())) > 20
    for runs in (4, 5, 6):
        got = [(r.a, r.b) for r in linked_fingerprints(table, 3, runs).collect()]
        assert components(got) == want
        assert all(((a ^ b) % 2**64).bit_count() <= 3 or want[a] == want[b] for a, b in got)


def components(links):
    """The smallest value that each linked value reaches."""
    least = {v: v for link in links for v in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if (least[a], least[b]) != (low, low):
                least[a] = least[b] = low
                changed = True
    return least


def test_larger_tables_get_smaller_nodes():
    assert [trie_runs(n, 3) for n in (0, 10**6, 10**9, 10**10, 10**12)] == [4, 4, 5, 5, 6]
    assert trie_runs(10**12, 0) == 1
