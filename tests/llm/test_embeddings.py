"""Vector groups against the cosines of all pairs."""

import numpy as np
import pytest

from tidewater.llm.embeddings import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, component_id string"


def brute_force(vectors, cosine):
    good = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v)
            for v in vectors]
    unit = np.array([np.array(v, dtype=float) / np.linalg.norm(np.array(v, dtype=float)) if g else np.zeros(32)
                     for v, g in zip(vectors, good)])
    near = unit @ unit.T >= cosine
    near[np.diag_indices(len(near))] = False
    return near


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: groups of near copies, pairs at every cosine, exact copies and unusable ones."""
    rng = np.random.default_rng(2)
    base = rng.standard_normal((700, 32))
    near = base[:300] + rng.standard_normal((300, 32)) * rng.uniform(0.05, 0.6, (300, 1))
    group = base[0] + 0.1 * rng.standard_normal((150, 32))
    rows = [v.astype(np.float32).tolist() for v in [*base, *near, *group, *base[5:15], base[7] * 2]]
    return rows + [None, [], [0.0] * 32, [float("nan")] * 32, [1.0] * 31 + [None], [float("inf")] * 32]


def test_links_and_groups(spark, vectors):
    frame = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], SCHEMA)
    got = {r.vec_id: r for r in near_duplicate_vectors(frame).collect()}
    near = brute_force(vectors, 0.9)
    assert sorted(got) == list(range(len(vectors)))
    want, have = near.sum(axis=1), np.array([got[i].n_links for i in range(len(vectors))])
    assert (have <= want).all() and have.sum() >= 0.95 * want.sum()
    for i, row in got.items():
        assert row.kept == (row.component_id == i) and row.component_id <= i
        assert (row.n_links == 0) <= (row.component_id == i)
    assert all(got[i].n_links == 0 for i in range(len(vectors) - 6, len(vectors)))
    assert len({got[i].component_id for i in range(1000, 1150)} | {got[0].component_id}) == 1


def test_repeated_and_null_ids(spark):
    one, other = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    frame = spark.createDataFrame([(5, one, ""), (5, one, ""), (None, one, ""), (None, other, ""), (9, [2.0], "")], SCHEMA)
    got = sorted(map(tuple, near_duplicate_vectors(frame).collect()), key=str)
    assert got == sorted([(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (None, 0, None, False),
                          (9, 0, 9, True)], key=str)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
