"""Vector codes against a plain form of the method that compares every part with every entry."""

import numpy as np
import pytest

from tidewater.llm.vector_codes import LIMIT, assign, encode_vectors, squared_distances
from tidewater.session import scratch_path

SCHEMA = "vec_id long, embedding array<double>, code string, row int"


def plain_codes(vectors, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks of integer vectors in ascending order of their ids."""
    cut = [[v[p * len(v) // parts:(p + 1) * len(v) // parts] for p in range(parts)] for v in vectors]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            chosen = [nearest(v[p], book)[1] for v in cut]
            for i in set(chosen):
                own = [v[p] for v, c in zip(cut, chosen) if c == i]
                book[i] = [sum(x) // len(own) for x in zip(*own)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return [[i for _, i in f] for f in found], [sum(d for d, _ in f) for f in found], books


def test_codes_equal_the_plain_method(spark):
    random = np.random.default_rng(5)
    # few distinct values make ties and unused entries
    table = np.r_[random.integers(-3, 4, (60, 8)), random.normal(0, 900, (60, 8)).round()]
    rows = [(i, (v / 1024).tolist(), "x", 7) for i, v in enumerate(table)]
    rows += [(900, None, "x", 1), (901, [], "x", 1), (902, [None] * 8, "x", 1), (903, [float("nan")] * 8, "x", 1),
             (904, [float("-inf")] + [0.0] * 7, "x", 1), (905, [1.0] * 4, "x", 1)]
    coded = encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), scratch_path(spark, "codes"),
                           entries=16, rounds=4)
    got = coded.rows.orderBy("vec_id").collect()
    codes, errors, books = plain_codes(table.astype(int).tolist(), entries=16)
    assert [r.vec_id for r in got] == list(range(120))
    assert [r.code for r in got] == codes
    assert [r.error for r in got] == errors
    assert coded.codebooks.tolist() == books


def test_repeated_huge_and_missing_vectors(spark):
    big = [1e300, -1e300, 0.0, 0.0]
    rows = [(1, big, "a", 1), (1, big, "a", 1), (None, [0.0] * 4, None, None)]
    coded = encode_vectors(spark.createDataFrame(rows, SCHEMA), scratch_path(spark, "codes"), keep=("vec_id", "row"))
    assert sorted((r.vec_id or 0, r.row or 0, tuple(r.code), r.error) for r in coded.rows.collect()) == [
        (0, 0, (2, 2, 0, 0), 0), (1, 1, (0, 0, 0, 0), 0), (1, 1, (0, 0, 0, 0), 0)]
    assert coded.codebooks[0].ravel().tolist() == [LIMIT, LIMIT, 0]
    none = encode_vectors(spark.createDataFrame([(1, None, "a", 1)], SCHEMA), scratch_path(spark, "codes"))
    assert none.rows.columns == ["vec_id", "code", "error"] and none.rows.count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        encode_vectors(spark.createDataFrame([(1, [1.0] * 6, "a", 1)], SCHEMA), scratch_path(spark, "codes"))


def test_comparing_moved_entries_alone_changes_no_code():
    random = np.random.default_rng(1)
    part, old = random.integers(-4, 5, (500, 3)), random.integers(-4, 5, (20, 3))
    code, distance = assign(part, np.full(500, -1), np.zeros(500, int), old, np.ones(20, bool))
    new = old.copy()
    new[[3, 4, 11]] = random.integers(-4, 5, (3, 3))
    got = assign(part, code, distance, new, (new != old).any(axis=1))
    full = squared_distances(part, new)
    assert (got[0] == full.argmin(axis=1)).all() and (got[1] == full.min(axis=1)).all()


def test_distances_of_large_numbers_are_exact():
    a, b = np.array([[LIMIT, -LIMIT, 1]]), np.array([[-LIMIT, LIMIT, 0]])
    assert squared_distances(a, b).tolist() == [[2 * (2 * LIMIT) ** 2 + 1]]
