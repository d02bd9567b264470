"""The hash-prefix forest against comparing every query with every vector."""

import math

import numpy as np
import pytest

from ratingkit.llm import nearest_vectors as nv


def frame(spark, rows):
    return spark.createDataFrame([(int(i), None if v is None else [None if x is None else float(x) for x in v], "x")
                                  for i, v in rows], "vec_id long, embedding array<double>, score string")


def brute_force(rows, asked, count=5):
    rows = [(i, np.array(v)) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and any(v)]
    found = {}
    for i, v in rows:
        if asked(i):
            scores = [(-float(v @ w) / math.sqrt(v @ v) / math.sqrt(w @ w), j) for j, w in rows if j != i]
            found[i] = [(j, -s) for s, j in sorted(scores)[:count]]
    return found


def search(spark, rows, every=5):
    vectors = frame(spark, rows)
    found = {}
    for row in nv.nearest_vectors(vectors, vectors.filter(f"vec_id % {every} = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(found[row.query_id])
    return found


def recall(got, want):
    hits = [len({j for j, _ in got.get(i, [])} & {j for j, _ in best}) / len(best) for i, best in want.items() if best]
    return sum(hits) / len(hits)


@pytest.mark.parametrize("noise", [0.1, 0.5, 100])
def test_recall_and_scores(spark, noise):
    random = np.random.default_rng(3)
    centres = random.standard_normal((40, 32))
    rows = [(i, (centres[i % 40] + noise * random.standard_normal(32)).tolist()) for i in range(9000)]
    got, want = search(spark, rows, 50), brute_force(rows, lambda i: i % 50 == 0)
    assert got.keys() == want.keys() and recall(got, want) >= 0.95
    exact = {i: dict(brute_force([rows[i], *(rows[j] for j, _ in found)], lambda k: k == i)[i])
             for i, found in list(got.items())[:20]}
    assert all(math.isclose(s, exact[i][j], rel_tol=1e-12) for i in exact for j, s in got[i])


def test_copies_and_odd_vectors(spark):
    random = np.random.default_rng(4)
    same = random.standard_normal(8).tolist()
    rows = [(i, same) for i in range(60)] + [(i, random.standard_normal(8).tolist()) for i in range(60, 90)]
    odd = [None, [0.0] * 8, [None] + [1.0] * 7, [math.nan] * 8, [math.inf] + [1.0] * 7, [1.0] * 3, []]
    got = search(spark, rows + list(enumerate(odd, 100)), 1)
    want = brute_force(rows, lambda i: True)
    assert got.keys() == want.keys() and recall({i: v for i, v in got.items() if i >= 60}, {i: v for i, v in want.items() if i >= 60}) >= 0.9
    for i in range(60):
        assert [j for j, _ in got[i]] == [j for j in range(6) if j != i][:5]


@pytest.mark.parametrize("rows", [[], [(5, [1.0, 2.0])], [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (5, [-1.0, 0.0])]])
def test_few_vectors_are_all_found(spark, rows):
    got, want = search(spark, rows), brute_force(rows, lambda i: i % 5 == 0)
    assert {i: [j for j, _ in v] for i, v in got.items()} == {i: [j for j, _ in v] for i, v in want.items() if v}


def test_repeated_rows_count_once(spark):
    rows = [(i, [1.0, i]) for i in range(12)] * 2
    assert [j for j, _ in search(spark, rows)[5]] == [6, 4, 7, 8, 9]
