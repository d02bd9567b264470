"""Trust against the exact solution of its equations."""

import numpy as np
import pytest

from ratingkit.operators import trust


def solve(friends):
    people = sorted(friends)
    flow = np.zeros((len(people), len(people)))
    for j, person in enumerate(people):
        own = {f for f in friends[person] or [] if f in friends and f != person}
        for i, other in enumerate(people):
            flow[i, j] = (other in own) / len(own) if own else 1 / len(people)
    return dict(zip(people, np.linalg.solve(np.eye(len(people)) - 0.85 * flow, np.full(len(people), 0.15))))


# Made up for the test: a chain, a closed pair, people without friends, unknown, repeated and own names.
ODD = {"a": ["b"], "b": ["c", "c", None, "nobody"], "c": ["c"], "d": ["e"], "e": ["d"], "f": [], "g": None, "h": ["a", "d", "h"]}


@pytest.mark.parametrize("friends", [ODD, {"a": []}, {}, {
    f"u{i}": [f"u{int(j)}" for j in np.random.default_rng(i).integers(0, 200, i % 9) ** 2 // 200] + ["u0"] * (i % 3 > 0) for i in range(200)}])
def test_trust_solves_its_equations(spark, friends):
    profiles = spark.createDataFrame(list(friends.items()), "user_id string, friends array<string>")
    got = {r.user_id: r for r in trust.reviewer_trust(profiles).collect()}
    assert got.keys() == friends.keys()
    want = solve(friends) if friends else {}
    for person, row in got.items():
        assert abs(row.trust / want[person] - 1) < 1e-4
        assert row.n_named_by == sum(person in (f or []) for p, f in friends.items() if p != person)
