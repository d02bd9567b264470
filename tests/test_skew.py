"""Salted pairs within groups equal the plain self-join, also for hot groups."""

import itertools

from ratingkit.operators.skew import pairs_within_groups


def test_salted_pairs_equal_all_pairs(spark):
    rows = [("hot", f"i{k:03d}", k) for k in range(150)]
    rows += [("small", "i001", 1), ("small", "i002", 2), ("single", "i005", 5)]
    df = spark.createDataFrame(rows, "g STRING, item STRING, w INT")
    got = sorted(tuple(r) for r in pairs_within_groups(
        df, ["g"], "item", "a", "b", carry=["w"], rows_per_block=10).select(
        "g", "a", "b", "a_w", "b_w").collect())
    want = []
    for group in ("hot", "small", "single"):
        members = sorted((i, w) for g, i, w in rows if g == group)
        want += [(group, x[0], y[0], x[1], y[1]) for x, y in itertools.combinations(members, 2)]
    assert got == sorted(want)
