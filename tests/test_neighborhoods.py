"""Overlaps counted by blocks of raters and requests, against brute force."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratingkit.operators import cf, neighborhoods

RATINGS = "user_id long, business_id long, stars double"


@pytest.fixture(scope="module")
def ratings():
    """Made-up ratings in which everyone tends to rate business 0."""
    draw = random.Random(3)
    return {(u, b): float(draw.randint(1, 5)) for u in range(120)
            for b in {0 if draw.random() < 0.3 else draw.randrange(25) for _ in range(draw.randint(1, 9))}}


@pytest.fixture(scope="module")
def requests():
    draw = random.Random(4)
    return sorted({(draw.randrange(130), draw.choice([0, draw.randrange(27)])) for _ in range(200)})


def jaccard(a, b):
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("blocks", [{}, {"raters_per_block": 7, "requests_per_block": 5}])
def test_neighbors_match_brute_force(spark, ratings, requests, blocks):
    train = spark.createDataFrame([(u, b, s) for (u, b), s in ratings.items()], RATINGS)
    pairs = spark.createDataFrame(requests, "user_id long, business_id long")
    rated = {u: {b for v, b in ratings if v == u} for u, _ in ratings}
    raters = {b: {u for u, c in ratings if c == b} for _, b in ratings}
    known = cf.RatingStats(train)
    inputs = pairs, train, known.histories(), known.of("business_id"), F.col("stars")

    want = {(u, i, v): (jaccard(rated[u], rated[v]), ratings[v, i]) for u, i in requests if u in rated
            for v in raters.get(i, ()) if v != u and rated[u] & rated[v]}
    got = neighborhoods.similar_raters(*inputs, **blocks).collect()
    assert len(got) == len(want)
    assert {tuple(r[:3]): r["similarity"] for r in got} == pytest.approx({k: w for k, (w, _) in want.items()})
    assert {tuple(r[:3]): r["neighbor_stars"] for r in got} == {k: s for k, (_, s) in want.items()}

    sums = {tuple(r[:2]): tuple(r[2:]) for r in neighborhoods.rater_support(*inputs, **blocks).collect() if r["neighbors"]}
    assert set(sums) == {k[:2] for k in want}
    for pair, found in sums.items():
        rows = [v for k, v in want.items() if k[:2] == pair]
        assert found == pytest.approx((len(rows), sum(w for w, _ in rows), sum(w * s for w, s in rows)))

    shared = {(r["user_id"], r["business_id"], r["neighbor_id"]): (r["shared"], r["raters"], r["neighbor_stars"])
              for r in neighborhoods.common_raters(*inputs, **blocks).collect()}
    assert shared == {(u, i, j): (len(raters[i] & raters[j]), len(raters[i]), ratings[u, j]) for u, i in requests
                      if u in rated and i in raters for j in rated[u] if raters[i] & raters[j]}


def test_comparisons_are_not_shuffled(spark):
    """300 requests for a business with 3000 raters are 900,000 comparisons, but few rows to move."""
    train = spark.range(3300).selectExpr("id AS user_id", "explode(if(id < 3000, array(0L, 1L), array(1L))) AS business_id",
                                         "3.0D AS stars")
    pairs = spark.range(3000, 3300).selectExpr("id AS user_id", "0L AS business_id")
    result = cf.predict_user_cf(pairs, train)
    assert result.count() == 300
    nodes, written = [result._jdf.queryExecution().executedPlan()], []
    while nodes:
        node = nodes.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            nodes.append(node.plan())
        nodes += [node.children().apply(k) for k in range(node.children().size())]
        if name == "ShuffleExchangeExec":
            written.append(node.metrics().apply("shuffleRecordsWritten").value())
    assert max(written, default=0) < 10_000


def test_long_history_is_sent_once_per_group(spark):
    """One person who rated 400 requested businesses sends 400 ratings to each group, not 400 times 400."""
    train = spark.range(400).selectExpr("0L AS user_id", "id AS business_id", "3.0D AS stars").union(
        spark.range(400).selectExpr("id + 1", "id", "4.0D"))
    pairs = spark.range(400).selectExpr("id + 1 AS user_id", "(id + 1) % 400 AS business_id")
    known = cf.RatingStats(train)

    def received(rows: pa.Table) -> pa.Table:
        return rows.select(["user_id", "rated"])

    groups = neighborhoods.neighborhoods(pairs, train, known.histories(), known.of("business_id"), F.col("stars")).applyInArrow(
        received, "user_id long, rated array<long>")
    assert groups.filter("user_id = 0").agg(F.sum(F.size("rated"))).first()[0] == 400
