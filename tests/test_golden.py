"""A hand-checked fixture of eleven ratings that pins every predictor's rules.

    |    | a | b | c | d | e |
    | u1 | 5 | 3 | 4 |   |   |
    | u2 | 4 | 2 |   |   |   |
    | u3 |   | 1 | 2 | 5 |   |
    | u4 | 3 |   |   | 4 |   |
    | u5 |   |   |   |   | 2 |
"""

import math

import pytest
from pyspark.sql import functions as F

from ratingkit.functions.expressions import md5_prefix_int
from ratingkit.operators import cf, evaluation, lsh, similarity

TRAIN = [("u1", "a", 5.0), ("u1", "b", 3.0), ("u1", "c", 4.0), ("u2", "a", 4.0), ("u2", "b", 2.0),
         ("u3", "b", 1.0), ("u3", "c", 2.0), ("u3", "d", 5.0), ("u4", "a", 3.0), ("u4", "d", 4.0),
         ("u5", "e", 2.0)]
LABELLED = [("u1", "a", 5.0), ("u1", "d", 5.0), ("u1", "z", 3.0), ("u2", "c", 3.0), ("u3", "a", 1.0),
            ("u4", "b", 2.0), ("u5", "a", 3.0), ("u9", "a", 4.0), ("u9", "z", 5.0)]

# Expected predictions, in the order of LABELLED.
USER_CF = [4.590909, 5.722222, 4, 2.818182, 3.291667, 2.3, 2, 0, 0]
ITEM_CF = [5, 5.5, 0, 3, 3.375, 1.166667, 4, 4, 0]
LSH_ITEM_CF = [5, 4.5, 0, 3, 3, 1, 4, 4, 0]
ITEM_BASELINE = [5, 4.5, 0, 3, 4, 2, 4, 4, 0]
USER_CF_LOO = [5.181818, 6.666667, 4, 2.727273, 3.666667, 1.5, 2, 0, 0]
ITEM_CF_LOO = [5.571429, 6.2, 0, 3, 3, 0.666667, 4, 4, 0]


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(TRAIN, "user_id STRING, business_id STRING, stars DOUBLE")


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(LABELLED, "user_id STRING, business_id STRING, stars DOUBLE")


def _by_pair(df):
    return {(r["user_id"], r["business_id"]): r["prediction"] for r in df.collect()}


def _check(result, expected):
    got = _by_pair(result)
    assert len(got) == len(LABELLED)
    for (u, i, _), want in zip(LABELLED, expected):
        assert got[(u, i)] == pytest.approx(want, abs=1e-6), (u, i)


def test_user_cf(train, labelled):
    _check(cf.predict_user_cf(labelled, train), USER_CF)


def test_item_cf(train, labelled):
    _check(cf.predict_item_cf(labelled, train), ITEM_CF)


def test_leave_one_out(train, labelled):
    _check(cf.predict_user_cf(labelled, train, leave_one_out=True), USER_CF_LOO)
    _check(cf.predict_item_cf(labelled, train, leave_one_out=True), ITEM_CF_LOO)


def test_item_baseline(train, labelled):
    _check(cf.predict_item_baseline(labelled, train), ITEM_BASELINE)


def test_item_counts_itself_when_rated(spark, train):
    pairs = spark.createDataFrame([("u4", "a")], "user_id STRING, business_id STRING")
    assert _by_pair(cf.predict_item_cf(pairs, train))[("u4", "a")] == pytest.approx(3.1)


def test_lsh_item_cf(train, labelled):
    symmetric = lsh.symmetric_business_pairs(lsh.lsh_similar_pairs(train))
    _check(lsh.predict_lsh_item_cf(labelled, train, symmetric), LSH_ITEM_CF)


def test_hash_family(spark, train):
    row = spark.range(1).select(md5_prefix_int(F.lit("u1")).alias("h")).collect()[0]
    assert row["h"] == 3833023709
    assert lsh.hash_coefficients(1)[0] == (1447053422, 2018637148)
    sig = {r["business_id"]: r["signature"] for r in lsh.minhash_signatures(train).collect()}
    assert sig["a"][:2] == [862949660, 233498009]
    assert all(len(s) == 40 for s in sig.values())


def test_lsh_candidates_and_verification(train):
    bands = lsh.lsh_bands(lsh.minhash_signatures(train))
    candidates = {(r[0], r[1]) for r in lsh.lsh_candidate_pairs(bands).collect()}
    assert candidates == {("a", "b"), ("a", "c"), ("a", "d"), ("b", "c")}
    verified = {(r[0], r[1]): r[2] for r in lsh.lsh_similar_pairs(train).collect()}
    assert verified == {("a", "b"): 0.5, ("b", "c"): pytest.approx(2 / 3)}


def test_jaccard_tables(train):
    users = {(r[0], r[1]): r[3] for r in similarity.user_similarity(train).collect()}
    assert users[("u1", "u2")] == pytest.approx(2 / 3)
    assert users[("u1", "u3")] == pytest.approx(1 / 2)
    assert users[("u2", "u4")] == pytest.approx(1 / 3)
    assert users[("u1", "u4")] == users[("u2", "u3")] == users[("u3", "u4")] == pytest.approx(0.25)
    items = {(r[0], r[1]): r[3] for r in similarity.business_similarity(train).collect()}
    assert items == {("b", "c"): pytest.approx(2 / 3), ("a", "b"): 0.5, ("c", "d"): pytest.approx(1 / 3),
                     ("a", "c"): 0.25, ("a", "d"): 0.25, ("b", "d"): 0.25}
    exact = {(r[0], r[1]) for r in similarity.exact_similar_business_pairs(train).collect()}
    assert exact == {("a", "b"), ("b", "c")}


def test_user_cf_rmse_and_bins(train, labelled):
    scored = cf.predict_user_cf(labelled, train).join(labelled, ["user_id", "business_id"])
    row = evaluation.rmse(scored).collect()[0]
    assert row["n_scored"] == 9 and row["n_unscored"] == 0
    assert row["rmse"] == pytest.approx(2.334851, abs=1e-6)
    bins = [r["n"] for r in evaluation.error_distribution(scored).collect()]
    assert bins == [4, 2, 1, 0, 2]


def test_neighbors_exclude_self_for_users_only(train, labelled):
    users = cf.user_neighbors(labelled, train).collect()
    assert all(r["neighbor_id"] != r["user_id"] for r in users)
    items = {(r["user_id"], r["business_id"], r["neighbor_id"]): r["similarity"]
             for r in cf.business_neighbors(labelled, train).collect()}
    assert items[("u1", "a", "a")] == 1.0
    assert not any(k[0] == "u9" for k in items)
    assert all(v > 0 and not math.isnan(v) for v in items.values())
