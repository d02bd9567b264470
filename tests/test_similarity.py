"""Exact threshold search against a brute-force answer on random sets."""

import itertools
import random

import pytest

from ratingkit.operators import similarity


def _random_membership(seed: int):
    rng = random.Random(seed)
    rows = set()
    # One member in most sets and a few sets that are near copies of each other.
    for b in range(60):
        if rng.random() < 0.7:
            rows.add((f"b{b:02d}", "heavy"))
        for _ in range(rng.randint(0, 6)):
            rows.add((f"b{b:02d}", f"u{rng.randint(0, 30)}"))
    for b in range(0, 20, 2):
        for business, member in list(rows):
            if business == f"b{b:02d}":
                rows.add((f"c{b:02d}", member))
    return sorted(rows)


def _brute_force(rows, threshold):
    sets = {}
    for business, member in rows:
        sets.setdefault(business, set()).add(member)
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


@pytest.mark.parametrize("seed,threshold", [(1, 0.5), (2, 0.5), (3, 0.3), (4, 0.8), (5, 1.0)])
def test_exact_pairs_match_brute_force(spark, seed, threshold):
    rows = _random_membership(seed)
    train = spark.createDataFrame([(u, b, 3.0) for b, u in rows],
                                  "user_id STRING, business_id STRING, stars DOUBLE")
    got = {(r["business_a"], r["business_b"]): r["jaccard"]
           for r in similarity.exact_similar_business_pairs(train, threshold).collect()}
    want = _brute_force(rows, threshold)
    assert set(got) == set(want)
    for key, value in want.items():
        assert got[key] == pytest.approx(value)


def test_prefix_candidates_skip_pairs_only_sharing_a_common_member(spark):
    # Twenty sets share one member and each has three private members: no pair can reach 0.5.
    rows = [(f"b{i}", "common") for i in range(20)]
    rows += [(f"b{i}", f"own{i}_{k}") for i in range(20) for k in range(3)]
    membership = spark.createDataFrame(rows, "business_id STRING, user_id STRING")
    candidates = similarity.prefix_candidates(membership, "business_id", "user_id", 0.5,
                                              "business_a", "business_b")
    assert candidates.count() == 0


def test_candidates_are_verified_on_number_keys(spark, monkeypatch):
    """Verifying lists the members of each pair, so the rows must be narrow however long the ids are."""
    rows = [(f"a person with a long id {u}", b, 3.0) for u in range(4) for b in ("one", "two")]
    train = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    types, verify = [], similarity.pair_overlap

    def watched(pairs, left, right, membership, *rest):
        types.extend(kind for _, kind in pairs.dtypes + membership.dtypes)
        return verify(pairs, left, right, membership, *rest)

    monkeypatch.setattr(similarity, "pair_overlap", watched)
    assert [tuple(r) for r in similarity.exact_similar_business_pairs(train).collect()] == [("one", "two", 1.0)]
    assert set(types) == {"bigint"}


def _ratings(spark, rows):
    return spark.createDataFrame([(u, b, 3.0) for b, u in rows], "user_id STRING, business_id STRING, stars DOUBLE")


def _most_records_shuffled(result) -> int:
    """The largest number of rows that one shuffle of the executed plan wrote."""
    nodes, written = [result._jdf.queryExecution().executedPlan()], [0]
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
    return max(written)


@pytest.mark.parametrize("block", [2, 2000])
def test_business_similarity_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(similarity, "MEMBERS_PER_BLOCK", block)
    rows = _random_membership(6)
    got = {(r["business_a"], r["business_b"]): r["jaccard"] for r in similarity.business_similarity(_ratings(spark, rows)).collect()}
    assert got == pytest.approx({pair: j for pair, j in _brute_force(rows, 1e-9).items()})


def test_business_similarity_moves_lists_not_pairs(spark):
    """Twenty people who rated the same 100 businesses make 99,000 pairs, but 2000 ratings to move."""
    result = similarity.business_similarity(_ratings(spark, [(f"b{b}", f"u{u}") for b in range(100) for u in range(20)]))
    assert len(result.collect()) == 4950
    assert _most_records_shuffled(result) <= 2000


def test_pairs_that_cannot_be_similar_are_dropped_before_members_are_listed(spark):
    """Every two of 100 businesses share one of their ten raters, so none can reach 0.5."""
    rows = [(f"b{b:02d}", "common") for b in range(100)] + [(f"b{b:02d}", f"u{b}_{k}") for b in range(100) for k in range(9)]
    rows += [("twin", member) for business, member in rows if business == "b00"]
    membership = spark.createDataFrame(rows, "business_id STRING, user_id STRING")
    names = sorted({b for b, _ in rows})
    pairs = spark.createDataFrame(list(itertools.combinations(names, 2)), "a STRING, b STRING")
    kept = similarity.pair_overlap(pairs, "a", "b", membership, "business_id", "user_id", None, 0.5)
    assert [(r["a"], r["b"], r["shared"]) for r in kept.collect()] == [("b00", "twin", 10)]
