"""As-of joins at the moment itself, and their law: later facts change nothing."""

import datetime as dt

from ratingkit.operators import as_of
from ratingkit.plans import jobs


def day(hours):
    return dt.datetime(2024, 2, 28) + dt.timedelta(hours=hours)


def test_facts_count_from_their_time_on(spark):
    asked = spark.createDataFrame([(i, "k", day(h)) for i, h in enumerate((0, 5, 5, 30, 60))] + [(9, "other", day(5))], "id int, key string, at timestamp")
    facts = spark.createDataFrame([("k", day(h), n, v) for h, n, v in ((5, 1, "a"), (29, 10, None), (60, 100, "c"))], "key string, since timestamp, n long, v string")
    before = as_of.known_at(asked, facts, "key", "at", "since", ("n",), ("v",))
    assert {r.id: (r.n, r.v) for r in before.collect()} == {0: (0, None), 1: (0, None), 2: (0, None), 3: (11, None), 4: (11, None), 9: (0, None)}
    upto = as_of.known_at(asked, facts, "key", "at", "since", ("n",), ("v",), inclusive=True)
    assert {r.id: (r.n, r.v) for r in upto.collect()} == {0: (0, None), 1: (1, "a"), 2: (1, "a"), 3: (11, None), 4: (111, "c"), 9: (0, None)}


def test_later_reviews_and_snapshots_change_nothing(spark, data_root, scratch):
    folder, cut = f"{data_root}/sf0.001", dt.datetime(2023, 1, 1)
    whole = jobs.point_in_time_training_set(spark, folder, f"{scratch}/whole").filter(f"created_at < '{cut}'").collect()
    reviews = spark.read.parquet(f"{folder}/reviews.parquet").filter(f"created_at < '{cut}'")
    snapshots = spark.read.parquet(f"{folder}/reviewers.parquet").filter(f"snapshot_at < '{cut}'")
    assert sorted(whole) == sorted(as_of.point_in_time_ratings(reviews, snapshots).collect()) != []


def test_keys_cut_by_day_give_the_same_rows(spark):
    reviews = spark.createDataFrame(
        [(f"r{i}", f"u{i % 3}", "busy" if i % 4 else f"b{i % 5}", float(1 + i % 5), day(7 * i), day(7 * i + 31 * (i % 3))) for i in range(60)],
        "review_id string, user_id string, business_id string, stars double, created_at timestamp, ingested_at timestamp")
    snapshots = spark.createDataFrame([(f"u{i % 3}", day(50 * i), i, 2 * i, i / 2) for i in range(9)],
                                      "user_id string, snapshot_at timestamp, review_count long, useful long, average_stars double")
    known = as_of.point_in_time_ratings(reviews, snapshots)
    # Each review is moved once for its business and once for its reviewer, besides the removal of copies.
    assert known._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
    cut = as_of.point_in_time_ratings(reviews, snapshots, rows_at_once=5)
    assert sorted(map(str, known.collect())) == sorted(map(str, cut.collect()))
    rows = reviews.collect()
    for r in known.collect():
        earlier = [o.stars for o in rows if o.business_id == r.business_id and max(o.created_at, o.ingested_at) < r.created_at]
        assert (r.business_ratings, r.business_mean) == (len(earlier), sum(earlier) / len(earlier) if earlier else None)
