"""Streams with event-time state: limits, copies, late rows, and a stop in between."""

import datetime as dt

import pytest

from ratingkit.streaming import feeds, windows

START = dt.datetime(2024, 5, 1)


def at(hours, micros=0):
    return START + dt.timedelta(hours=hours, microseconds=micros)


def review(i, business, created, delivered=None, user="u", stars=4.0):
    return (f"r{i:03}", user, business, stars, created, delivered or created + dt.timedelta(minutes=5))


# Made up for the test: runs that end exactly at three hours, copies that come again later, late and lost ratings.
REVIEWS = [review(0, "a", at(0)), review(1, "a", at(3, -1)), review(2, "a", at(6, -2)), review(3, "a", at(9, -2)),
           review(4, "b", at(1)), review(5, "b", at(2)), review(6, "b", at(3), stars=None), review(7, "b", at(2)),
           review(8, "c", at(1), at(50)), review(9, "c", at(1), at(49)), review(10, "c", at(1, 1)), review(11, "c", at(2)),
           *[review(20 + i, "d", at(100 + i)) for i in range(5)], review(30, "e", at(400)), review(31, "e", at(401)), review(32, "e", at(402))]
REVIEWS.sort(key=lambda r: r[5])
DELIVERED = REVIEWS[:9] + REVIEWS[2:4] + REVIEWS[9:] + REVIEWS[:3] + [REVIEWS[-1]]
REQUESTS = [(1, "u", "a", None, "test", at(1)), (2, "u", "a", None, "test", at(1, 1) + dt.timedelta(minutes=5)),
            (3, "nobody", "a", None, "test", at(2)), (4, "u", "a", None, "test", at(721)), (5, "u", "x", None, "test", at(1300))]


def deliver(spark, folder, rows, schema, cuts):
    for start, end in zip(cuts, [*cuts[1:], len(rows)]):
        spark.createDataFrame(rows[start:end], schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("cuts", [[0], [0, 4, 9, 10, 18]])
def test_bursts_do_not_depend_on_batches_and_survive_a_stop(spark, scratch, cuts):
    folder = f"{scratch}/in"
    deliver(spark, f"{folder}/reviews.parquet", DELIVERED[:12], feeds.REVIEW_SCHEMA, [c for c in cuts if c < 12])
    windows.watch_bursts(windows.Feeds(spark, folder, f"{scratch}/out", 1), ended=False)
    deliver(spark, f"{folder}/reviews.parquet", DELIVERED[12:], feeds.REVIEW_SCHEMA, [0, 5])
    own = windows.Feeds(spark, folder, f"{scratch}/out", 1)
    got = sorted(map(tuple, windows.watch_bursts(own).collect()))
    assert got == [("a", at(0), at(6, -2), 3, 4.0), ("b", at(1), at(2), 3, 4.0), ("c", at(1), at(2), 3, 4.0), ("d", at(100), at(104), 5, 4.0), ("e", at(400), at(402), 3, 4.0)]
    late = sorted(r.review_id for r in own.read("late_reviews", feeds.REVIEW_SCHEMA).collect())
    assert late == ["r008"]


def test_recent_ratings_of_requests(spark, scratch):
    folder = f"{scratch}/in"
    deliver(spark, f"{folder}/reviews.parquet", DELIVERED[:12], feeds.REVIEW_SCHEMA, [0, 6])
    deliver(spark, f"{folder}/review_requests.parquet", REQUESTS[:2], feeds.REQUEST_SCHEMA, [0])
    windows.attach_recent_ratings(windows.Feeds(spark, folder, f"{scratch}/out", 1), ended=False)
    deliver(spark, f"{folder}/reviews.parquet", DELIVERED[12:], feeds.REVIEW_SCHEMA, [0])
    deliver(spark, f"{folder}/review_requests.parquet", REQUESTS[2:], feeds.REQUEST_SCHEMA, [0, 1])
    got = sorted((r.request_id, r.review_id or "") for r in windows.attach_recent_ratings(windows.Feeds(spark, folder, f"{scratch}/out", 1)).collect())
    want = []
    for number, user, *_, asked in REQUESTS:
        own = {r[0] for r in REVIEWS if r[3] and r[1] == user and r[5] <= asked and asked - dt.timedelta(days=30) <= r[4] <= asked}
        want += [(number, r) for r in sorted(own) or [""]]
    assert got == sorted(want)
