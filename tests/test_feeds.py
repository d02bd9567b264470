"""Review feeds that grow, stop and start again, merged by day or as a stream."""

import datetime as dt

import pytest

from ratingkit.plans import jobs, upsert
from ratingkit.sources import tables
from ratingkit.streaming import feeds

START = dt.datetime(2020, 12, 30, 23, 30)
ROWS = [(f"r{i:02d}", f"u{i % 3}", f"b{i % 4}", float(i % 6), START + dt.timedelta(hours=i), START + dt.timedelta(hours=30 * i))
        for i in range(30)]


def latest(rows) -> list[tuple]:
    best = {}
    for review, user, business, stars, created, _ in rows:
        if stars:
            best[user, business] = max(best.get((user, business), (created, "", 0)), (created, review, stars))
    return sorted((*pair, stars, review) for pair, (_, review, stars) in best.items())


def plain(df) -> list[tuple]:
    return sorted((r["user_id"], r["business_id"], r["stars"], r["review_id"]) for r in df.collect())


def frame(spark, rows):
    return spark.createDataFrame(rows, feeds.REVIEW_SCHEMA)


def test_stream_picks_up_added_files_after_a_restart(spark, scratch):
    table, out = f"{scratch}/in/reviews.parquet", f"{scratch}/out"
    frame(spark, ROWS[10:]).write.parquet(table)
    first = jobs.streaming_ratings_upsert(spark, f"{scratch}/in", output_dir=out)
    assert plain(first) == latest(ROWS[10:])
    frame(spark, ROWS[:10]).write.mode("append").parquet(table)
    assert plain(jobs.streaming_ratings_upsert(spark, f"{scratch}/in", output_dir=out)) == latest(ROWS)
    means = {r["user_id"]: (r["mean_stars"], r["rating_count"]) for r in feeds.means_from_log(spark, f"{out}/log", "user_id").collect()}
    for user, (mean, count) in means.items():
        stars = [s for u, _, s, _ in latest(ROWS) if u == user]
        assert (mean, count) == (pytest.approx(sum(stars) / len(stars)), len(stars))


def test_single_file_and_folder_give_the_same_stream(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    tables.reviews(spark, folder).repartition(3).write.parquet(f"{scratch}/reviews.parquet")
    assert plain(jobs.streaming_ratings_upsert(spark, folder)) == plain(jobs.streaming_ratings_upsert(spark, scratch))


def test_merge_resumes_after_a_stop(spark, scratch, monkeypatch):
    reviews, merge = frame(spark, ROWS), upsert.merge_days

    def stop(*_):
        raise InterruptedError

    # Stopped while the first change set was written: a folder without complete files is left.
    (spark.sparkContext._jvm.java.io.File(f"{scratch}/changes/run=x/_temporary")).mkdirs()
    assert plain(upsert.ratings_table(spark, scratch)) == []
    # Stopped between two groups of days.
    monkeypatch.setattr(upsert, "merge_days", lambda r, root, days, complete: merge(r, root, days, complete) if days[0].year == 2020 else stop())
    with pytest.raises(InterruptedError):
        upsert.merge_feed_by_day(reviews, scratch)
    assert {d.year for d in upsert.merged_days(spark, scratch)} == {2020}
    monkeypatch.setattr(upsert, "merge_days", merge)
    merged = upsert.merge_feed_by_day(reviews, scratch)
    assert merged and {d.year for d in merged} == {2021}
    assert plain(upsert.ratings_table(spark, scratch)) == latest(ROWS)
    assert upsert.merge_feed_by_day(reviews, scratch) == merged[-1:]  # the newest day may still grow
    assert plain(upsert.ratings_table(spark, scratch)) == latest(ROWS)


def test_merge_takes_up_rows_that_arrive_later_the_same_day(spark, scratch):
    noon = sorted(ROWS, key=lambda r: r[5])[-1][5].replace(hour=12)
    late = [("s1", "u0", "b0", 4.0, noon, noon + dt.timedelta(hours=h)) for h in (1, 5)] + [("s2", "u9", "b0", 2.0, noon, noon + dt.timedelta(hours=6))]
    for rows in (ROWS, ROWS + late[:1], ROWS + late, ROWS + late):
        upsert.merge_feed_by_day(frame(spark, rows), scratch)
        assert plain(upsert.ratings_table(spark, scratch)) == latest(rows)


def test_days_are_utc_days(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.sql("SELECT timestamp'2020-12-31 23:30:00Z' AS ingested_at")
        assert upsert.with_day(df).first()["day"] == dt.date(2020, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
