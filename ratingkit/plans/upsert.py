"""Merge the review feed into a ratings table, one ingest day at a time.

The stored table lives under one root folder:

* ``changes/run=<id>`` holds, for the ingest days merged by one run, the
  valid ratings that win over everything stored before that run (the
  latest per pair within each day, kept only if its ``(created_at,
  review_id)`` is greater than the stored one), with their ``day``;
* ``_merged/`` records which complete days are merged, written after the data, so
  a stop between the two only causes those days to be merged again;
* the ratings table is the latest row per pair over all change sets.

Merging is a maximum per pair, which is associative and idempotent: a late
row never overwrites a newer rating, a copy changes nothing, and merging a
day again adds no rows, because none of its rows is greater than what is
stored. The pending days of one calendar year are therefore merged in one
Spark job (each day's rows reduced on their own) and recorded before the next
year starts, so a stop costs at most one year's work. Days are UTC days.
"""

from __future__ import annotations

import datetime as dt
import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.functions.expressions import is_valid_stars
from ratingkit.operators.ratings import RATING_COLUMNS, latest_by_key
from ratingkit.session import path_exists

PAIR = ["user_id", "business_id"]
CHANGE_SCHEMA = "user_id STRING, business_id STRING, stars DOUBLE, review_id STRING, created_at TIMESTAMP"


def merged_days(spark: SparkSession, root: str) -> list[dt.date]:
    """The ingest days already merged into the table at ``root``, oldest first."""
    path = f"{root}/_merged"
    if not path_exists(spark, path):
        return []
    days = spark.read.schema("day DATE").parquet(path).distinct().orderBy("day")
    return [r["day"] for r in days.collect()]


def ratings_table(spark: SparkSession, root: str) -> DataFrame:
    """The current ratings table: the latest change per pair."""
    path = f"{root}/changes"
    if not path_exists(spark, path):
        return spark.createDataFrame([], CHANGE_SCHEMA)
    # A stop during the first write leaves a folder without files, hence the schema.
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(path).select(*RATING_COLUMNS)
    return latest_by_key(changes, PAIR, ["created_at", "review_id"], ["stars"]).select(*RATING_COLUMNS)


def with_day(reviews: DataFrame) -> DataFrame:
    """``reviews`` with the UTC day of ingestion."""
    return reviews.withColumn("day", F.expr(
        "date_from_unix_date(cast(floor(unix_micros(ingested_at) / 86400000000) as int))"))


def merge_feed_by_day(reviews: DataFrame, root: str) -> list[dt.date]:
    """Merge the unmerged ingest days of ``reviews`` into the table at ``root``, oldest first.

    The newest day of the feed may still grow, so it is merged but not recorded, and merged again by
    the next call. Returns the days merged by this call. The list of days (one value per
    calendar day of the feed) is the only thing collected to the driver.
    """
    all_days = [r["day"] for r in with_day(reviews).select("day").distinct().orderBy("day").collect()]
    done = set(merged_days(reviews.sparkSession, root))
    pending = [d for d in all_days if d not in done]
    for _, days in itertools.groupby(pending, key=lambda day: day.year):
        days = [*days]
        merge_days(reviews, root, days, [d for d in days if d != all_days[-1]])
    return pending


def merge_days(reviews: DataFrame, root: str, days: list[dt.date], complete: list[dt.date]) -> None:
    """Merge the rows ingested on ``days`` and record those as merged that are ``complete``."""
    spark = reviews.sparkSession
    batch = with_day(reviews).filter(F.col("day").isin(days) & is_valid_stars(F.col("stars")))
    per_day = latest_by_key(batch.select("day", *RATING_COLUMNS), ["day", *PAIR],
                            ["created_at", "review_id"], ["stars"])
    current = ratings_table(spark, root).select(
        *PAIR, F.struct("created_at", "review_id").alias("_stored"))
    incoming = per_day.withColumn("_order", F.struct("created_at", "review_id"))
    # A day's row is kept only if greater than the stored row; rows of several
    # days of this run for one pair are resolved when the table is read.
    wins = incoming.join(current, PAIR, "left").filter(
        F.col("_stored").isNull() | (F.col("_order") > F.col("_stored")))
    run_id = uuid.uuid4().hex[:12]
    wins.select(*RATING_COLUMNS, "day").write.mode("errorifexists").parquet(
        f"{root}/changes/run={run_id}")
    record = spark.createDataFrame([(d,) for d in complete], "day DATE").withColumn(
        "merged_at", F.current_timestamp())
    record.write.mode("append").parquet(f"{root}/_merged")
