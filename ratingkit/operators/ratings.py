"""Build clean training ratings from the review feed.

The feed is dirty: redelivered exact copies, lost ratings (NULL or 0.0),
re-reviews of the same business under new review ids, and rows that arrive
late. The training ratings keep one valid rating per (user, business): the
one written last, ties going to the greatest review id.

All steps are aggregations keyed by the review or by the pair, so Spark
combines map-side before the shuffle, and no group is larger than the
reviews of one pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.expressions import is_valid_stars

RATING_COLUMNS = ["user_id", "business_id", "stars", "review_id", "created_at"]


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple wins.

    ``payload`` columns (default: all others) are carried from the winning
    row. Equal rows collapse to one. Implemented as a single aggregation of
    ``max(struct(order..., payload...))``, which Spark pre-aggregates on the
    map side.
    """
    keys = list(keys)
    order = list(order)
    if payload is None:
        payload = [c for c in df.columns if c not in keys and c not in order]
    carried = [c for c in payload if c not in order]
    best = df.groupBy(*keys).agg(F.max(F.struct(*order, *carried)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + carried])


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """Collapse redelivered copies: one row per review_id, all columns as delivered."""
    return reviews.dropDuplicates(["review_id"])


def quarantine_bad_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews whose rating cannot be used, one per review_id, with a reason."""
    bad = reviews.filter(~F.coalesce(is_valid_stars(F.col("stars")), F.lit(False)))
    return (bad.dropDuplicates(["review_id"])
            .select("review_id", "user_id", "business_id", "stars",
                    F.when(F.col("stars").isNull(), F.lit("missing_stars"))
                    .otherwise(F.lit("out_of_scale")).alias("reason")))


def training_ratings(reviews: DataFrame) -> DataFrame:
    """The latest valid rating per (user_id, business_id).

    Drops NULL and out-of-scale stars, collapses copies and keeps, per pair,
    the greatest ``(created_at, review_id)``. Result columns:
    ``user_id, business_id, stars, review_id, created_at``.
    """
    valid = reviews.filter(is_valid_stars(F.col("stars")))
    latest = latest_by_key(valid.select(*RATING_COLUMNS), ["user_id", "business_id"],
                           ["created_at", "review_id"], ["stars"])
    return latest.select(*RATING_COLUMNS)


def latest_reviewer_profile(reviewers: DataFrame) -> DataFrame:
    """Each reviewer's snapshot with the greatest snapshot_at, all columns as stored."""
    columns = reviewers.columns
    latest = latest_by_key(reviewers, ["user_id"], ["snapshot_at"])
    return latest.select(*columns)
