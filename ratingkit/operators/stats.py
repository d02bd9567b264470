"""Per-user, per-business and global statistics of the training ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.session import stored


def _means(train: DataFrame, key: str) -> DataFrame:
    return train.groupBy(key).agg(F.avg("stars").alias("mean_stars"),
                                  F.count(F.lit(1)).alias("rating_count"))


def user_means(train: DataFrame) -> DataFrame:
    """``user_id, mean_stars, rating_count`` for every user with a training rating."""
    return _means(train, "user_id")


def business_means(train: DataFrame) -> DataFrame:
    """``business_id, mean_stars, rating_count`` for every rated business."""
    return _means(train, "business_id")


def rating_sums(train: DataFrame, key: str, prefix: str) -> DataFrame:
    """Count, sum and mean of the ratings per ``key``, columns named with ``prefix``."""
    return train.groupBy(key).agg(
        F.count(F.lit(1)).alias(f"{prefix}_n"),
        F.sum("stars").alias(f"{prefix}_sum"),
        F.avg("stars").alias(f"{prefix}_mean"))


def user_histories(train: DataFrame) -> DataFrame:
    """The businesses each user rated, with stars, sorted by business_id."""
    return train.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("business_id", "stars"))).alias("history"),
        F.count(F.lit(1)).alias("rating_count"))


def business_raters(train: DataFrame) -> DataFrame:
    """The users who rated each business, with stars, sorted by user_id.

    This is a per-business list by definition, so a very popular business
    yields one very long row; prefer the row form (the training ratings
    themselves) for further joins.
    """
    return train.groupBy("business_id").agg(
        F.sort_array(F.collect_list(F.struct("user_id", "stars"))).alias("raters"),
        F.count(F.lit(1)).alias("rating_count"))


def leave_one_out(sum_col, n_col, rating_col):
    """Mean of the other ratings; the rating itself when it is the only one."""
    return F.when(n_col > 1, (sum_col - rating_col) / (n_col - 1)).otherwise(rating_col)


def leave_one_out_means(train: DataFrame) -> DataFrame:
    """Per training rating, the user's and the business's mean without it.

    Uses aggregate-then-join rather than a window, so a business with a
    large share of the ratings is never held in one window partition.
    """
    users = stored(rating_sums(train, "user_id", "u"), "user-sums")
    items = stored(rating_sums(train, "business_id", "b"), "business-sums")
    joined = train.select("user_id", "business_id", "stars").join(users, "user_id").join(
        items, "business_id")
    return joined.select(
        "user_id", "business_id", "stars",
        leave_one_out(F.col("u_sum"), F.col("u_n"), F.col("stars")).alias("user_mean_loo"),
        leave_one_out(F.col("b_sum"), F.col("b_n"), F.col("stars")).alias("business_mean_loo"))


def global_rating_stats(train: DataFrame) -> DataFrame:
    """One row: n_ratings, n_users, n_businesses, mean_stars and density."""
    stats = train.agg(F.count(F.lit(1)).alias("n_ratings"),
                      F.countDistinct("user_id").alias("n_users"),
                      F.countDistinct("business_id").alias("n_businesses"),
                      F.avg("stars").alias("mean_stars"))
    density = F.try_divide(F.col("n_ratings").cast("double"),
                           (F.col("n_users") * F.col("n_businesses")).cast("double"))
    return stats.select("n_ratings", "n_users", "n_businesses", "mean_stars",
                        density.alias("density"))


def global_mean(train: DataFrame):
    """The mean training rating as a one-row, one-column DataFrame ``global_mean``."""
    return train.agg(F.avg("stars").alias("global_mean"))
