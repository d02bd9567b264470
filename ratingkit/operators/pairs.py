"""Pairs to score and their cold-start status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.session import stored

PAIR = ["user_id", "business_id"]


def scoring_pairs(requests: DataFrame) -> DataFrame:
    """Distinct (user_id, business_id) of the requests, with request and label counts."""
    return requests.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_requests"),
                                       F.count("stars").alias("labelled"))


def distinct_pairs(requests: DataFrame) -> DataFrame:
    """The distinct pairs that must receive a prediction."""
    return requests.select(*PAIR).distinct()


def labelled_requests(requests: DataFrame, holdout: str = "validation") -> DataFrame:
    """Request rows of one holdout with a label; a pair asked twice stays twice."""
    return requests.filter((F.col("holdout") == holdout) & F.col("stars").isNotNull()).select(
        "request_id", *PAIR, "stars")


def known_ids(train: DataFrame, column: str, flag: str) -> DataFrame:
    return stored(train.select(column).distinct().withColumn(flag, F.lit(True)), "known-ids")


def segment_of(user_known, business_known):
    """'warm', 'cold_user', 'cold_business' or 'cold_both'."""
    return (F.when(user_known & business_known, F.lit("warm"))
            .when(business_known, F.lit("cold_user"))
            .when(user_known, F.lit("cold_business"))
            .otherwise(F.lit("cold_both")))


def with_cold_start_flags(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Add user_known, business_known and segment to rows keyed by the pair ids."""
    flagged = (rows.join(known_ids(train, "user_id", "_uk"), "user_id", "left")
               .join(known_ids(train, "business_id", "_bk"), "business_id", "left"))
    uk = F.coalesce(F.col("_uk"), F.lit(False))
    bk = F.coalesce(F.col("_bk"), F.lit(False))
    return (flagged.withColumn("user_known", uk).withColumn("business_known", bk)
            .withColumn("segment", segment_of(uk, bk)).drop("_uk", "_bk"))


def cold_start_flags(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Per distinct pair: whether its user and its business have training ratings."""
    return with_cold_start_flags(pairs.select(*PAIR), train).select(
        *PAIR, "user_known", "business_known", "segment")
