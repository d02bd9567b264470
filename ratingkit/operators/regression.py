"""Ordinary least squares on profile features, fitted in one Spark pass.

The fit aggregates the means and the population covariance matrix of the
features and the label (``covar_pop`` is numerically stable and combined
map-side), so only O(p^2) numbers reach the driver, where a p x p system
is solved. This is the normal-equations solution of OLS with an intercept,
no scaling and no penalty.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.operators.pairs import PAIR

# The five regression features, in order: three of the reviewer's latest
# profile snapshot, two of the business profile.
FEATURES = ["user_review_count", "user_useful", "user_average_stars",
            "business_stars", "business_review_count"]
COEFFICIENT_SCHEMA = "term STRING, coefficient DOUBLE"


def attach_profile_features(rows: DataFrame, reviewer_profiles: DataFrame,
                            business_profiles: DataFrame) -> DataFrame:
    """Add the five features by left joins; a missing profile or field gives NULL."""
    users = reviewer_profiles.select(
        "user_id", F.col("review_count").alias("user_review_count"),
        F.col("useful").alias("user_useful"), F.col("average_stars").alias("user_average_stars"))
    items = business_profiles.select(
        "business_id", F.col("stars").alias("business_stars"),
        F.col("review_count").alias("business_review_count"))
    return rows.join(users, "user_id", "left").join(items, "business_id", "left")


def profile_features(train: DataFrame, reviewer_profiles: DataFrame,
                     business_profiles: DataFrame) -> DataFrame:
    """Each training rating with its five profile features."""
    rows = train.select(*PAIR, "stars")
    return attach_profile_features(rows, reviewer_profiles, business_profiles).select(
        *PAIR, "stars", *FEATURES)


def ols_fit(df: DataFrame, features: Sequence[str], label: str) -> list[tuple[str, float | None]]:
    """OLS with intercept of ``label`` on ``features`` over rows where all are non-NULL.

    Returns ``[("intercept", b0), (feature, b), ...]``. With no rows the
    coefficients are None; with collinear features the minimum-norm
    solution is returned.
    """
    features = list(features)
    cols = features + [label]
    complete = df.filter(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(F.col(cols[i]).cast("double"),
                                    F.col(cols[j]).cast("double")).alias(f"c{i}_{j}"))
    row = complete.agg(*aggs).collect()[0]
    p = len(features)
    if not row["n"]:
        return [("intercept", None)] + [(f, None) for f in features]
    cov = np.zeros((p + 1, p + 1))
    for i in range(p + 1):
        for j in range(i, p + 1):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    means = np.array([row[f"m{i}"] for i in range(p + 1)])
    beta, *_ = np.linalg.lstsq(cov[:p, :p], cov[:p, p], rcond=None)
    intercept = means[p] - float(beta @ means[:p])
    return [("intercept", float(intercept))] + [(f, float(b)) for f, b in zip(features, beta)]


def coefficients_frame(spark: SparkSession, coefficients: list[tuple[str, float | None]]) -> DataFrame:
    return spark.createDataFrame(coefficients, COEFFICIENT_SCHEMA)


def linear_prediction(coefficients: list[tuple[str, float | None]]) -> Column:
    """intercept + Σ coefficient × column, as one Catalyst expression (NULL if any input is)."""
    terms = dict(coefficients)
    expr = F.lit(terms["intercept"]).cast("double")
    for name, value in coefficients:
        if name != "intercept":
            expr = expr + F.lit(value).cast("double") * F.col(name).cast("double")
    return expr


def fit_feature_regression(train: DataFrame, reviewer_profiles: DataFrame,
                           business_profiles: DataFrame) -> list[tuple[str, float | None]]:
    """Fit stars on the five features over the training ratings with all features."""
    return ols_fit(profile_features(train, reviewer_profiles, business_profiles), FEATURES, "stars")


def predict_feature_regression(pairs: DataFrame, reviewer_profiles: DataFrame,
                               business_profiles: DataFrame,
                               coefficients: list[tuple[str, float | None]]) -> DataFrame:
    """Score pairs from their profiles; NULL when any feature is missing."""
    rows = attach_profile_features(pairs.select(*PAIR), reviewer_profiles, business_profiles)
    return rows.select(*PAIR, linear_prediction(coefficients).alias("prediction"))
