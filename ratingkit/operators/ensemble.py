"""Stacking the base predictors and fitting their linear blend.

The stacked inputs of a pair, in blend order:

* ``item_baseline``: the known rating, else the business mean, else 0.0
* ``user_cf`` and ``item_cf``: Jaccard-weighted neighbourhood CF, cold 0.0
* ``feature_regression``: profile regression, NULL replaced by the global
  training mean
* ``user_mean``: the user's training mean, 0.0 if none

The four prediction sets are gathered with one union and one pivoting
aggregation per pair (a single shuffle) rather than a chain of joins. The
blend is OLS with intercept on labelled request rows, where a pair asked
twice counts twice.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.expressions import md5_prefix_int
from ratingkit.operators.pairs import PAIR, with_cold_start_flags
from ratingkit.operators.regression import linear_prediction, ols_fit

STACK_INPUTS = ["item_baseline", "user_cf", "item_cf", "feature_regression", "user_mean"]


def gather_predictions(pairs: DataFrame, predictions: dict[str, DataFrame],
                       user_means: DataFrame) -> DataFrame:
    """One row per pair with a column for each of ``predictions`` and ``user_mean``.

    ``predictions`` maps names to frames of ``user_id, business_id,
    prediction`` with one row per pair; ``user_means`` holds ``user_id, mean_stars``.
    """
    wide = pairs.select(*PAIR)
    for name, frame in predictions.items():
        wide = wide.join(frame.select(*PAIR, F.col("prediction").cast("double").alias(name)), PAIR, "left")
    means = user_means.select("user_id", F.col("mean_stars").alias("_user_mean"))
    return wide.join(means, "user_id", "left").select(*PAIR, *predictions, F.coalesce(F.col("_user_mean"), F.lit(0.0)).alias("user_mean"))


def with_feature_regression(rows: DataFrame, coefficients: list[tuple[str, float | None]], fallback_mean: float) -> DataFrame:
    """One row per pair with the five stacked inputs.

    ``rows`` holds the other four and the profile features. ``fallback_mean``
    replaces a NULL feature-regression value.
    """
    value = F.coalesce(linear_prediction(coefficients), F.lit(fallback_mean))
    return rows.withColumn("feature_regression", value).select(*PAIR, *STACK_INPUTS)


def fit_blend(stacked: DataFrame, labelled: DataFrame) -> list[tuple[str, float | None]]:
    """OLS with intercept of stars on the stacked inputs over labelled request rows."""
    rows = labelled.select(*PAIR, "stars").join(stacked, PAIR)
    return ols_fit(rows, STACK_INPUTS, "stars")


def predict_blend(stacked: DataFrame, coefficients: list[tuple[str, float | None]]) -> DataFrame:
    """intercept + Σ weight × input for every stacked pair; not clamped."""
    return stacked.select(*PAIR, linear_prediction(coefficients).alias("prediction"))


def split_by_pair(labelled: DataFrame, fraction_fit: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """Split labelled rows into (fit, held out) by a hash of the pair.

    All requests of one pair land on the same side, so a pair asked twice
    never informs the weights that score it. The hash is the first 8 hex
    digits of md5(user_id || '|' || business_id), so any SQL engine with
    md5 reproduces the split.
    """
    bucket = F.pmod(md5_prefix_int(F.concat_ws("|", *PAIR)), F.lit(1000))
    cut = int(round(fraction_fit * 1000))
    return labelled.filter(bucket < cut), labelled.filter(bucket >= cut)


def holdout_scores(stacked: DataFrame, labelled: DataFrame,
                   fraction_fit: float = 0.5) -> tuple[DataFrame, list[tuple[str, float | None]]]:
    """Held-out labelled rows scored by a blend fitted on the other rows.

    Returns the held-out rows (``stars``, ``prediction`` and
    ``in_sample_prediction``, the latter from a blend fitted on all
    labelled rows, as the in-sample protocol does) and the held-out fit's
    coefficients.
    """
    fit_rows, held_out = split_by_pair(labelled, fraction_fit)
    coefficients = fit_blend(stacked, fit_rows)
    in_sample = fit_blend(stacked, labelled)
    rows = held_out.select(*PAIR, "stars").join(stacked, PAIR)
    return rows.select(*PAIR, "stars",
                       linear_prediction(coefficients).alias("prediction"),
                       linear_prediction(in_sample).alias("in_sample_prediction")), coefficients


def pair_fold(folds: int) -> Column:
    """The fold of a pair: md5(user_id || '|' || business_id), first 8 hex digits, mod ``folds``."""
    return F.pmod(md5_prefix_int(F.concat_ws("|", *PAIR)), F.lit(folds))


def cross_validated_scores(stacked: DataFrame, labelled: DataFrame, folds: int = 5) -> DataFrame:
    """Labelled rows scored by a blend fitted on the other folds.

    Rows are assigned to ``folds`` folds by pair (``pair_fold``); for each
    fold the blend is fitted on the rest (one aggregation, p x p numbers to
    the Spark driver) and applied to the fold. Returns ``user_id,
    business_id, stars, fold, prediction``.
    """
    if folds < 2:
        raise ValueError("folds must be at least 2")
    rows = labelled.select(*PAIR, "stars", pair_fold(folds).alias("fold")).join(stacked, PAIR)
    scored = None
    for fold in range(folds):
        coefficients = ols_fit(rows.filter(F.col("fold") != fold), STACK_INPUTS, "stars")
        part = rows.filter(F.col("fold") == fold).select(
            *PAIR, "stars", "fold", linear_prediction(coefficients).alias("prediction"))
        scored = part if scored is None else scored.unionByName(part)
    return scored


def blend_by_segment(stacked: DataFrame, labelled: DataFrame, train: DataFrame,
                     shared: list[tuple[str, float | None]]) -> DataFrame:
    """One row for warm and one for cold pairs: their own blend, its error and that of the ``shared`` one.

    Means and covariances of each segment come from one aggregate. Where
    inputs coincide, as the fallbacks of cold pairs do, many fits are equally
    good; the one with the smallest sum of squared weights is taken.
    """
    spark = stacked.sparkSession
    rows = with_cold_start_flags(labelled.select(*PAIR, "stars").join(stacked, PAIR), train).withColumn(
        "segment", F.when(F.col("segment") == "warm", "warm").otherwise("cold"))
    columns = [*STACK_INPUTS, "stars"]
    sums = {r["segment"]: r for r in rows.groupBy("segment").agg(
        F.count("stars").alias("n"), *[F.avg(c).alias(c) for c in columns],
        *[F.covar_pop(a, b).alias(f"{a} {b}") for a in columns for b in columns]).collect()}
    shared_fit = dict(shared)
    found = []
    for segment in ("warm", "cold"):
        if segment not in sums:
            found.append((segment, 0, *[None] * (len(STACK_INPUTS) + 3)))
            continue
        r = sums[segment]
        means = np.array([r[c] for c in STACK_INPUTS])
        spread = np.array([[r[f"{a} {b}"] for b in STACK_INPUTS] for a in STACK_INPUTS])
        with_stars = np.array([r[f"{a} stars"] for a in STACK_INPUTS])

        def error(weights: np.ndarray, intercept: float) -> float:
            bias = r["stars"] - intercept - weights @ means
            square = bias ** 2 + r["stars stars"] - 2 * weights @ with_stars + weights @ spread @ weights
            return float(np.sqrt(max(square, 0.0)))

        weights = np.linalg.pinv(spread, rcond=1e-10, hermitian=True) @ with_stars
        intercept = r["stars"] - weights @ means
        common = np.array([shared_fit[c] or 0.0 for c in STACK_INPUTS])
        found.append((segment, r["n"], float(intercept), *map(float, weights), error(weights, intercept),
                      error(common, shared_fit["intercept"] or 0.0)))
    fields = ", ".join(f"{c} DOUBLE" for c in ("intercept", *STACK_INPUTS, "rmse", "shared_rmse"))
    return spark.createDataFrame(found, f"segment STRING, n_rows BIGINT, {fields}")
