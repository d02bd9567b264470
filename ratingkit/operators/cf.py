"""Neighbourhood collaborative filtering with Jaccard weights.

For a pair (u, i) to score:

    user CF:  p = mean(u) + Σ_v w(u, v) (r(v, i) - m(v)) / Σ_v |w(u, v)|
              over users v != u who rated i and share a business with u
    item CF:  p = mean(i) + Σ_j w(i, j) (r(u, j) - m(j)) / Σ_j |w(i, j)|
              over businesses j that u rated and that share a rater with i
              (j = i counts, with weight 1, when u already rated i)

``w`` is the Jaccard similarity of the rated sets; star values never enter
a weight. ``m`` is the neighbour's mean, or with ``leave_one_out=True`` its
mean without the rating being used. There is no top-k cut: every neighbour
with positive weight counts.

Fallbacks: a cold target (u for user CF, i for item CF) gets
``cold_value``; a target with no usable neighbour gets its own mean.

The plan starts from the requested pairs, so only the pairs that are asked
for are ever scored. The overlaps behind the weights are counted business by
business (``ratingkit.operators.neighborhoods``): user CF returns only sums
per pair from there, item CF one row per pair and business that the person
rated.

Both work on any id type; the jobs pass BIGINT surrogate keys
(``ratingkit.operators.ids.KeyedRatings``) so that the joins move 8-byte
keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.expressions import jaccard
from ratingkit.operators.neighborhoods import common_raters, rater_support, similar_raters
from ratingkit.operators.pairs import PAIR
from ratingkit.operators.similarity import member_stats
from ratingkit.operators.stats import leave_one_out
from ratingkit.session import stored

NEIGHBOR_COLUMNS = ["user_id", "business_id", "neighbor_id", "similarity", "neighbor_stars"]
PREDICTION_COLUMNS = ["user_id", "business_id", "prediction"]


class RatingStats:
    """Count ``n``, ``sum`` and ``mean`` of the ratings of each person and business, computed and stored once."""

    def __init__(self, train: DataFrame):
        self.train = train
        self._stored: dict[str, DataFrame] = {}

    def of(self, key: str) -> DataFrame:
        if key not in self._stored:
            self._stored[key] = stored(member_stats(self.train.select(key, "stars"), key, "stars"), f"{key}-stats")
        return self._stored[key]

    def means(self, key: str, name: str) -> DataFrame:
        return self.of(key).select(key, F.col("mean").alias(name))

    def histories(self) -> DataFrame:
        """Per person the statistics and the arrays ``rated`` and ``rated_stars`` of all their ratings."""
        if "histories" not in self._stored:
            ratings = F.collect_list(F.struct("business_id", "stars")).alias("_ratings")
            rows = self.train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("sum"),
                                                     F.avg("stars").alias("mean"), ratings)
            self._stored["histories"] = stored(rows.select(
                "user_id", "n", "sum", "mean", F.col("_ratings.business_id").alias("rated"),
                F.col("_ratings.stars").alias("rated_stars")), "histories")
        return self._stored["histories"]


def _centre(leave_one_out_means: bool, stars: str, prefix: str = ""):
    """A neighbour's mean, with or without the rating that is used."""
    if leave_one_out_means:
        return leave_one_out(F.col(f"{prefix}sum"), F.col(f"{prefix}n"), F.col(stars))
    return F.col(f"{prefix}mean")


def _rater_support(pairs: DataFrame, known: RatingStats, leave_one_out_means: bool = False) -> DataFrame:
    """Per pair (u, i) the number of raters v of i with w(u, v) > 0 and their sums of w and w (r(v, i) - m(v))."""
    return rater_support(pairs, known.train, known.histories(), known.of("business_id"),
                         F.col("stars") - _centre(leave_one_out_means, "stars"))


def _weighted_businesses(pairs: DataFrame, known: RatingStats) -> DataFrame:
    """Per pair (u, i) the businesses j rated by u with w(i, j) > 0, and the statistics ``nb_*`` of j."""
    neighbors = common_raters(pairs, known.train, known.histories(), known.of("business_id"), F.lit(0.0))
    stats = known.of("business_id").select(F.col("business_id").alias("neighbor_id"),
                                           *[F.col(c).alias(f"nb_{c}") for c in ("n", "sum", "mean")])
    return neighbors.join(stats, "neighbor_id").select(
        *PAIR, "neighbor_id", "neighbor_stars",
        jaccard(F.col("shared"), F.col("raters"), F.col("nb_n")).alias("similarity"), "nb_n", "nb_sum", "nb_mean")


def user_neighbors(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Per requested pair (u, i): the other raters v of i with Jaccard w(u, v) > 0."""
    known = RatingStats(train)
    return similar_raters(pairs, train, known.histories(), known.of("business_id"), F.col("stars")).select(*NEIGHBOR_COLUMNS)


def business_neighbors(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Per requested pair (u, i): the businesses j rated by u with Jaccard w(i, j) > 0."""
    return _weighted_businesses(pairs, RatingStats(train)).select(*NEIGHBOR_COLUMNS)


def neighbor_support(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Per pair: how many neighbours, and how much weight, stand behind user and item CF.

    ``user_neighbors`` and ``user_weight`` count the raters v of i with
    w(u, v) > 0 and sum |w|; ``business_neighbors`` and ``business_weight``
    do the same for the businesses j rated by u. A count of 0 means the
    predictor falls back to a mean (or the cold value).
    """
    known = RatingStats(train)
    users = _rater_support(pairs, known).select(*PAIR, F.col("neighbors").alias("user_neighbors"),
                                                F.col("weight").alias("user_weight"))
    items = _weighted_businesses(pairs, known).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("business_neighbors"), F.sum("similarity").alias("business_weight"))
    rows = pairs.select(*PAIR).join(users, PAIR, "left").join(items, PAIR, "left")
    return rows.select(
        *PAIR,
        F.coalesce("user_neighbors", F.lit(0)).cast("bigint").alias("user_neighbors"),
        F.coalesce("user_weight", F.lit(0.0)).alias("user_weight"),
        F.coalesce("business_neighbors", F.lit(0)).cast("bigint").alias("business_neighbors"),
        F.coalesce("business_weight", F.lit(0.0)).alias("business_weight"))


def combine_neighbors(pairs: DataFrame, neighbors: DataFrame, target_means: DataFrame,
                      target: str, leave_one_out_means: bool = False,
                      cold_value: float = 0.0) -> DataFrame:
    """The mean-centred weighted average shared by all neighbourhood predictors.

    ``neighbors`` carries the pair, ``similarity``, ``neighbor_stars`` and the
    neighbour's ``nb_n``, ``nb_sum`` and ``nb_mean``. ``target_means`` maps
    ``target`` to ``target_mean``.
    """
    w = F.col("similarity")
    sums = neighbors.groupBy(*PAIR).agg(
        F.sum(w * (F.col("neighbor_stars") - _centre(leave_one_out_means, "neighbor_stars", "nb_"))).alias("weighted"),
        F.sum(F.abs(w)).alias("weight"))
    return _predict_from_sums(pairs, sums, target_means, target, cold_value)


def _predict_from_sums(pairs: DataFrame, sums: DataFrame, target_means: DataFrame, target: str,
                       cold_value: float) -> DataFrame:
    """The target's mean plus ``weighted`` / ``weight`` of the pair, with the fallbacks."""
    scored = pairs.select(*PAIR).join(target_means, target, "left").join(sums, PAIR, "left")
    mean = F.col("target_mean")
    prediction = (F.when(mean.isNull(), F.lit(cold_value))
                  .when(F.coalesce(F.col("weight"), F.lit(0.0)) == 0, mean)
                  .otherwise(mean + F.col("weighted") / F.col("weight")))
    return scored.select(*PAIR, prediction.cast("double").alias("prediction"))


def predict_user_cf(pairs: DataFrame, train: DataFrame, leave_one_out: bool = False,
                    cold_value: float = 0.0, known: RatingStats | None = None) -> DataFrame:
    """User-based CF; unknown users get ``cold_value``, no neighbour gives mean(u)."""
    known = known or RatingStats(train)
    return _predict_from_sums(pairs, _rater_support(pairs, known, leave_one_out),
                              known.means("user_id", "target_mean"), "user_id", cold_value)


def predict_item_cf(pairs: DataFrame, train: DataFrame, leave_one_out: bool = False,
                    cold_value: float = 0.0, known: RatingStats | None = None) -> DataFrame:
    """Item-based CF; unknown businesses get ``cold_value``, no neighbour gives mean(i)."""
    known = known or RatingStats(train)
    return combine_neighbors(pairs, _weighted_businesses(pairs, known), known.means("business_id", "target_mean"),
                             "business_id", leave_one_out, cold_value)


def predict_item_baseline(pairs: DataFrame, train: DataFrame, cold_value: float = 0.0,
                          known: RatingStats | None = None) -> DataFrame:
    """The known rating r(u, i), else the business mean, else ``cold_value``."""
    rated = train.select(*PAIR, F.col("stars").alias("_known"))
    means = (known or RatingStats(train)).means("business_id", "target_mean")
    scored = pairs.select(*PAIR).join(rated, PAIR, "left").join(means, "business_id", "left")
    prediction = F.coalesce(F.col("_known"), F.col("target_mean"), F.lit(cold_value))
    return scored.select(*PAIR, prediction.cast("double").alias("prediction"))
