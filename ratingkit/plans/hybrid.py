"""The hybrid rating job: review feed, profiles and requests in, blended predictions out.

Steps:

1. derive the training ratings from the review feed (written once to the
   run folder, so the five consumers below read a materialised table);
2. take each reviewer's latest profile snapshot and the business profiles;
3. score every distinct requested pair with the item baseline (or the LSH
   item CF), user CF and item CF (these three on BIGINT surrogate keys,
   turned back into string ids on the pairs alone), and the profile
   regression fitted on the training ratings;
4. stack the four predictions and the user mean (written once, because the
   blend fit and the blend prediction both read it);
5. fit the least-squares blend on the labelled validation request rows and
   apply it to every pair.

Nothing but regression coefficients, one global mean and a one-row check
reaches the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.operators import cf, ensemble, ids, lsh, ratings, regression, stats
from ratingkit.operators.pairs import distinct_pairs, labelled_requests
from ratingkit.session import materialize, run_folder
from ratingkit.sources import tables


@dataclass
class HybridRun:
    """Inputs and intermediate results of one run of the hybrid job."""

    spark: SparkSession
    reviews: DataFrame | None
    reviewers: DataFrame | None
    businesses: DataFrame
    requests: DataFrame
    folder: str
    use_lsh: bool = False
    _cache: dict = field(default_factory=dict)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, use_lsh: bool = False) -> "HybridRun":
        return cls(spark, tables.reviews(spark, data_dir), tables.reviewers(spark, data_dir),
                   tables.businesses(spark, data_dir), tables.review_requests(spark, data_dir),
                   run_folder(spark, "hybrid"), use_lsh)

    @classmethod
    def from_ratings(cls, spark: SparkSession, train: DataFrame, requests: DataFrame,
                     reviewer_profiles: DataFrame, businesses: DataFrame,
                     use_lsh: bool = False) -> "HybridRun":
        """A run over prepared inputs instead of the review feed and snapshots.

        ``train`` holds one ``user_id, business_id, stars`` row per pair;
        ``requests`` holds ``request_id, user_id, business_id, stars,
        holdout``; ``reviewer_profiles`` one ``user_id, review_count,
        useful, average_stars`` row per person; ``businesses`` at least
        ``business_id, stars, review_count``.
        """
        run = cls(spark, None, None, businesses, requests, run_folder(spark, "hybrid"), use_lsh)
        run._cache["train"] = materialize(train.select("user_id", "business_id", "stars"),
                                          f"{run.folder}/train")
        run._cache["profiles"] = reviewer_profiles
        return run

    def _once(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def train(self) -> DataFrame:
        return self._once("train", lambda: materialize(
            ratings.training_ratings(self.reviews), f"{self.folder}/train"))

    @property
    def reviewer_profiles(self) -> DataFrame:
        return self._once("profiles", lambda: ratings.latest_reviewer_profile(
            self.reviewers.select("user_id", "snapshot_at", "review_count", "useful",
                                  "average_stars")))

    @property
    def pairs(self) -> DataFrame:
        return self._once("pairs", lambda: distinct_pairs(self.requests))

    @property
    def labelled(self) -> DataFrame:
        return labelled_requests(self.requests)

    @property
    def global_mean(self) -> float | None:
        return self._once("global_mean",
                          lambda: stats.global_mean(self.train).collect()[0]["global_mean"])

    @property
    def regression_coefficients(self):
        return self._once("regression", lambda: regression.fit_feature_regression(
            self.train, self.reviewer_profiles, self.businesses))

    @property
    def symmetric_pairs(self) -> DataFrame:
        return self._once("lsh_pairs", lambda: materialize(
            lsh.symmetric_business_pairs(lsh.lsh_similar_pairs(self.train)),
            f"{self.folder}/lsh_pairs"))

    @property
    def keyed(self) -> ids.KeyedRatings:
        return self._once("keyed", lambda: ids.KeyedRatings.build(
            self.train, self.pairs, f"{self.folder}/keyed"))

    @property
    def neighbor_predictions(self) -> DataFrame:
        """Per pair the predictions that rest on ratings, and the reviewer's mean.

        The joins run on BIGINT keys; all values return to string ids together. The statistics by
        person and by business are computed once for all predictors.
        """
        keyed = self.keyed
        pairs, train, known = keyed.key_pairs(), keyed.train, cf.RatingStats(keyed.train)
        if self.use_lsh:
            first = lsh.predict_lsh_item_cf(pairs, train, keyed.encode_partners(self.symmetric_pairs), known=known)
        else:
            first = cf.predict_item_baseline(pairs, train, known=known)
        return keyed.restore(ensemble.gather_predictions(pairs, {
            "item_baseline": first,
            "user_cf": cf.predict_user_cf(pairs, train, known=known),
            "item_cf": cf.predict_item_cf(pairs, train, known=known)}, known.means("user_id", "mean_stars")))

    @property
    def stacked(self) -> DataFrame:
        def build():
            rows = regression.attach_profile_features(
                self.neighbor_predictions, self.reviewer_profiles, self.businesses)
            fallback = self.global_mean if self.global_mean is not None else 0.0
            return materialize(ensemble.with_feature_regression(rows, self.regression_coefficients, fallback),
                               f"{self.folder}/stacked")
        return self._once("stacked", build)

    @property
    def blend_coefficients(self):
        return self._once("blend", lambda: ensemble.fit_blend(self.stacked, self.labelled))

    @property
    def predictions(self) -> DataFrame:
        return ensemble.predict_blend(self.stacked, self.blend_coefficients)

    def labelled_scores(self) -> DataFrame:
        """Labelled validation rows with every stacked input and the blend."""
        blended = self.predictions.withColumnRenamed("prediction", "blend")
        rows = self.labelled.join(self.stacked, ["user_id", "business_id"], "left").join(
            blended, ["user_id", "business_id"], "left")
        mean = self.global_mean
        return rows.withColumn("global_mean", F.lit(mean).cast("double"))


CSV_NULL = "\\N"  # an empty field is an empty id


def write_predictions_csv(predictions: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``user_id,business_id,prediction`` sorted by both ids into the new folder ``path``.

    Values are written with full precision (Spark writes doubles in their
    shortest round-trip form). The sort is a range-partitioned global sort,
    so the part files read in name order give the rows in key order;
    ``single_file`` coalesces to one file when a single output file is
    required and the result is small enough for one task.
    """
    ordered = predictions.select("user_id", "business_id", "prediction").orderBy(
        "user_id", "business_id")
    if single_file:
        ordered = ordered.coalesce(1)
    (ordered.write.mode("errorifexists")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("emptyValue", '""').option("nullValue", CSV_NULL)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a predictions CSV written by ``write_predictions_csv``."""
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("nullValue", CSV_NULL)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema("user_id STRING, business_id STRING, prediction DOUBLE").csv(path))
