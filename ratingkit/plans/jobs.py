"""Jobs over a folder of review-site tables.

Each job takes a session and the folder holding ``reviews``, ``reviewers``,
``businesses``, ``review_requests`` and ``raw_lines`` (parquet), and returns
a DataFrame. Jobs whose purpose is to produce a stored table (training
ratings, parsed exports, quarantines, prediction files, merged or streamed
ratings) write it under ``output_dir``, by default a folder named after the
job inside the session's shared checkpoint folder, and return the table as
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.functions.expressions import clamp_to_scale, is_valid_stars
from ratingkit.operators import (
    as_of,
    cf,
    ensemble,
    evaluation,
    factorization,
    ids,
    listings,
    lsh,
    pairs as pair_ops,
    periods,
    places,
    ratings,
    regression,
    similarity,
    stats,
    trust,
)
from ratingkit.plans import backtest, hybrid, tuning, upsert
from ratingkit.plans.hybrid import HybridRun, read_predictions_csv
from ratingkit.session import mark_complete, materialize, new_version, output_folder, run_folder, stored
from ratingkit.sources import files
from ratingkit.sources import raw_lines as raw
from ratingkit.sources import tables
from ratingkit.streaming import feeds, windows

PAIR = ["user_id", "business_id"]


def _out(spark: SparkSession, name: str, output_dir: str | None) -> str:
    """A new version folder under ``output_dir`` (default: the job's output folder).

    A rerun writes a new version beside the earlier ones, which
    ``ratingkit.session.current_version`` then returns; nothing is deleted.
    """
    return new_version(output_dir or output_folder(spark, name))


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.training_ratings(tables.reviews(spark, data_dir))


def _materialized_train(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return materialize(_train(spark, data_dir), f"{run_folder(spark, name)}/train")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_ops.distinct_pairs(tables.review_requests(spark, data_dir))


# ---------------------------------------------------------------- feed cleaning

def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review feed with redelivered copies collapsed, one row per review_id."""
    return ratings.dedupe_reviews(tables.reviews(spark, data_dir))


def quarantine_bad_reviews(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Reviews with NULL or out-of-scale stars, written as their own table."""
    path = _out(spark, "quarantine_bad_reviews", output_dir)
    return materialize(ratings.quarantine_bad_reviews(tables.reviews(spark, data_dir)), path)


def latest_rating_per_pair(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """The training ratings (latest valid rating per pair), written as a table."""
    return materialize(_train(spark, data_dir), _out(spark, "training_ratings", output_dir))


def latest_reviewer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewer's current profile snapshot."""
    return ratings.latest_reviewer_profile(tables.reviewers(spark, data_dir))


def upsert_ratings_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the feed day by day into the stored ratings table and return the table."""
    root = _fresh(spark, "ratings_table", output_dir)
    upsert.merge_feed_by_day(tables.reviews(spark, data_dir), root)
    return upsert.ratings_table(spark, root)


def point_in_time_training_set(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every valid review with what was known about its reviewer and business when it was written."""
    rows = as_of.point_in_time_ratings(tables.reviews(spark, data_dir), tables.reviewers(spark, data_dir))
    return materialize(rows, _out(spark, "point_in_time_training_set", output_dir))


# ---------------------------------------------------------------- people and places

def predict_cold_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rating for every business that nobody has rated, from the ten nearest rated ones."""
    return places.cold_business_predictions(tables.businesses(spark, data_dir),
                                            _materialized_train(spark, data_dir, "predict_cold_businesses"))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of businesses with nearly the same name and place."""
    return listings.duplicate_listings(tables.businesses(spark, data_dir))


def reviewer_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each person is trusted, as trust flows along the friends lists."""
    return trust.reviewer_trust(ratings.latest_reviewer_profile(
        tables.reviewers(spark, data_dir).select("user_id", "snapshot_at", "friends")))


# ---------------------------------------------------------------- raw exports

def _parse_and_store(spark, parsed, quarantine, name, output_dir):
    root = _out(spark, name, output_dir)
    quarantine.write.mode("errorifexists").parquet(f"{root}/quarantine")
    rows = materialize(parsed, f"{root}/rows")
    mark_complete(spark, root)
    return rows


def load_training_ratings(spark: SparkSession, data_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Typed ratings parsed from the raw training CSV lines (quarantine stored beside)."""
    parsed, bad = raw.parse_training_lines(tables.raw_lines(spark, data_dir))
    return _parse_and_store(spark, parsed, bad, "load_training_ratings", output_dir)


def load_scoring_pairs(spark: SparkSession, data_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Pairs to score parsed from the raw validation CSV lines."""
    parsed, bad = raw.parse_scoring_lines(tables.raw_lines(spark, data_dir))
    return _parse_and_store(spark, parsed, bad, "load_scoring_pairs", output_dir)


def load_reviewer_profiles(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Reviewer profiles parsed from the raw user JSON lines."""
    parsed, bad = raw.parse_reviewer_lines(tables.raw_lines(spark, data_dir))
    return _parse_and_store(spark, parsed, bad, "load_reviewer_profiles", output_dir)


def load_business_profiles(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Business profiles parsed from the raw business JSON lines."""
    parsed, bad = raw.parse_business_lines(tables.raw_lines(spark, data_dir))
    return _parse_and_store(spark, parsed, bad, "load_business_profiles", output_dir)


# ---------------------------------------------------------------- statistics

def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.user_means(_train(spark, data_dir))


def business_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.business_means(_train(spark, data_dir))


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.user_histories(_train(spark, data_dir))


def business_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.business_raters(_train(spark, data_dir))


def leave_one_out_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.leave_one_out_means(_materialized_train(spark, data_dir, "leave_one_out_means"))


def distinct_raters_by_period(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """How many different people rated in any period of whole months, answered from stored monthly summaries."""
    summaries = periods.monthly_raters(tables.reviews(spark, data_dir))
    return periods.raters_by_period(materialize(summaries, _out(spark, "monthly_raters", output_dir)))


def global_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.global_rating_stats(_train(spark, data_dir))


def scoring_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_ops.scoring_pairs(tables.review_requests(spark, data_dir))


def cold_start_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_ops.cold_start_flags(stored(_pairs(spark, data_dir), "pairs"),
                                     _materialized_train(spark, data_dir, "cold_start_flags"))


# ---------------------------------------------------------------- ids

def _dictionary(spark: SparkSession, data_dir: str, train: DataFrame, name: str) -> DataFrame:
    requests = tables.review_requests(spark, data_dir)
    return materialize(ids.id_dictionary(train, requests, f"{run_folder(spark, name)}/ids"),
                       f"{run_folder(spark, name)}/dictionary")


def id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0..n-1 ids per axis over training and request ids."""
    return _dictionary(spark, data_dir, _train(spark, data_dir), "id_dictionary")


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training ratings with integer ids."""
    train = _materialized_train(spark, data_dir, "encode_ids")
    dictionary = _dictionary(spark, data_dir, train, "encode_ids")
    return ids.encode_ids(train.select(*PAIR, "stars"), dictionary).select(
        *PAIR, "user_idx", "business_idx", "stars")


def decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requested pairs encoded and decoded again; equals the distinct pairs."""
    dictionary = _dictionary(spark, data_dir, _train(spark, data_dir), "decode_ids")
    encoded = ids.encode_ids(_pairs(spark, data_dir), dictionary).select("user_idx", "business_idx")
    return ids.decode_ids(encoded, dictionary).select(*PAIR)


# ---------------------------------------------------------------- similarity

def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.user_similarity(_train(spark, data_dir))


def business_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.business_similarity(_train(spark, data_dir))


def exact_similar_business_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.exact_similar_business_pairs(_train(spark, data_dir))


def user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _materialized_train(spark, data_dir, "user_neighbors")
    return cf.user_neighbors(_pairs(spark, data_dir), train)


def business_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _materialized_train(spark, data_dir, "business_neighbors")
    return cf.business_neighbors(_pairs(spark, data_dir), train)


# ---------------------------------------------------------------- MinHash LSH

def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return lsh.minhash_signatures(_train(spark, data_dir))


def lsh_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return lsh.lsh_bands(lsh.minhash_signatures(_train(spark, data_dir)))


def lsh_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return lsh.lsh_buckets(lsh.lsh_bands(lsh.minhash_signatures(_train(spark, data_dir))))


def lsh_bucket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many buckets of each size each band has, and the pairs they would emit."""
    return lsh.lsh_bucket_sizes(lsh.lsh_bands(lsh.minhash_signatures(_train(spark, data_dir))))


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return lsh.lsh_candidate_pairs(lsh.lsh_bands(lsh.minhash_signatures(_train(spark, data_dir))))


def lsh_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _materialized_train(spark, data_dir, "lsh_similar_pairs")
    return lsh.lsh_similar_pairs(train)


def symmetric_business_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _materialized_train(spark, data_dir, "symmetric_business_pairs")
    return lsh.symmetric_business_pairs(lsh.lsh_similar_pairs(train))


def lsh_business_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _materialized_train(spark, data_dir, "lsh_business_neighbors")
    symmetric = lsh.symmetric_business_pairs(lsh.lsh_similar_pairs(train))
    return lsh.lsh_business_neighbors(_pairs(spark, data_dir), symmetric)


def lsh_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _materialized_train(spark, data_dir, "lsh_recall")
    return lsh.lsh_recall(similarity.exact_similar_business_pairs(train), lsh.lsh_similar_pairs(train))


# ---------------------------------------------------------------- predictors

def _keyed(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, ids.KeyedRatings]:
    """The training ratings, and the ratings and pairs with BIGINT keys for the CF joins."""
    train = _materialized_train(spark, data_dir, name)
    keyed = ids.KeyedRatings.build(train, _pairs(spark, data_dir), f"{run_folder(spark, name)}/keyed")
    return train, keyed


def predict_user_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    _, keyed = _keyed(spark, data_dir, "predict_user_cf")
    return keyed.restore(cf.predict_user_cf(keyed.key_pairs(), keyed.train))


def predict_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    _, keyed = _keyed(spark, data_dir, "predict_item_cf")
    return keyed.restore(cf.predict_item_cf(keyed.key_pairs(), keyed.train))


def predict_user_cf_loo(spark: SparkSession, data_dir: str) -> DataFrame:
    _, keyed = _keyed(spark, data_dir, "predict_user_cf_loo")
    return keyed.restore(cf.predict_user_cf(keyed.key_pairs(), keyed.train, leave_one_out=True))


def predict_item_cf_loo(spark: SparkSession, data_dir: str) -> DataFrame:
    _, keyed = _keyed(spark, data_dir, "predict_item_cf_loo")
    return keyed.restore(cf.predict_item_cf(keyed.key_pairs(), keyed.train, leave_one_out=True))


def cf_neighbor_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair to score, the neighbours and weight mass behind its user CF and item CF values."""
    _, keyed = _keyed(spark, data_dir, "cf_neighbor_support")
    return keyed.restore(cf.neighbor_support(keyed.key_pairs(), keyed.train))


def predict_item_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.predict_item_baseline(stored(_pairs(spark, data_dir), "pairs"),
                                    _materialized_train(spark, data_dir, "predict_item_baseline"))


def predict_lsh_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item CF over the verified MinHash partners (found on the string ids, as ``lsh_similar_pairs``)."""
    train, keyed = _keyed(spark, data_dir, "predict_lsh_item_cf")
    symmetric = lsh.symmetric_business_pairs(lsh.lsh_similar_pairs(train))
    return keyed.restore(lsh.predict_lsh_item_cf(keyed.key_pairs(), keyed.train,
                                                 keyed.encode_partners(symmetric)))


# ---------------------------------------------------------------- factorisation

def _als(spark: SparkSession, data_dir: str, name: str):
    train = _materialized_train(spark, data_dir, name)
    dictionary = _dictionary(spark, data_dir, train, name)
    model = factorization.fit_als(ids.encode_ids(train.select(*PAIR, "stars"), dictionary))
    return train, dictionary, model


def predict_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS (rank 5, 20 iterations, lambda 0.1, seed 42) for exactly the warm pairs."""
    train, dictionary, model = _als(spark, data_dir, "predict_als")
    return factorization.predict_als(model, _pairs(spark, data_dir), train, dictionary)


def recommend_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten businesses each reviewer is expected to like best among those they have not rated."""
    train, dictionary, model = _als(spark, data_dir, "recommend_businesses")
    return factorization.recommend(model, ids.encode_ids(train.select(*PAIR, "stars"), dictionary), dictionary)


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    _, dictionary, model = _als(spark, data_dir, "als_factors")
    return factorization.als_factors(model, dictionary)


def als_validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS against labelled validation rows whose ids are both known, and the global mean."""
    train, dictionary, model = _als(spark, data_dir, "als_validation_rmse")
    requests = tables.review_requests(spark, data_dir)
    labelled = pair_ops.labelled_requests(requests)
    predicted = factorization.predict_als(model, pair_ops.distinct_pairs(labelled), train, dictionary)
    warm = factorization.warm_pairs(labelled, train)
    rows = (labelled.join(warm, PAIR, "left_semi").join(predicted, PAIR, "left")
            .withColumn("_mean", F.lit(stats.global_mean(train).collect()[0]["global_mean"])))
    return rows.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("stars"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("_mean") - F.col("stars"), 2))).alias("baseline_rmse"))


def tune_factorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factorisation model's error with nine settings, and the best one's on the validation labels."""
    return tuning.tune_factorization(_materialized_train(spark, data_dir, "tune_factorization"),
                                     pair_ops.labelled_requests(tables.review_requests(spark, data_dir)))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the businesses people liked in 2026 would have been recommended before."""
    return tuning.recommendation_backtest(tables.reviews(spark, data_dir))


# ---------------------------------------------------------------- profile regression

def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.latest_reviewer_profile(tables.reviewers(spark, data_dir).select(
        "user_id", "snapshot_at", "review_count", "useful", "average_stars"))


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.profile_features(_train(spark, data_dir), _profiles(spark, data_dir),
                                       tables.businesses(spark, data_dir))


def fit_feature_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    coefficients = regression.fit_feature_regression(
        _train(spark, data_dir), _profiles(spark, data_dir), tables.businesses(spark, data_dir))
    return regression.coefficients_frame(spark, coefficients)


def predict_feature_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles, businesses = _profiles(spark, data_dir), tables.businesses(spark, data_dir)
    coefficients = regression.fit_feature_regression(_train(spark, data_dir), profiles, businesses)
    return regression.predict_feature_regression(_pairs(spark, data_dir), profiles, businesses,
                                                 coefficients)


def profile_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs to score lacking a reviewer profile, a business profile or any feature."""
    pairs = stored(_pairs(spark, data_dir), "pairs")
    profiles = stored(_profiles(spark, data_dir), "profiles")
    has_user = profiles.select("user_id", F.lit(True).alias("_hu"))
    has_item = stored(tables.businesses(spark, data_dir).select("business_id").distinct().withColumn(
        "_hb", F.lit(True)), "business-ids")
    rows = regression.attach_profile_features(
        pairs.join(has_user, "user_id", "left").join(has_item, "business_id", "left"),
        profiles, tables.businesses(spark, data_dir))
    incomplete = F.lit(False)
    for name in regression.FEATURES:
        incomplete = incomplete | F.col(name).isNull()
    return rows.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count(F.when(F.col("_hu").isNull(), 1)).alias("no_user_profile"),
        F.count(F.when(F.col("_hb").isNull(), 1)).alias("no_business_profile"),
        F.count(F.when(incomplete, 1)).alias("incomplete_features"))


# ---------------------------------------------------------------- hybrid job

def stack_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return HybridRun.from_folder(spark, data_dir).stacked


def fit_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.coefficients_frame(
        spark, HybridRun.from_folder(spark, data_dir).blend_coefficients)


def predict_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    return HybridRun.from_folder(spark, data_dir).predictions


def blend_weights_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blend fitted on warm and on cold pairs alone, with the error of both fits."""
    run = HybridRun.from_folder(spark, data_dir)
    return ensemble.blend_by_segment(run.stacked, run.labelled, run.train, run.blend_coefficients)


def _hybrid_to_csv(spark: SparkSession, data_dir: str, use_lsh: bool, name: str,
                   output_dir: str | None) -> DataFrame:
    path = _out(spark, name, output_dir)
    run = HybridRun.from_folder(spark, data_dir, use_lsh=use_lsh)
    hybrid.write_predictions_csv(run.predictions, path)
    return read_predictions_csv(spark, path)


def hybrid_rating_predictions(spark: SparkSession, data_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """The whole job: blended predictions written as a sorted CSV, returned as read back."""
    return _hybrid_to_csv(spark, data_dir, False, "hybrid_rating_predictions", output_dir)


def hybrid_lsh_predictions(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """The whole job with the LSH item CF as the first blend input."""
    return _hybrid_to_csv(spark, data_dir, True, "hybrid_lsh_predictions", output_dir)


def hybrid_from_exports(spark: SparkSession, train_paths, validation_paths, user_paths,
                        business_paths, output_dir: str | None = None,
                        use_lsh: bool = False) -> DataFrame:
    """The whole job from export files, as the original command line took them.

    ``train_paths``: headed rating CSV files (``user_id, business_id, stars``);
    ``validation_paths``: headed CSV files of the pairs to score, with the
    label where it is known; ``user_paths`` and ``business_paths``:
    JSON-lines profiles. A pair rated on several lines keeps its last line;
    a profile listed twice keeps its last valid line. Labelled pairs fit
    the blend, every listed pair is scored, and the predictions are written
    as the headed CSV sorted by both ids (a new version under
    ``output_dir``) and returned as read back. Unreadable lines are left out,
    as the loaders' quarantines list them.
    """
    ratings_rows, _ = raw.parse_training_lines(files.read_lines(spark, train_paths), prefix=None)
    train = ratings.latest_by_key(
        ratings_rows.filter(is_valid_stars(F.col("stars"))),
        PAIR, ["file_name", "line_no"], ["stars"]).select(*PAIR, "stars")
    scoring_rows, _ = raw.parse_scoring_lines(files.read_lines(spark, validation_paths), prefix=None)
    requests = scoring_rows.select(
        F.xxhash64("file_name", "line_no").alias("request_id"), *PAIR, "stars",
        F.lit("validation").alias("holdout"))
    profiles, _ = raw.parse_reviewer_lines(files.read_lines(spark, user_paths), prefix=None)
    businesses, _ = raw.parse_business_lines(files.read_lines(spark, business_paths), prefix=None)
    run = HybridRun.from_ratings(spark, train, requests, profiles, businesses, use_lsh=use_lsh)
    path = _out(spark, "hybrid_from_exports", output_dir)
    hybrid.write_predictions_csv(run.predictions, path)
    return read_predictions_csv(spark, path)


def write_predictions_csv(spark: SparkSession, data_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """Blended predictions written as the headed, sorted CSV, returned as read back."""
    return _hybrid_to_csv(spark, data_dir, False, "predictions_csv", output_dir)


def clamp_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = HybridRun.from_folder(spark, data_dir).predictions
    return predictions.select(*PAIR, clamp_to_scale(F.col("prediction")).alias("prediction"))


def _labelled_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    return HybridRun.from_folder(spark, data_dir).labelled_scores()


def validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.rmse(_labelled_blend(spark, data_dir), "blend")


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.error_distribution(_labelled_blend(spark, data_dir), "blend")


def clamped_validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.clamped_rmse(_labelled_blend(spark, data_dir), "blend")


def blend_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-sample blend error: fit on half of the labelled pairs, score the other half.

    The in-sample figure of ``validation_rmse`` is reported beside it, over
    the same held-out rows.
    """
    run = HybridRun.from_folder(spark, data_dir)
    fit_rows, _ = ensemble.split_by_pair(run.labelled)
    scored, _ = ensemble.holdout_scores(run.stacked, run.labelled)
    return evaluation.holdout_rmse(scored, fit_rows.count())


def blend_cross_validated_rmse(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Out-of-sample blend error per fold: each fold of labelled pairs scored by a blend
    fitted on the other folds, with the error over all folds together."""
    run = HybridRun.from_folder(spark, data_dir)
    scored = ensemble.cross_validated_scores(run.stacked, run.labelled, folds)
    return evaluation.rmse_by_fold(scored, folds)


REPORTED_MODELS = ["global_mean", *ensemble.STACK_INPUTS, "blend"]


def model_rmse_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.rmse_by_model(_labelled_blend(spark, data_dir), REPORTED_MODELS)


def error_distribution_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.error_distribution_by_model(_labelled_blend(spark, data_dir), REPORTED_MODELS)


def rmse_by_cold_start_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    run = HybridRun.from_folder(spark, data_dir)
    rows = pair_ops.with_cold_start_flags(run.labelled_scores(), run.train)
    return evaluation.rmse_by_segment(rows, "blend")


def ranking_accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each predictor and the blend put two labelled requests in the right order."""
    return evaluation.ranking_accuracy(_labelled_blend(spark, data_dir), [*ensemble.STACK_INPUTS, "blend"])


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blend's error by state, price range and sign-up year, with all subtotals."""
    profiles = ratings.latest_reviewer_profile(tables.reviewers(spark, data_dir).select("user_id", "snapshot_at", "member_since"))
    year = F.year(F.date_from_unix_date(F.floor(F.unix_micros("member_since") / 86_400_000_000).cast("int")))
    places_of = tables.businesses(spark, data_dir).select("business_id", "state", "attributes.price_range")
    rows = (_labelled_blend(spark, data_dir).join(places_of, "business_id", "left")
            .join(stored(profiles.select("user_id", year.alias("member_year")), "sign-up-years"), "user_id", "left"))
    return evaluation.error_breakdown(rows, ["state", "price_range", "member_year"], "blend")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each predictor's and their blend's error on every year, predicted from what was known before it."""
    return backtest.walk_forward(tables.reviews(spark, data_dir))


# ---------------------------------------------------------------- streaming

def _fresh(spark: SparkSession, name: str, output_dir: str | None) -> str:
    """``output_dir`` when given (so a stopped run resumes there), else a new run folder."""
    return output_dir.rstrip("/") if output_dir else run_folder(spark, name)


def _stream_folders(spark: SparkSession, name: str, output_dir: str | None):
    root = _fresh(spark, name, output_dir)
    return f"{root}/log", f"{root}/_checkpoint"


def _review_change_log(spark: SparkSession, data_dir: str, name: str,
                       output_dir: str | None) -> str:
    log, checkpoint = _stream_folders(spark, name, output_dir)
    stream = feeds.read_stream(spark, data_dir, "reviews.parquet", feeds.REVIEW_SCHEMA)
    feeds.run_review_stream(stream, log, checkpoint)
    return log


def streaming_ratings_upsert(spark: SparkSession, data_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    log = _review_change_log(spark, data_dir, "streaming_ratings_upsert", output_dir)
    return feeds.ratings_from_log(spark, log)


def streaming_user_means(spark: SparkSession, data_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    log = _review_change_log(spark, data_dir, "streaming_user_means", output_dir)
    return feeds.means_from_log(spark, log, "user_id")


def streaming_business_means(spark: SparkSession, data_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    log = _review_change_log(spark, data_dir, "streaming_business_means", output_dir)
    return feeds.means_from_log(spark, log, "business_id")


def streaming_baseline_scoring(spark: SparkSession, data_dir: str,
                               output_dir: str | None = None) -> DataFrame:
    root = _fresh(spark, "streaming_baseline_scoring", output_dir)
    train = materialize(_train(spark, data_dir), f"{run_folder(spark, 'streaming_scoring')}/train")
    stream = feeds.read_stream(spark, data_dir, "review_requests.parquet", feeds.REQUEST_SCHEMA)
    feeds.run_request_scoring(stream, train, f"{root}/scored", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/scored")


def streaming_rating_bursts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Businesses that got several ratings in quick succession; late reviews are written beside them."""
    return windows.watch_bursts(windows.Feeds(spark, data_dir, _fresh(spark, "streaming_rating_bursts", output_dir)))


def streaming_recent_ratings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each arriving request with what its reviewer rated in the 30 days before."""
    return windows.attach_recent_ratings(
        windows.Feeds(spark, data_dir, _fresh(spark, "streaming_recent_ratings", output_dir)))
