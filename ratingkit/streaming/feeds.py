"""Streaming jobs over the review feed and the request stream.

The review feed keeps the winning rating of each (user, business), the one with
the greatest ``(created_at, review_id)``, as the state of a built-in aggregate.
Every micro-batch adds the winners of the pairs it touched to a log, so its cost
follows the new rows and not the log. No watermark is used: a late row is never
dropped, it simply loses against a newer rating of the same pair.

The ratings table is the latest row per pair of the log, and the means per user
and per business are aggregates of it. Both stay right if a batch is repeated
after a stop.

Request scoring is a stream-static join against a training table and
business means materialised once before the stream starts, written with the
exactly-once file sink.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.functions.expressions import is_valid_stars
from ratingkit.operators.ratings import RATING_COLUMNS, latest_by_key
from ratingkit.session import path_exists, stored

PAIR = ["user_id", "business_id"]
REVIEW_SCHEMA = ("review_id STRING, user_id STRING, business_id STRING, stars DOUBLE, "
                 "created_at TIMESTAMP, ingested_at TIMESTAMP")
REQUEST_SCHEMA = ("request_id BIGINT, user_id STRING, business_id STRING, stars DOUBLE, "
                  "holdout STRING, requested_at TIMESTAMP")
LOG_SCHEMA = "user_id STRING, business_id STRING, stars DOUBLE, review_id STRING, created_at TIMESTAMP"


def read_stream(spark: SparkSession, folder: str, table: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet file stream of ``table``, a single file or a folder to which files are added.

    The path is written as a pattern, which a file stream accepts for both.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/[{table[0]}]{table[1:]}")


def winning_ratings(reviews_stream: DataFrame) -> DataFrame:
    """The latest valid rating of each pair, kept up to date as state."""
    latest = F.max(F.struct("created_at", "review_id", "stars")).alias("latest")
    return (reviews_stream.filter(is_valid_stars(F.col("stars"))).groupBy(*PAIR).agg(latest)
            .select(*PAIR, "latest.stars", "latest.review_id", "latest.created_at"))


def run_review_stream(reviews_stream: DataFrame, log_path: str, checkpoint_path: str,
                      available_now: bool = True):
    """Start (and, with ``available_now``, finish) the stream that logs changed winners.

    Each micro-batch adds a folder with the winners of the pairs it touched.
    A batch that is repeated after a stop adds equal rows, which the latest
    rating per pair absorbs.
    """
    def add(batch: DataFrame, number: int) -> None:
        batch.write.parquet(f"{log_path}/batch-{number}-{uuid.uuid4().hex[:8]}")

    writer = (winning_ratings(reviews_stream).writeStream.foreachBatch(add)
              .option("checkpointLocation", checkpoint_path).outputMode("update"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ratings_from_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The ratings table: the latest valid rating per pair."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], LOG_SCHEMA)
    log = spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", True).parquet(log_path)
    return latest_by_key(log, PAIR, ["created_at", "review_id"], ["stars"]).select(*RATING_COLUMNS)


def means_from_log(spark: SparkSession, log_path: str, key: str) -> DataFrame:
    """``key, mean_stars, rating_count`` of the ratings table."""
    return ratings_from_log(spark, log_path).groupBy(key).agg(
        F.avg("stars").alias("mean_stars"), F.count("stars").alias("rating_count"))


def run_request_scoring(requests_stream: DataFrame, train: DataFrame, output_path: str,
                        checkpoint_path: str, available_now: bool = True):
    """Score each arriving request: known rating, else business mean, else 0.0."""
    known = train.select(*PAIR, F.col("stars").alias("_known"))
    means = stored(train.groupBy("business_id").agg(F.avg("stars").alias("_mean")), "business-means")
    scored = (requests_stream.select("request_id", *PAIR)
              .join(known, PAIR, "left").join(means, "business_id", "left")
              .select("request_id", *PAIR,
                      F.coalesce("_known", "_mean", F.lit(0.0)).cast("double").alias("prediction")))
    writer = (scored.writeStream.format("parquet").option("path", output_path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
