"""Streaming jobs whose state ends with event time: bursts of ratings, and recent ratings for requests.

Both keep only what may still matter: a watermark tells how far the feed has
come, and state behind it is written out and forgotten. A finished feed has no later rows that would
move its watermark, so closing it means adding one heartbeat row with a time after everything else. Nothing can
be added to a closed feed.

All results go to exactly-once file tables, so a stopped job that starts again from its
checkpoint loses nothing and writes nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.functions.expressions import is_valid_stars
from ratingkit.session import path_exists
from ratingkit.streaming.feeds import REQUEST_SCHEMA, REVIEW_SCHEMA, read_stream

LATE = "48 hours"
RUN_GAP = "10799999999 microseconds"  # less than three hours
LEAST_RUN = 3
RECENT = "30 days"
DISORDER = "1 day"  # how much older than the newest row delivered so far a row may be, copies apart
BEGINNING, END = dt.datetime(1970, 1, 2), dt.datetime(9999, 1, 1)
BURST_SCHEMA = "business_id STRING, started_at TIMESTAMP, ended_at TIMESTAMP, n_ratings BIGINT, mean_stars DOUBLE"
RECENT_SCHEMA = ("request_id BIGINT, user_id STRING, requested_at TIMESTAMP, review_id STRING, rated_business_id STRING, "
                 "stars DOUBLE, created_at TIMESTAMP")


class Feeds:
    """The review and request streams of a data folder, with heartbeats kept under ``root``."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None):
        self.spark, self.data_dir, self.root, self.files = spark, data_dir, root, max_files_per_trigger
        if not path_exists(spark, f"{root}/heartbeats"):
            self._beat(BEGINNING)

    def _beat(self, time: dt.datetime) -> None:
        review = self.spark.createDataFrame([("", "", "", 5.0, time, time)], REVIEW_SCHEMA)
        request = self.spark.createDataFrame([(None, "", "", None, "", time)], REQUEST_SCHEMA)
        for name, row in (("reviews", review), ("requests", request)):
            row.coalesce(1).write.mode("append").parquet(f"{self.root}/heartbeats/{name}")

    def _stream(self, table: str, schema: str, beats: str) -> DataFrame:
        rows = read_stream(self.spark, self.data_dir, table, schema, self.files)
        return rows.unionByName(self.spark.readStream.schema(schema).parquet(f"{self.root}/heartbeats/{beats}"))

    def valid_reviews(self) -> DataFrame:
        return self._stream("reviews.parquet", REVIEW_SCHEMA, "reviews").filter(is_valid_stars(F.col("stars")))

    def requests(self) -> DataFrame:
        return self._stream("review_requests.parquet", REQUEST_SCHEMA, "requests")

    def run(self, outputs: dict[str, DataFrame], ended: bool) -> None:
        """Write all rows that are there to the tables ``outputs``; if the feed has ``ended``, close it as well."""
        self._write(outputs)
        if ended:
            self._beat(END)
            self._write(outputs)

    def _write(self, outputs: dict[str, DataFrame]) -> None:
        queries = [rows.writeStream.format("parquet").option("path", f"{self.root}/{name}")
                   .option("checkpointLocation", f"{self.root}/_checkpoints/{name}").outputMode("append")
                   .trigger(availableNow=True).start() for name, rows in outputs.items()]
        for query in queries:
            query.awaitTermination()

    def read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")


def rating_bursts(reviews: DataFrame) -> DataFrame:
    """Runs of ratings of a business, each less than three hours after the one before, three at least.

    ``reviews`` were delivered within 48 hours, so the watermark never drops one that
    arrives in order. It drops only copies that arrive after their run is closed.
    """
    once = reviews.withWatermark("created_at", LATE).dropDuplicates(["review_id", "created_at"])
    runs = once.groupBy("business_id", F.session_window("created_at", RUN_GAP)).agg(
        F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"),
        F.count("review_id").alias("n_ratings"), F.avg("stars").alias("mean_stars"))
    return runs.filter(F.col("n_ratings") >= LEAST_RUN).drop("session_window")


def watch_bursts(feeds: Feeds, ended: bool = True) -> DataFrame:
    """Write bursts of ratings and, to a table of their own, late reviews. Returns the bursts."""
    reviews = feeds.valid_reviews()
    late = F.col("ingested_at") > F.col("created_at") + F.expr(f"INTERVAL {LATE}")
    once = reviews.filter(late).withWatermark("ingested_at", DISORDER).dropDuplicates(["review_id", "ingested_at"])
    feeds.run({"bursts": rating_bursts(reviews.filter(~late)), "late_reviews": once}, ended)
    return feeds.read("bursts", BURST_SCHEMA)


def recent_ratings(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each request what its user rated in the 30 days before, as far as it was delivered by then.

    A request without any gives one row of NULLs, once no such review can arrive any more.
    """
    asked = requests.select("request_id", "user_id", "requested_at").withWatermark("requested_at", DISORDER)
    known = reviews.withWatermark("ingested_at", DISORDER).dropDuplicates(["review_id", "ingested_at"]).select(
        F.col("user_id").alias("rater"), "review_id", F.col("business_id").alias("rated_business_id"), "stars", "created_at", "ingested_at")
    belongs = F.expr(f"""user_id = rater AND created_at <= requested_at AND created_at >= requested_at - INTERVAL {RECENT}
        AND ingested_at <= requested_at AND ingested_at >= requested_at - INTERVAL {RECENT}""")
    return asked.join(known, belongs, "left_outer").drop("rater", "ingested_at")


def attach_recent_ratings(feeds: Feeds, ended: bool = True) -> DataFrame:
    """Write each request with its user's recent ratings, and return the table."""
    feeds.run({"recent": recent_ratings(feeds.requests(), feeds.valid_reviews())}, ended)
    return feeds.read("recent", RECENT_SCHEMA).filter("request_id IS NOT NULL")  # heartbeats have none
