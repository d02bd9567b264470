"""Read the review-site tables from a folder of parquet files.

Each table is one parquet dataset named ``<folder>/<table>.parquet``. Only
the columns a job selects are read: Spark prunes the scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("reviews", "reviewers", "businesses", "review_requests", "raw_lines")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews")


def reviewers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviewers")


def businesses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "businesses")


def review_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_requests")


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_lines")
