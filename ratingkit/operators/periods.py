"""Distinct people in any period, from one small summary per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.functions.expressions import is_valid_stars

SKETCH_BITS = 14  # a standard error of 0.8 %


def monthly_raters(reviews: DataFrame) -> DataFrame:
    """``month, raters``: for each UTC month with valid reviews a sketch of the people who wrote them.

    A sketch takes up to 16 KB however many people it stands for, and sketches can be merged.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("created_at") / 86_400_000_000).cast("int"))
    valid = reviews.filter(is_valid_stars(F.col("stars")))
    return valid.groupBy(F.trunc(day, "month").alias("month")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("raters"))


def raters_by_period(summaries: DataFrame) -> DataFrame:
    """``first_month, last_month, raters`` for every period between two months of ``summaries``.

    Periods with the same first month are merged month by month, one merge for each.
    """
    growing = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    periods = summaries.select(F.col("month").alias("first_month")).join(
        summaries.select(F.col("month").alias("last_month"), "raters"), F.col("first_month") <= F.col("last_month"))
    return periods.select("first_month", "last_month", F.hll_sketch_estimate(
        F.hll_union_agg("raters").over(growing)).cast("double").alias("raters"))
