"""Reusable column expressions.

All of them compile to built-in Catalyst expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The star scale: a usable rating is one of these whole stars.
STAR_SCALE = (1.0, 2.0, 3.0, 4.0, 5.0)
STAR_MIN, STAR_MAX = 1.0, 5.0


def is_valid_stars(stars: Column) -> Column:
    """True when the rating is a whole star from 1 to 5 (NULL and NaN are not)."""
    return stars.isNotNull() & ~F.isnan(stars) & stars.isin(*STAR_SCALE)


def clamp_to_scale(value: Column, low: float = STAR_MIN, high: float = STAR_MAX) -> Column:
    """Limit a prediction to [low, high]; NULL and NaN give NULL, never a bound."""
    bounded = F.least(F.greatest(value, F.lit(low)), F.lit(high))
    return F.when(value.isNull() | F.isnan(value), F.lit(None).cast("double")).otherwise(bounded)


def jaccard(shared: Column, size_a: Column, size_b: Column) -> Column:
    """|A ∩ B| / |A ∪ B| from the overlap and the two set sizes."""
    return shared.cast("double") / (size_a + size_b - shared).cast("double")


def utc_year(timestamp: str) -> Column:
    """The calendar year of a timestamp column in UTC, whatever the session's time zone."""
    return F.expr(f"year(date_from_unix_date(cast(floor(unix_micros({timestamp}) / 86400000000) as int)))")


def md5_prefix_int(value: Column) -> Column:
    """The first 8 hex digits of md5(value) as a non-negative BIGINT (32 bits)."""
    return F.conv(F.substring(F.md5(value.cast("string")), 1, 8), 16, 10).cast("bigint")
