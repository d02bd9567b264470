"""Column expressions shared by the operators (all built-in Spark SQL)."""

from ratingkit.functions.expressions import (
    STAR_SCALE,
    clamp_to_scale,
    is_valid_stars,
    jaccard,
    md5_prefix_int,
)

__all__ = ["STAR_SCALE", "clamp_to_scale", "is_valid_stars", "jaccard", "md5_prefix_int"]
