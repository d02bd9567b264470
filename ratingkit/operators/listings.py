"""Businesses that are probably listed twice: similar names, near each other.

Names are compared once each, however many businesses share them. Names within two edits become equal
once up to two characters are left out of each, so they meet by what remains. A long name has too many such remainders.
But two edits can touch at most two of three parts of a name, so the longer of two names
holds a part of the shorter one unchanged, moved by two characters at most. Long names meet by such a part.
Businesses then meet by a similar name and the region they lie in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.operators.places import cubes_around, distance_km, with_point
from ratingkit.session import stored

EDITS = 2
KM = 5.0
LONG = 40
WHITE_SPACE = r"[\p{Z}\x09-\x0D\x85]+"


def plain_name(name: Column) -> Column:
    """Lower case, without white space at the ends, and with single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(name), WHITE_SPACE, " "))


def part_of(name: Column, length: Column, part: Column, moved: Column) -> Column:
    """The text where a name of ``length`` characters has its part 0 to EDITS, ``moved`` to the right."""
    start = F.floor(part * length / (EDITS + 1))
    end = F.floor((part + 1) * length / (EDITS + 1))
    inside = (start + moved >= 0) & (end + moved <= F.char_length(name))
    return F.when(inside, F.substring(name, (start + moved + 1).cast("int"), (end - start).cast("int")))


def remainders(name: Column) -> Column:
    """Hashes of what is left of a name without up to EDITS (two) of its characters."""
    def without(i: Column, j: Column) -> Column:
        return F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, j - i - 1),
                                   F.substring(name, j + 1, F.char_length(name))))

    last = F.char_length(name)
    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), last), lambda i: F.transform(
        F.sequence(i, last), lambda j: without(i, j)))))


def similar_names(names: DataFrame, long: int = LONG) -> DataFrame:
    """``name, other, edits`` for all names at most EDITS apart, in both directions and each with itself."""
    length, parts = F.char_length("name"), F.sequence(F.lit(0), F.lit(EDITS))
    rest = names.filter(length <= long).select("name", F.explode(remainders(F.col("name"))).alias("rest"))
    by_rest = rest.join(rest.select(F.col("name").alias("other"), "rest"), "rest").select("name", "other")
    lengthy = names.filter(length > long - EDITS)
    shorter = (lengthy.withColumns({"length": length, "part": F.explode(parts)})
               .withColumn("text", part_of(F.col("name"), F.col("length"), F.col("part"), F.lit(0))))
    longer = (lengthy.withColumn("less", F.explode(parts)).withColumn("part", F.explode(parts))
              .withColumn("moved", F.explode(F.sequence(F.lit(-EDITS), F.lit(EDITS))))
              .withColumn("length", length - F.col("less")).filter("length > 0")
              .withColumn("text", part_of(F.col("name"), F.col("length"), F.col("part"), F.col("moved")))
              .select(F.col("name").alias("other"), "length", "part", "text"))
    by_part = shorter.join(longer, ["length", "part", "text"]).select(F.least("name", "other").alias("name"), F.greatest("name", "other").alias("other"))
    found = (by_rest.filter("name < other").unionByName(by_part.filter("name < other")).distinct()
             .withColumn("edits", F.levenshtein("name", "other", EDITS)).filter("edits >= 0"))
    both = F.array(F.struct("name", "other"), F.struct(F.col("other").alias("name"), F.col("name").alias("other")))
    return found.select("edits", F.inline(both)).select("name", "other", "edits").unionByName(
        names.select("name", F.col("name").alias("other"), F.lit(0).alias("edits")))


def duplicate_listings(businesses: DataFrame) -> DataFrame:
    """Pairs of businesses at most two edits and 5 km apart: business_a < business_b, edits, distance_km."""
    own, around = cubes_around(KM)
    named = with_point(businesses.select("business_id", "latitude", "longitude", plain_name(F.col("name")).alias("name"))
                       .filter("name != ''"))
    named = stored(named.select("business_id", "latitude", "longitude", "name", own.alias("cube"), around.alias("cubes")), "names")
    similar = stored(similar_names(stored(named.select("name").distinct(), "distinct-names")), "similar-names")
    first = named.join(similar, "name").select(F.col("business_id").alias("business_a"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                                               "other", "edits", F.explode("cubes").alias("cube"))
    second = named.select(F.col("business_id").alias("business_b"), "latitude", "longitude", F.col("name").alias("other"), "cube")
    pairs = first.join(second, ["cube", "other"]).filter("business_a < business_b")
    return (pairs.withColumn("distance_km", distance_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")))
            .filter(F.col("distance_km") <= KM).select("business_a", "business_b", "edits", "distance_km").distinct())
