"""MinHash locality-sensitive hashing for similar businesses.

Each business is represented by the set of users who rated it. A MinHash
signature of ``num_hashes`` values is cut into ``bands`` bands of
``rows_per_band`` values; businesses that agree on a whole band share a
bucket and become candidate pairs, which are then verified with their exact
Jaccard similarity. With 20 bands of 2, a pair of similarity s is a
candidate with probability 1 - (1 - s^2)^20 (0.997 at s = 0.5).

The hash family is h_k(x) = (a_k x + b_k) mod P with P = 2^31 - 1 and
x = H(user_id) mod P, where H(s) is the first 8 hex digits of md5(s). The
coefficients a_k = 1 + H('a' || k) mod (P - 1) and b_k = H('b' || k) mod P
are derived from k, so the signatures are reproducible in any SQL engine
with md5, and no user index is needed.

Signatures are one aggregation of ``min`` values per business (combined
map-side, so a popular business is no harder than any other); bands and
buckets are projections and equi-joins, and the pairs of a large bucket are
spread over several tasks (``pairs_within_groups``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.expressions import jaccard, md5_prefix_int
from ratingkit.operators.cf import RatingStats, combine_neighbors
from ratingkit.operators.pairs import PAIR
from ratingkit.operators.similarity import pair_overlap
from ratingkit.operators.skew import pairs_within_groups
from ratingkit.session import stored

PRIME = 2 ** 31 - 1
NUM_HASHES = 40
BANDS = 20
ROWS_PER_BAND = 2
THRESHOLD = 0.5


def _md5_prefix(text: str) -> int:
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)


def hash_coefficients(num_hashes: int = NUM_HASHES) -> list[tuple[int, int]]:
    """The (a_k, b_k) pairs of the hash family, k = 0 .. num_hashes - 1."""
    return [(1 + _md5_prefix(f"a{k}") % (PRIME - 1), _md5_prefix(f"b{k}") % PRIME)
            for k in range(num_hashes)]


def minhash_signatures(train: DataFrame, num_hashes: int = NUM_HASHES) -> DataFrame:
    """``business_id, signature ARRAY<BIGINT>``: per hash, the minimum over the raters."""
    x = F.pmod(md5_prefix_int(F.col("user_id")), F.lit(PRIME))
    rows = train.select("business_id", x.alias("_x"))
    mins = [F.min(F.pmod(F.lit(a) * F.col("_x") + F.lit(b), F.lit(PRIME))).alias(f"_h{k}")
            for k, (a, b) in enumerate(hash_coefficients(num_hashes))]
    sig = rows.groupBy("business_id").agg(*mins)
    return sig.select("business_id",
                      F.array(*[F.col(f"_h{k}") for k in range(num_hashes)]).alias("signature"))


def lsh_bands(signatures: DataFrame, bands: int = BANDS,
              rows_per_band: int = ROWS_PER_BAND) -> DataFrame:
    """``business_id, band, band_key ARRAY<BIGINT>``: one row per business and band."""
    sig = F.col("signature")
    parts = [F.struct(F.lit(k).alias("band"),
                      F.slice(sig, k * rows_per_band + 1, rows_per_band).alias("band_key"))
             for k in range(bands)]
    return signatures.select("business_id", F.inline(F.array(*parts)))


def lsh_buckets(bands: DataFrame) -> DataFrame:
    """Bucket members: ``band, band_key, business_id, bucket_size`` for buckets of 2+."""
    bands = stored(bands, "bands")
    sizes = bands.groupBy("band", "band_key").agg(F.count(F.lit(1)).alias("bucket_size"))
    shared = stored(sizes.filter(F.col("bucket_size") > 1), "bucket-sizes")
    return bands.join(shared, ["band", "band_key"]).select(
        "band", "band_key", "business_id", "bucket_size")


def lsh_bucket_sizes(bands: DataFrame) -> DataFrame:
    """Per band and bucket size: ``band, bucket_size, n_buckets, pair_slots``.

    Every bucket is counted, singletons included. ``pair_slots`` is
    n_buckets x size x (size - 1) / 2, the pairs those buckets emit before
    duplicates across bands are removed, so the sum over a band layout
    tells how large the candidate step will be before it is run.
    """
    sizes = bands.groupBy("band", "band_key").agg(F.count(F.lit(1)).alias("bucket_size"))
    per_size = sizes.groupBy("band", "bucket_size").agg(F.count(F.lit(1)).alias("n_buckets"))
    slots = F.col("n_buckets") * F.col("bucket_size") * (F.col("bucket_size") - 1) / 2
    return per_size.select("band", "bucket_size", "n_buckets", slots.cast("bigint").alias("pair_slots"))


def lsh_candidate_pairs(bands: DataFrame) -> DataFrame:
    """Distinct ``business_a < business_b`` that share at least one bucket."""
    members = lsh_buckets(bands).select("band", "band_key", "business_id", "bucket_size")
    both = pairs_within_groups(members, ["band", "band_key"], "business_id",
                               "business_a", "business_b", group_size="bucket_size")
    return both.select("business_a", "business_b").distinct()


def verify_pairs(candidates: DataFrame, train: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep candidates whose exact rater Jaccard is at least ``threshold``.

    ``pair_overlap`` drops pairs that cannot reach the threshold first and
    counts the overlap of the rest.
    """
    membership = train.select(F.col("business_id").alias("_entity"),
                              F.col("user_id").alias("_member"))
    overlap = pair_overlap(stored(candidates, "candidates"), "business_a", "business_b", membership, "_entity", "_member",
                           None, threshold)
    scored = overlap.select("business_a", "business_b",
                            jaccard(F.col("shared"), F.col("left_n"), F.col("right_n")).alias("jaccard"))
    return scored.filter(F.col("jaccard") >= threshold)


def lsh_similar_pairs(train: DataFrame, threshold: float = THRESHOLD, num_hashes: int = NUM_HASHES,
                      bands: int = BANDS, rows_per_band: int = ROWS_PER_BAND) -> DataFrame:
    """Business pairs with rater Jaccard >= threshold found by banded MinHash."""
    if bands * rows_per_band > num_hashes:
        raise ValueError("bands * rows_per_band must not exceed num_hashes")
    banded = lsh_bands(minhash_signatures(train, num_hashes), bands, rows_per_band)
    return verify_pairs(lsh_candidate_pairs(banded), train, threshold)


def symmetric_business_pairs(similar: DataFrame) -> DataFrame:
    """Each verified pair in both directions: ``business_id, partner_id, jaccard``."""
    both = F.array(
        F.struct(F.col("business_a").alias("business_id"), F.col("business_b").alias("partner_id")),
        F.struct(F.col("business_b").alias("business_id"), F.col("business_a").alias("partner_id")))
    return similar.select(F.inline(both), "jaccard").select("business_id", "partner_id", "jaccard")


def lsh_business_neighbors(pairs: DataFrame, symmetric: DataFrame) -> DataFrame:
    """Per pair (u, i): the LSH partners of i, or i itself at similarity 1 if it has none."""
    partners = symmetric.select("business_id", "partner_id", "jaccard")
    rows = pairs.select(*PAIR).join(partners, "business_id", "left")
    return rows.select(*PAIR,
                       F.coalesce(F.col("partner_id"), F.col("business_id")).alias("neighbor_id"),
                       F.coalesce(F.col("jaccard"), F.lit(1.0)).alias("similarity"))


def predict_lsh_item_cf(pairs: DataFrame, train: DataFrame, symmetric: DataFrame,
                        cold_value: float = 0.0, known: RatingStats | None = None) -> DataFrame:
    """Item CF whose neighbours are the business's LSH partners (or itself)."""
    known = known or RatingStats(train)
    neighbors = lsh_business_neighbors(pairs, stored(symmetric, "partners"))
    rated = train.select("user_id", F.col("business_id").alias("neighbor_id"),
                         F.col("stars").alias("neighbor_stars"))
    stats = known.of("business_id").select(
        F.col("business_id").alias("neighbor_id"), F.col("n").alias("nb_n"), F.col("sum").alias("nb_sum"),
        F.col("mean").alias("nb_mean"))
    usable = neighbors.join(rated, ["user_id", "neighbor_id"]).join(stats, "neighbor_id")
    return combine_neighbors(pairs, usable, known.means("business_id", "target_mean"), "business_id", False, cold_value)


def lsh_recall(exact: DataFrame, found: DataFrame) -> DataFrame:
    """One row: true_pairs, found_pairs (true pairs also found) and recall."""
    key = ["business_a", "business_b"]
    marked = exact.select(*key).join(
        found.select(*key).distinct().withColumn("_hit", F.lit(1)), key, "left")
    counts = marked.agg(F.count(F.lit(1)).alias("true_pairs"),
                        F.count("_hit").alias("found_pairs"))
    return counts.select("true_pairs", "found_pairs",
                         F.try_divide(F.col("found_pairs").cast("double"),
                                      F.col("true_pairs").cast("double")).alias("recall"))
