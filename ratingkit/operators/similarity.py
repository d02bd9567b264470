"""Exact Jaccard similarity between users or between businesses.

Building blocks:

* ``pair_overlap`` computes |M(a) ∩ M(b)| for a given set of entity pairs
  by expanding the *smaller* of the two member sets and probing the other
  one with a semi-join. Work per pair is bounded by the smaller set, and
  every step is an equi-join or an aggregation, so a hot entity never
  needs its members gathered into one row or one task.
* ``prefix_candidates`` finds every pair that can reach a Jaccard
  threshold by indexing each set only by its rarest members.
* ``business_similarity`` counts the pairs of every two businesses with a
  common rater from lists, without moving single pairs.
* ``co_member_pairs`` enumerates all pairs that share a member through a
  self-join on the member, then counts the shared members per pair. The
  output is inherently the number of co-rating pairs; a member shared by
  many entities is split over many tasks (``pairs_within_groups``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.functions.expressions import jaccard
from ratingkit.operators.ids import surrogate_keys
from ratingkit.operators.skew import pairs_within_groups
from ratingkit.session import run_folder, stored

SKETCH_WORDS = 4
MEMBERS_PER_BLOCK = 2000
PAIRS_PER_TASK = 2_000_000


def member_stats(membership: DataFrame, entity: str, value: str | None = None) -> DataFrame:
    """Per entity: number of members ``n`` and, if ``value`` is given, their sum."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if value is not None:
        aggs += [F.sum(value).alias("sum"), F.avg(value).alias("mean")]
    return membership.groupBy(entity).agg(*aggs)


def set_sketches(membership: DataFrame, entity: str, member: str) -> DataFrame:
    """Per entity the member count ``n`` and a bitmap ``bits_0`` ... with the parity of the members that hash to each bit.

    Members that two entities share cancel out when their bitmaps are
    combined by XOR, so at least as many members as bits remain are in one
    of the two sets alone.
    """
    place = F.pmod(F.xxhash64(member), F.lit(64 * SKETCH_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(place, F.lit(64)).cast("int"))
    words = [F.coalesce(F.bit_xor(F.when(F.floor(place / 64) == k, bit)), F.lit(0).cast("bigint")).alias(f"bits_{k}")
             for k in range(SKETCH_WORDS)]
    return membership.groupBy(entity).agg(F.count(F.lit(1)).alias("n"), *words)


def may_reach(threshold: float, left: str, right: str):
    """False only for pairs whose sizes or bitmaps (``set_sketches``) rule out a Jaccard similarity of ``threshold``."""
    a, b = F.col(f"{left}n").cast("double"), F.col(f"{right}n").cast("double")
    apart = sum((F.bit_count(F.col(f"{left}bits_{k}").bitwiseXOR(F.col(f"{right}bits_{k}"))) for k in range(SKETCH_WORDS)), F.lit(0))
    # |A ∩ B| = (|A| + |B| - apart) / 2 at most, |A ∪ B| = (|A| + |B| + apart) / 2 at least.
    return (F.least(a, b) >= F.lit(threshold) * F.greatest(a, b)) & (a + b - apart >= F.lit(threshold) * (a + b + apart) - 1e-6)


def pair_overlap(pairs: DataFrame, left: str, right: str, membership: DataFrame,
                 entity: str, member: str, stats: DataFrame | None = None, threshold: float | None = None) -> DataFrame:
    """Shared member counts for the given pairs of entities.

    ``pairs`` holds distinct ``(left, right)`` entity ids; ``membership``
    holds unique ``(entity, member)`` rows. ``stats`` (keyed by ``entity``,
    with at least a count column ``n``) defaults to the member counts; its
    columns come back prefixed ``left_`` and ``right_``.

    With a ``threshold``, pairs that cannot reach this Jaccard similarity are
    dropped before any member is listed; ``stats`` are then ``set_sketches``.

    Returns ``left, right, shared, left_*, right_*`` for pairs sharing at
    least one member.
    """
    if stats is None and threshold is not None:
        stats = stored(set_sketches(membership, entity, member), "set-sketches")
    if stats is None:
        stats = stored(member_stats(membership, entity), "member-stats")
    stat_cols = [c for c in stats.columns if c != entity]
    left_stats = stats.select(F.col(entity).alias(left),
                              *[F.col(c).alias(f"left_{c}") for c in stat_cols])
    right_stats = stats.select(F.col(entity).alias(right),
                               *[F.col(c).alias(f"right_{c}") for c in stat_cols])
    sized = pairs.join(left_stats, left).join(right_stats, right)
    if threshold is not None:
        bitmaps = [f"{side}_bits_{k}" for side in ("left", "right") for k in range(SKETCH_WORDS)]
        sized = stored(sized.filter(may_reach(threshold, "left_", "right_")).drop(*bitmaps), "possible-pairs")
    left_smaller = F.col("left_n") <= F.col("right_n")
    sized = sized.select(
        "*",
        F.when(left_smaller, F.col(left)).otherwise(F.col(right)).alias("_probe"),
        F.when(left_smaller, F.col(right)).otherwise(F.col(left)).alias("_other"))
    probe_members = membership.select(F.col(entity).alias("_probe"), F.col(member).alias("_m"))
    other_members = membership.select(F.col(entity).alias("_other"), F.col(member).alias("_m"))
    expanded = sized.select(left, right, "_probe", "_other").join(probe_members, "_probe")
    hits = expanded.join(other_members, ["_other", "_m"], "left_semi")
    shared = hits.groupBy(left, right).agg(F.count(F.lit(1)).alias("shared"))
    return shared.join(sized.drop("_probe", "_other"), [left, right])


def co_member_pairs(membership: DataFrame, entity: str, member: str,
                    left: str, right: str) -> DataFrame:
    """All pairs ``left < right`` of entities sharing a member, with Jaccard.

    Each membership row carries its entity's set size into the self-join,
    so the pair counts come out with both sizes attached (grouping by a
    size that the pair determines adds no groups), and the output, the
    largest table here, is never joined again.

    Returns ``left, right, shared, jaccard``.
    """
    sizes = stored(member_stats(membership, entity), "member-stats")
    rows = membership.join(sizes, entity).select(F.col(member).alias("_m"), entity, "n")
    both = pairs_within_groups(rows, ["_m"], entity, left, right, carry=["n"])
    shared = both.groupBy(left, right, f"{left}_n", f"{right}_n").agg(
        F.count(F.lit(1)).alias("shared"))
    return shared.select(left, right, "shared",
                         jaccard(F.col("shared"), F.col(f"{left}_n"), F.col(f"{right}_n"))
                         .alias("jaccard"))


def user_similarity(train: DataFrame) -> DataFrame:
    """Jaccard over rated businesses for every user pair sharing one (user_a < user_b)."""
    return co_member_pairs(train.select("user_id", "business_id"), "user_id", "business_id",
                           "user_a", "user_b")


def business_similarity(train: DataFrame) -> DataFrame:
    """Jaccard over raters for every business pair sharing one (business_a < business_b).

    The businesses that a person rated are put in one order, rare ones first,
    and each is sent on with the list of those after it. All lists of a business come
    to one task, which counts the pairs, so a pair is moved as one entry of a
    list and never again. A popular business has few after it, and long
    histories are expanded by several tasks.
    """
    sizes = stored(member_stats(train.select("business_id"), "business_id"), "member-stats")
    business = F.struct("n", "business_id")
    lists = stored(train.select("user_id", "business_id").filter(F.col("user_id").isNotNull()).join(sizes, "business_id").groupBy("user_id").agg(
        F.sort_array(F.collect_list(business)).alias("rated")).filter(F.size("rated") > 1), "histories")
    count = F.size("rated").cast("bigint")
    pairs = lists.agg(F.sum(count * (count - 1) / 2)).first()[0] or 0
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, int(pairs // PAIRS_PER_TASK) + 1)

    blocks = lists.select("user_id", F.col("rated.n").alias("sizes"), F.col("rated.business_id").alias("rated"),
                          F.explode(F.sequence(F.lit(1), F.size("rated") - 1, F.lit(MEMBERS_PER_BLOCK))).alias("_first")
                          ).repartition(tasks, "user_id", "_first")
    last = F.least(F.col("_first") + MEMBERS_PER_BLOCK, F.size("rated")) - 1
    placed = blocks.select("sizes", "rated", F.explode(F.sequence("_first", last)).alias("_at"))

    def after(column: str):
        return F.slice(column, F.col("_at") + 1, F.size("rated") - F.col("_at")).alias(column)

    own = placed.select(F.element_at("rated", F.col("_at")).alias("_own"), F.element_at("sizes", F.col("_at")).alias("_own_n"),
                        after("sizes"), after("rated")).repartition(tasks, "_own")
    both = own.select("_own", "_own_n", F.inline(F.arrays_zip(F.col("rated").alias("_other"), F.col("sizes").alias("_other_n")))
                      ).filter(F.col("_own") != F.col("_other"))
    shared = both.groupBy("_own", "_other").agg(F.count(F.lit(1)).alias("shared"), F.first("_own_n").alias("_own_n"),
                                                F.first("_other_n").alias("_other_n"))
    return shared.select(F.least("_own", "_other").alias("business_a"), F.greatest("_own", "_other").alias("business_b"),
                         "shared", jaccard(F.col("shared"), F.col("_own_n"), F.col("_other_n")).alias("jaccard"))


def prefix_candidates(membership: DataFrame, entity: str, member: str, threshold: float,
                      left: str, right: str, sub_buckets: int = 64) -> DataFrame:
    """Pairs ``left < right`` that may reach Jaccard >= ``threshold`` (prefix filtering).

    Put all members in one global order, rare members first. If J(A, B) >= t
    then the first |A| - ceil(t |A|) + 1 members of A and the first
    |B| - ceil(t |B|) + 1 members of B share a member, so indexing each set
    by such a prefix finds every qualifying pair. A member that occurs in
    many sets sorts late and is left out of most prefixes, so it no longer
    pairs every set it belongs to.

    The order key is (frequency class, hash bucket), frequency class being
    floor(log2(frequency)). Each set's prefix is widened to whole key
    buckets: per set, the members are counted per bucket (a map-side
    aggregate with at most ~64 x 40 rows per set, however large the set),
    a running sum over those counts finds the bucket holding the last
    prefix member, and every member up to that bucket is indexed. A
    superset of the prefix keeps the search exact; only the candidate
    count grows by at most one bucket per set.

    ``membership`` holds unique ``(entity, member)`` rows. Returns distinct
    ``left, right, left_n, right_n`` pairs whose sizes also pass the length
    filter min(n) >= t max(n).
    """
    freq = stored(membership.groupBy(member).agg(F.count(F.lit(1)).alias("_freq")), "member-frequencies")
    klass = F.floor(F.log2(F.col("_freq").cast("double"))).cast("int")
    bucket = klass * sub_buckets + F.pmod(F.xxhash64(F.col(member)), F.lit(sub_buckets)).cast("int")
    keyed = membership.join(freq, member).select(entity, member, "_freq", bucket.alias("_bucket"))
    sizes = member_stats(membership, entity)
    need = sizes.select(entity, "n", (F.col("n") - F.ceil(F.col("n") * F.lit(threshold) - F.lit(1e-9))
                                      + 1).alias("_prefix"))
    per_bucket = keyed.groupBy(entity, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(entity).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    boundary = (per_bucket.join(need, entity)
                .select(entity, "_bucket", "n", "_prefix", F.sum("_c").over(running).alias("_cum"))
                .filter(F.col("_cum") >= F.col("_prefix"))
                .groupBy(entity, "n").agg(F.min("_bucket").alias("_last")))
    prefix = keyed.join(stored(boundary, "prefix-ends"), entity).filter(F.col("_bucket") <= F.col("_last")).select(
        F.col(member).alias("_m"), entity, "n", "_freq")
    # A member's frequency bounds the number of prefixes it is in, so it sizes the salting.
    both = pairs_within_groups(prefix, ["_m"], entity, left, right, carry=["n"], group_size="_freq")
    na, nb = F.col(f"{left}_n"), F.col(f"{right}_n")
    size_ok = F.least(na, nb).cast("double") >= F.lit(threshold) * F.greatest(na, nb).cast("double")
    return both.filter(size_ok).select(left, right, f"{left}_n", f"{right}_n").distinct()


def exact_similar_business_pairs(train: DataFrame, threshold: float = 0.5) -> DataFrame:
    """All business pairs with rater Jaccard >= threshold, found exactly.

    Candidates come from ``prefix_candidates``; each is verified by counting
    its shared raters with ``pair_overlap`` (work bounded by the smaller
    set of the pair). ``threshold`` must be positive.

    Verifying lists each pair once for every member of its smaller set, so
    this works on BIGINT keys; only the pairs found return to the given ids.
    """
    if not 0.0 < threshold <= 1.0:
        raise ValueError("threshold must be in (0, 1]")
    membership = stored(train.select("business_id", "user_id"), "membership")
    folder = run_folder(train.sparkSession, "similarity-keys")
    keys = {column: surrogate_keys(membership, column, f"{folder}/{column}") for column in membership.columns}
    for column, numbers in keys.items():
        membership = membership.join(numbers, column).drop(column).withColumnRenamed("key", column)
    membership = stored(membership, "keyed-membership")
    candidates = stored(prefix_candidates(membership, "business_id", "user_id", threshold, "a", "b").select("a", "b"), "candidates")
    overlap = pair_overlap(candidates, "a", "b", membership, "business_id", "user_id", None, threshold)
    scored = overlap.select("a", "b", jaccard(F.col("shared"), F.col("left_n"), F.col("right_n")).alias("jaccard"))
    found = scored.filter(F.col("jaccard") >= threshold)
    for side in ("a", "b"):
        found = found.join(keys["business_id"].select(F.col("key").alias(side), F.col("business_id").alias(f"_{side}")), side)
    return found.select(F.least("_a", "_b").alias("business_a"), F.greatest("_a", "_b").alias("business_b"), "jaccard")
