"""Dense integer ids for users and businesses.

Matrix factorisation needs ids in 0 .. n-1 that fit 32 bits. The numbering
is the rank of the id in sorted (binary) order, so the same input gives the
same numbers on every run. It is computed without a single-partition
window: the distinct ids are range-partitioned and sorted within their
partitions, each row takes its position in its partition, and a prefix sum
over the per-partition counts (one row per partition, so its size is
bounded by the partition count) supplies the offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.operators.pairs import PAIR
from ratingkit.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def dense_index(ids: DataFrame, column: str, work_path: str) -> DataFrame:
    """Distinct values of ``column`` with ``idx`` = their rank, 0-based, in sorted order.

    ``work_path`` is a fresh folder on shared storage where the numbered
    partitions are written once, so both passes see the same partitioning.
    """
    distinct = ids.select(column).filter(F.col(column).isNotNull()).distinct()
    ranged = distinct.repartitionByRange(column).sortWithinPartitions(column)
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), _POSITION_BITS)
    numbered = materialize(ranged.select(column, part.alias("_part"), position.alias("_pos")),
                           work_path)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_n")).alias("_offset"))
    return numbered.join(F.broadcast(offsets), "_part").select(
        column, (F.col("_offset") + F.col("_pos")).alias("idx"))


def id_dictionary(train: DataFrame, requests: DataFrame, work_path: str) -> DataFrame:
    """``axis, id, idx``: dense ids per axis over the training and request ids."""
    users = train.select("user_id").unionByName(requests.select("user_id"))
    items = train.select("business_id").unionByName(requests.select("business_id"))
    user_idx = dense_index(users, "user_id", f"{work_path}/user").select(
        F.lit("user").alias("axis"), F.col("user_id").alias("id"), "idx")
    item_idx = dense_index(items, "business_id", f"{work_path}/business").select(
        F.lit("business").alias("axis"), F.col("business_id").alias("id"), "idx")
    return user_idx.unionByName(item_idx)


def _axis(dictionary: DataFrame, axis: str, id_col: str, idx_col: str) -> DataFrame:
    return dictionary.filter(F.col("axis") == axis).select(
        F.col("id").alias(id_col), F.col("idx").cast("int").alias(idx_col))


def encode_ids(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``user_idx`` and ``business_idx`` (INT) by joining the dictionary."""
    return (rows.join(_axis(dictionary, "user", "user_id", "user_idx"), "user_id")
            .join(_axis(dictionary, "business", "business_id", "business_idx"), "business_id"))


def decode_ids(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ``user_idx`` and ``business_idx`` by the string ids."""
    decoded = (rows.join(_axis(dictionary, "user", "user_id", "user_idx"), "user_idx")
               .join(_axis(dictionary, "business", "business_id", "business_idx"), "business_idx"))
    rest = [c for c in rows.columns if c not in ("user_idx", "business_idx")]
    return decoded.select(*PAIR, *[c for c in rest if c not in PAIR])


def surrogate_keys(ids: DataFrame, column: str, path: str) -> DataFrame:
    """Distinct values of ``column`` with a unique BIGINT ``key``, written once to ``path``.

    Unlike ``dense_index`` the keys are not consecutive, so no range
    partitioning or offsets are needed: one aggregation and one write. The
    keys come from ``monotonically_increasing_id``, which depends on the
    partitioning, so the table is written to shared storage and read back:
    every later step (and every retried task) sees the same keys.
    """
    distinct = ids.select(column).filter(F.col(column).isNotNull()).distinct()
    return materialize(distinct.select(column, F.monotonically_increasing_id().alias("key")), path)



@dataclass
class KeyedRatings:
    """Ratings and pairs with BIGINT keys in place of the string ids.

    Neighbourhood joins and aggregations then move 8-byte keys instead of
    22-byte strings. ``pairs`` keeps the string ids beside the keys (as
    ``_user`` and ``_business``), so results keyed by pair are turned back
    into string ids with one join on the pairs alone.
    """

    user_keys: DataFrame
    business_keys: DataFrame
    train: DataFrame
    pairs: DataFrame

    @classmethod
    def build(cls, train: DataFrame, pairs: DataFrame, folder: str) -> "KeyedRatings":
        """Key the users and businesses of ``train`` and ``pairs``; tables go under ``folder``."""
        users = train.select("user_id").unionByName(pairs.select("user_id"))
        items = train.select("business_id").unionByName(pairs.select("business_id"))
        user_keys = surrogate_keys(users, "user_id", f"{folder}/user_keys")
        business_keys = surrogate_keys(items, "business_id", f"{folder}/business_keys")
        keyed = cls(user_keys, business_keys, train, pairs)
        keyed.train = materialize(keyed.encode(train.select(*PAIR, "stars")),
                                  f"{folder}/keyed_train")
        named = pairs.select(*PAIR, F.col("user_id").alias("_user"),
                             F.col("business_id").alias("_business"))
        keyed.pairs = materialize(keyed.encode(named), f"{folder}/keyed_pairs")
        return keyed

    def encode(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``user_id`` and ``business_id`` replaced by their keys."""
        return (rows.join(self.user_keys.withColumnRenamed("key", "_user_key"), "user_id")
                .join(self.business_keys.withColumnRenamed("key", "_business_key"), "business_id")
                .drop("user_id", "business_id")
                .withColumnRenamed("_user_key", "user_id")
                .withColumnRenamed("_business_key", "business_id"))

    def encode_partners(self, partners: DataFrame) -> DataFrame:
        """``business_id, partner_id, jaccard`` with both businesses keyed."""
        own = self.business_keys.select("business_id", F.col("key").alias("_own"))
        other = self.business_keys.select(F.col("business_id").alias("partner_id"),
                                          F.col("key").alias("_other"))
        return partners.join(own, "business_id").join(other, "partner_id").select(
            F.col("_own").alias("business_id"), F.col("_other").alias("partner_id"), "jaccard")

    def key_pairs(self) -> DataFrame:
        return self.pairs.select(*PAIR)

    def restore(self, rows: DataFrame) -> DataFrame:
        """Rows keyed by the pair's keys back to string ids; other columns are kept."""
        rest = [c for c in rows.columns if c not in PAIR]
        return rows.join(self.pairs, PAIR).select(
            F.col("_user").alias("user_id"), F.col("_business").alias("business_id"), *rest)
