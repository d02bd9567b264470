"""Pairs within groups, with hot groups split across tasks.

Several operators need every pair of items that share a group: users who
rated the same business, businesses with the same rater, businesses in the
same LSH bucket. A plain self-join on the group key sends a whole group to
one task, and that task emits n^2 / 2 pairs on its own; with one business
holding a tenth of all ratings, that task alone would do most of the work.

``pairs_within_groups`` cuts a group of n rows into ``s = ceil(n / rows_per_block)``
blocks by a hash of the item, and joins block by block. Each row on the left is
copied to all blocks on the right and the other way round, so a task gets two
blocks at a time and never a whole hot group. Every pair still comes out exactly
once. The copies number 2 s for each row, small next to the ``n^2 / 2`` pairs
that the group produces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.session import stored

ROWS_PER_BLOCK = 2000


def pairs_within_groups(rows: DataFrame, group: Sequence[str], item: str, left: str, right: str,
                        carry: Sequence[str] = (), group_size: str | None = None,
                        rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """One row per group and pair of its items with ``left < right``.

    ``rows`` holds unique ``(group..., item)`` rows. When the rows already
    carry their group's row count in column ``group_size`` it is used as
    is; otherwise it is counted (one aggregation and one join). Returns the
    group columns, ``left``, ``right`` and each ``carry`` column twice,
    named ``{left}_{c}`` and ``{right}_{c}``.
    """
    group = list(group)
    if group_size is None:
        sizes = stored(rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_group_n")), "group-sizes")
        rows = rows.join(sizes, group)
        group_size = "_group_n"
    blocks = F.greatest(F.lit(1), F.ceil(F.col(group_size) / F.lit(rows_per_block))).cast("int")
    sized = rows.withColumn("_blocks", blocks)
    own = F.pmod(F.xxhash64(F.col(item)), F.col("_blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))

    def side(name: str, left_block, right_block) -> DataFrame:
        return sized.select(*group, F.col(item).alias(name), *[F.col(c).alias(f"{name}_{c}") for c in carry],
                            left_block.alias("_left"), right_block.alias("_right"))

    return (side(left, own, every).join(side(right, every, own), [*group, "_left", "_right"])
            .filter(F.col(left) < F.col(right)).drop("_left", "_right"))
