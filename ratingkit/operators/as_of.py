"""What was known at a moment: as-of joins against facts that arrive over time.

A row asks at its own time; the facts with its key count up to then. Both are put
in one order per key, in which running totals are taken. A row that asks and is a fact
for others too, as a review is, is moved once for both. Keys with very many rows are cut
by day, and the totals of all earlier days are added. So a business with a tenth of all
ratings is not held in one task, and all others need no totals by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.functions.expressions import is_valid_stars
from ratingkit.session import stored

MICROS_PER_DAY = 86_400_000_000
ROWS_AT_ONCE = 1_000_000


def busy_keys(rows: DataFrame, key: str, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """The keys with more than ``rows_at_once`` rows, marked ``_busy``."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > rows_at_once)
    return stored(counts.select(key, F.lit(True).alias("_busy")), "busy-keys")


def _known(rows: DataFrame, kept: list[str], key: str, sums: tuple[str, ...], newest: tuple[str, ...], busy: DataFrame) -> DataFrame:
    """The columns ``kept`` of all asking rows, with the sums and the newest values known to each.

    A row asks at ``_at`` if ``_asks``. It is a fact from ``_since`` on if it has a ``_turn``: 0 counts at that very
    moment, 2 only after it. ``_newest`` holds its time and the columns ``newest``.
    """
    ask, both = F.col("_ask"), F.array(F.lit(True), F.lit(False))
    there = F.when(ask.isNull(), True).when(ask, F.coalesce("_asks", F.lit(False))).otherwise(F.col("_turn").isNotNull())
    time = F.when(ask, F.col("_at")).otherwise(F.col("_since"))
    # A busy key's rows part into question and fact here, since these may lie on different days; others part after the shuffle.
    cut = (rows.join(busy, key, "left")
           .withColumn("_ask", F.explode(F.when(F.col("_busy"), both).otherwise(F.array(F.lit(None).cast("boolean"))))).filter(there)
           .withColumn("_day", F.when(ask.isNotNull(), F.floor(F.unix_micros(time) / MICROS_PER_DAY)).otherwise(F.lit(0))))
    told = {c: F.when(~ask, F.col(c)).alias(c) for c in (*sums, "_newest")}
    events = (cut.repartition(key, "_day").withColumn("_ask", F.explode(F.when(ask.isNull(), both).otherwise(F.array(ask)))).filter(there)
              .select(key, "_day", "_ask", time.alias("_time"), F.when(ask, 1).otherwise(F.col("_turn")).alias("_turn"),
                      F.when(ask, F.struct(*kept)).alias("_row"), *told.values()))
    totals = {c: F.sum(c) for c in sums} | {"_newest": F.max("_newest")}
    so_far = Window.partitionBy(key, "_day").orderBy("_time", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumns({f"{c}_so_far": total.over(so_far) for c, total in totals.items()}).filter("_ask")
    known = {c: F.col(f"{c}_so_far") for c in totals}
    if not busy.isEmpty():
        earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
        by_day = cut.filter("_busy").select(key, "_day", *told.values()).groupBy(key, "_day").agg(*[total.alias(c) for c, total in totals.items()])
        before = by_day.select(key, "_day", *[total.over(earlier).alias(f"{c}_before") for c, total in totals.items()])
        found = found.join(stored(before, "days"), [key, "_day"], "left")
        known = {c: F.coalesce(known[c], F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0)) for c in sums} | {
            "_newest": F.greatest(known["_newest"], "_newest_before")}
    return found.select("_row.*", *[F.coalesce(known[c], F.lit(0)).alias(c) for c in sums], *[known["_newest"][c].alias(c) for c in newest])


def _fact(since: str, newest: tuple[str, ...] = (), inclusive: bool = False) -> dict[str, Column]:
    return {"_since": F.col(since), "_turn": F.lit(0 if inclusive else 2), "_newest": F.struct(F.col(since).alias("_since"), *newest)}


def known_at(asked: DataFrame, facts: DataFrame, key: str, at: str, since: str, sums: tuple[str, ...] = (),
             newest: tuple[str, ...] = (), inclusive: bool = False, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """``asked`` with what the ``facts`` of the same ``key`` said at the time in its column ``at``.

    A fact is known from its time ``since`` on; at that very moment only if
    ``inclusive``. Adds the sum over the known facts of each column of ``sums``
    (0 without any), and the columns ``newest`` of the latest known fact (NULL
    without any). All rows of ``asked`` are kept. Keys with more than ``rows_at_once`` rows are cut by day.
    """
    told = facts.withColumns(_fact(since, newest, inclusive)).select(key, *sums, "_since", "_turn", "_newest")
    rows = asked.withColumns({"_asks": F.lit(True), "_at": F.col(at)}).unionByName(told, allowMissingColumns=True)
    return _known(rows, asked.columns, key, sums, newest, busy_keys(rows, key, rows_at_once))


def point_in_time_ratings(reviews: DataFrame, snapshots: DataFrame, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """Every valid review with what was known about its reviewer and business when it was written.

    A review counts for others once it is both written and delivered, copies
    from the first delivery on. Repeated reviews of a business each count.
    """
    valid = reviews.filter(is_valid_stars(F.col("stars")))
    rows = valid.groupBy("review_id", "user_id", "business_id", "created_at", "stars").agg(
        F.greatest("created_at", F.min("ingested_at")).alias("known_from"))
    profile = tuple(f"user_{c}" for c in ("review_count", "useful", "average_stars"))
    renamed = snapshots.select("user_id", "snapshot_at", *[F.col(c.removeprefix("user_")).alias(c) for c in profile])
    profiles = renamed.withColumns(_fact("snapshot_at", profile, inclusive=True)).select("user_id", "_since", "_turn", "_newest")
    for axis, newest in (("business", ()), ("user", profile)):
        sums = (f"{axis}_ratings", f"{axis}_stars")
        told = rows.withColumns({"_asks": F.lit(True), "_at": F.col("created_at"), sums[0]: F.lit(1).cast("long"), sums[1]: F.col("stars"),
                                 **_fact("known_from")})
        if newest:
            told = told.drop("_newest").unionByName(profiles, allowMissingColumns=True)
        rows = _known(told, rows.columns, f"{axis}_id", sums, newest, busy_keys(valid, f"{axis}_id", rows_at_once))
        rows = rows.withColumn(f"{axis}_mean", F.try_divide(sums[1], sums[0])).drop(sums[1])
    return rows.dropna(subset=["user_id", "business_id", "created_at"]).select(
        "review_id", "user_id", "business_id", "created_at", "stars", "user_ratings", "user_mean",
        "business_ratings", "business_mean", *profile)
