"""Overlaps between the ratings of people, counted business by business.

A request (u, i) is compared with every rater v of i, and there are as many
such comparisons as requests times raters: with ten times the data, a
hundred times as many. They are therefore never rows of a shuffle. Spark
brings the raters of a business and the requests for it together, each with
the businesses that the person rated, and a task counts the overlaps in
arrays and returns sums.

The raters of a popular business are cut into blocks, and so are its
requests; every block of one kind meets every block of the other. Less
popular businesses share a group, and a person's history is sent to each
group once, however many businesses there they rated. So a group is of
bounded size, and what is moved grows with the ratings, not with the
comparisons or the square of a history's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.session import stored

RATERS_PER_BLOCK = 100_000
# Where only raters are counted, a task needs less memory for each of them.
COUNTED_RATERS_PER_BLOCK = 200_000
REQUESTS_PER_BLOCK = 200_000
ROWS_PER_GROUP = 100_000
# While all tasks are not yet busy, groups are smaller.
LEAST_ROWS_PER_GROUP, GROUPS_PER_TASK = 10_000, 8
ROWS_PER_BATCH = 100_000


def neighborhoods(pairs: DataFrame, train: DataFrame, histories: DataFrame, sizes: DataFrame, value,
                  raters_per_block: int = RATERS_PER_BLOCK, requests_per_block: int = REQUESTS_PER_BLOCK,
                  with_stars: bool = False):
    """The requests for each business and its raters, grouped by ``_group`` for ``applyInArrow``.

    ``histories`` holds ``user_id, n, sum, mean`` and the arrays ``rated`` and
    ``rated_stars``; ``sizes`` the number ``n`` of raters by ``business_id``.
    ``value``, of these columns and ``stars``, is kept for each rater. Requests
    keep ``rated_stars`` only ``with_stars``: every block of raters gets a copy.
    """
    def blocks(count: str, rows: int):
        return F.ceil(F.col(count) / F.lit(rows)).cast("int")

    asked = stored(pairs.groupBy("business_id").agg(F.count(F.lit(1)).alias("_q"))
                   .join(sizes.select("business_id", F.col("n").alias("raters")), "business_id")
                   .select("business_id", "raters", blocks("raters", raters_per_block).alias("_rater_blocks"),
                           blocks("_q", requests_per_block).alias("_request_blocks")), "requested-businesses")
    total = asked.agg(F.sum("raters")).first()[0] or 0
    tasks = pairs.sparkSession.sparkContext.defaultParallelism
    groups = max(total // ROWS_PER_GROUP, min(total // LEAST_ROWS_PER_GROUP, GROUPS_PER_TASK * tasks)) + 1
    unit = ["business_id", "_rater_blocks", "_request_blocks"]

    def side(rows: DataFrame, asks: bool, kept, stars):
        own, every = ("_request_blocks", "_rater_blocks") if asks else ("_rater_blocks", "_request_blocks")
        dealt = rows.join(asked, "business_id").select(
            "user_id", "business_id", "raters", "stars", F.pmod(F.xxhash64("user_id"), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(every) - 1)).alias(every))
        # Once dealt out by person, the rows stay in place for both joins and the grouping.
        people = dealt.repartition("user_id").join(histories.select("user_id", "n", "sum", "mean"), "user_id").groupBy(
            "user_id", F.pmod(F.xxhash64(*unit), F.lit(groups)).alias("_group")).agg(
            F.collect_list(F.struct(*unit, "raters", kept.cast("double").alias("value"))).alias("units"))
        return people.join(histories, "user_id").select("_group", F.lit(asks).alias("asks"), "user_id", "n", "units", "rated",
                                                        stars.alias("rated_stars"))

    no_stars = F.array().cast("array<double>")
    both = side(train.select("user_id", "business_id", "stars"), False, value, no_stars).unionByName(
        side(pairs.select("user_id", "business_id", F.lit(0.0).alias("stars")), True, F.lit(0.0),
             F.col("rated_stars") if with_stars else no_stars))
    return both.groupBy("_group")


def _codes(values) -> np.ndarray:
    """Equal numbers for equal values."""
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return values.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


class Group:
    """The raters and requests of one group as arrays, with the raters listed by business that they rated."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        people = pa.Table.from_batches(batches)
        units, lists = people["units"].combine_chunks(), people["rated"].combine_chunks()
        owner = np.repeat(np.arange(len(people)), np.diff(units.offsets.to_numpy()))
        rows = pa.Table.from_struct_array(units.flatten())
        for column in ("user_id", "n", "asks"):
            rows = rows.append_column(column, people[column].combine_chunks().take(pa.array(owner)))
        numbers = {c: rows[c].to_numpy() for c in ("asks", "_rater_blocks", "_request_blocks")}
        unit = _codes(rows["business_id"])
        for block in ("_rater_blocks", "_request_blocks"):
            unit = np.unique(unit * (numbers[block].max() + 1) + numbers[block], return_inverse=True)[1]
        person = _codes(rows["user_id"])
        person = unit * (person.max() + 1) + person

        # Of the raters' histories only what someone who asks rated too can be shared.
        item, size = _codes(lists.flatten()), np.diff(lists.offsets.to_numpy())
        useful = np.zeros(item.max() + 1, bool)
        useful[item[np.repeat(people["asks"].to_numpy(), size)]] = True
        kept = np.flatnonzero(useful[item])
        size = np.bincount(np.repeat(np.arange(len(people)), size)[kept], minlength=len(people))
        length = size[owner]
        entry = kept[np.arange(length.sum()) + np.repeat((np.cumsum(size) - size)[owner] - (np.cumsum(length) - length), length)]
        wanted = np.repeat(unit, length) * (item.max() + 1) + item[entry]
        of_request = np.repeat(numbers["asks"], length)
        self.people, self.entry = people, entry[of_request]

        asks, rates = np.flatnonzero(numbers["asks"]), np.flatnonzero(~numbers["asks"])
        rates = rates[np.argsort(person[rates], kind="stable")]
        self.requests, self.raters = rows.take(pa.array(asks)), rows.take(pa.array(rates))
        self.bounds = np.append(0, np.cumsum(length[asks]))
        self.first = np.searchsorted(unit[rates], unit[asks], "left")
        self.end = np.searchsorted(unit[rates], unit[asks], "right")
        self.own = np.searchsorted(person[rates], person[asks])
        self.is_rater = np.isin(person[asks], person[rates])

        # Raters by business that they rated, for those businesses alone that a request's person rated too.
        common, self.slots = np.unique(wanted[of_request], return_inverse=True)
        place = np.empty(len(length), np.int64)
        place[rates] = np.arange(len(rates))
        theirs, rater = wanted[~of_request], np.repeat(place, length)[~of_request]
        slot = np.minimum(np.searchsorted(common, theirs), max(len(common) - 1, 0))
        known = common[slot] == theirs if len(common) else np.zeros(len(theirs), bool)
        slot, rater = slot[known], rater[known]
        self.listed = rater[np.argsort(slot, kind="stable")]
        self.starts = np.append(0, np.cumsum(np.bincount(slot, minlength=len(common))))

    def weights(self) -> Iterator[tuple[int, slice, np.ndarray]]:
        """For each request: its number, the raters of its business and their Jaccard similarity to its person."""
        mine, theirs = self.requests["n"].to_numpy(), self.raters["n"].to_numpy()
        for k, (first, end) in enumerate(zip(self.first.tolist(), self.end.tolist())):
            slots = self.slots[self.bounds[k]:self.bounds[k + 1]]
            lists = [self.listed[a:b] for a, b in zip(self.starts[slots].tolist(), self.starts[slots + 1].tolist()) if b > a]
            if lists:
                shared = np.bincount(np.concatenate(lists) - first, minlength=end - first)
                if self.is_rater[k]:
                    shared[self.own[k] - first] = 0
                yield k, slice(first, end), shared / (mine[k] + theirs[first:end] - shared)


def _support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group = Group(batches)
    values, found = group.raters["value"].to_numpy(), []
    for k, raters, weight in group.weights():
        found.append((k, np.count_nonzero(weight), weight.sum(), weight @ values[raters]))
    if found:
        k, count, weight, weighted = map(np.array, zip(*found))
        ids = group.requests.select(["user_id", "business_id"]).take(pa.array(k)).combine_chunks()
        yield pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in ids.columns), pa.array(count, pa.int64()),
                                          pa.array(weight), pa.array(weighted)],
                                         ["user_id", "business_id", "neighbors", "weight", "weighted"])


def _similar_raters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group = Group(batches)
    ids = {c: group.requests[c].combine_chunks() for c in ("user_id", "business_id")}
    raters, values = group.raters["user_id"].combine_chunks(), group.raters["value"].to_numpy()

    def batch(found):
        request, rater, weight = map(np.concatenate, zip(*found))
        return pa.RecordBatch.from_arrays(
            [ids["user_id"].take(pa.array(request)), ids["business_id"].take(pa.array(request)),
             raters.take(pa.array(rater)), pa.array(weight), pa.array(values[rater])],
            ["user_id", "business_id", "neighbor_id", "similarity", "neighbor_stars"])

    found, size = [], 0
    for k, place, weight in group.weights():
        hits = np.flatnonzero(weight)
        found.append((np.full(len(hits), k), hits + place.start, weight[hits]))
        size += len(hits)
        if size >= ROWS_PER_BATCH:
            yield batch(found)
            found, size = [], 0
    if found:
        yield batch(found)


def _common_raters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group = Group(batches)
    shared = np.diff(group.starts)[group.slots]
    kept = np.flatnonzero(shared)
    request = pa.array(np.repeat(np.arange(len(group.requests)), np.diff(group.bounds))[kept])
    rated, stars = (group.people[c].combine_chunks() for c in ("rated", "rated_stars"))
    # Only people who ask have their stars here.
    star = np.cumsum(np.repeat(group.people["asks"].to_numpy(), np.diff(rated.offsets.to_numpy()))) - 1
    rated, stars = rated.flatten(), stars.flatten()
    for start in range(0, len(kept), ROWS_PER_BATCH):
        entry, own = group.entry[kept[start:start + ROWS_PER_BATCH]], request[start:start + ROWS_PER_BATCH]
        yield pa.RecordBatch.from_arrays(
            [*(group.requests[c].combine_chunks().take(own) for c in ("user_id", "business_id", "raters")),
             rated.take(pa.array(entry)), stars.take(pa.array(star[entry])), pa.array(shared[kept[start:start + ROWS_PER_BATCH]])],
            ["user_id", "business_id", "raters", "neighbor_id", "neighbor_stars", "shared"])


def _id_types(pairs: DataFrame) -> tuple[str, str]:
    return pairs.schema["user_id"].dataType.simpleString(), pairs.schema["business_id"].dataType.simpleString()


def rater_support(pairs: DataFrame, *inputs, **sizes) -> DataFrame:
    """Per pair (u, i) with raters like u: their number ``neighbors``, the sum ``weight`` of their similarities,
    and the sum ``weighted`` of similarity times ``value``. Further arguments as for ``neighborhoods``."""
    user, business = _id_types(pairs)
    parts = neighborhoods(pairs, *inputs, **sizes).applyInArrow(
        _support, f"user_id {user}, business_id {business}, neighbors long, weight double, weighted double")
    return parts.groupBy("user_id", "business_id").agg(*[F.sum(c).alias(c) for c in ("neighbors", "weight", "weighted")])


def similar_raters(pairs: DataFrame, *inputs, **sizes) -> DataFrame:
    """Per pair (u, i) and rater v of i with a similarity above 0 to u: ``neighbor_id``, ``similarity``, ``neighbor_stars``.

    ``neighbor_stars`` is the ``value`` of v. The rows leave the tasks that find them as a stream and are not moved again.
    """
    user, business = _id_types(pairs)
    return neighborhoods(pairs, *inputs, **sizes).applyInArrow(
        _similar_raters, f"user_id {user}, business_id {business}, neighbor_id {user}, similarity double, neighbor_stars double")


def common_raters(pairs: DataFrame, *inputs, **sizes) -> DataFrame:
    """Per pair (u, i) and business j that u rated: how many people rated both i and j, if any.

    Returns the pair, the number ``raters`` of i, ``neighbor_id``, ``neighbor_stars`` and ``shared``.
    """
    user, business = _id_types(pairs)
    sizes = {"raters_per_block": COUNTED_RATERS_PER_BLOCK} | sizes
    parts = neighborhoods(pairs, *inputs, **sizes, with_stars=True).applyInArrow(
        _common_raters, f"user_id {user}, business_id {business}, raters long, neighbor_id {business}, "
                        "neighbor_stars double, shared long")
    return parts.groupBy("user_id", "business_id", "raters", "neighbor_id", "neighbor_stars").agg(
        F.sum("shared").alias("shared"))
