"""Nearest vectors by a forest of hash prefixes.

Every tree gives a vector a string of bits: on which side of each of its random planes
the vector lies. Near vectors share long prefixes. A tree is the sorted array
of these strings, in which the vectors with a common prefix lie side by side.

A query goes down to its longest match in any tree, and from there up in all
trees at once, one bit at a time. Each step adds the vectors that share the shorter
prefix, and they are compared with the query exactly. How far to go follows from the result:
the ascent ends when a vector as near as the worst of the best found so far would
have been missed by all trees with a chance below ``MISS``. So close neighbours are found after a
few comparisons. Vectors without close neighbours need many, at most all.

The vectors are dealt evenly over shards that fit a task, however many are alike, and
every shard answers all queries, which stream past it. Only its best matches leave a shard. At a thousand
million vectors this moves about as much data as one copy of each vector per tree would, and no group of
similar vectors can overload a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit.llm.texts import table

TREES = 64
BITS = 32
MISS = 0.05
SHARD_ROWS = 250_000
SMALL_SHARD_ROWS = 4096  # smaller shards than this are not worth a task
QUERIES = 512
PAIRS = 1 << 17


def planes(dimension: int) -> np.ndarray:
    """The same random planes for every task."""
    return np.random.default_rng(7).standard_normal((dimension, TREES * BITS)).astype(np.float32)


def hash_strings(vectors: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """For each tree and vector the bits, the first plane's as the highest, in the upper half of 64."""
    found = np.empty((TREES, len(vectors)), np.uint64)
    for start in range(0, len(vectors), 4096):
        part = vectors[start:start + 4096].astype(np.float32) @ sides > 0
        words = np.packbits(part.reshape(len(part), TREES, BITS), axis=2).view(">u4")[:, :, 0]
        found[:, start:start + 4096] = words.T
    return found << np.uint64(BITS)


def expand(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each range, as often as it is long, and all numbers in the ranges."""
    sizes = np.maximum(ends - starts, 0)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Forest:
    """The sorted hash strings of a shard's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], vectors[order]
        # Copies are compared once and share their place in all trees.
        _, first, self.copy_of = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}")[:, 0],
                                           return_index=True, return_inverse=True)
        members = np.argsort(self.copy_of, kind="stable")
        copy, own = self.copy_of[members], self.ids[members]
        self.members = members[np.append(True, (copy[1:] != copy[:-1]) | (own[1:] != own[:-1]))]  # repeated rows
        self.starts = np.searchsorted(self.copy_of[self.members], np.arange(len(first) + 1))
        self.vectors = vectors[first]
        self.lengths = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))
        self.sides = planes(vectors.shape[1])
        strings = hash_strings(self.vectors, self.sides)
        self.order = np.argsort(strings, axis=1).astype(np.int32)
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def longest_match(self, strings: np.ndarray) -> int:
        """The number of bits that any of the queries shares with a vector in any tree."""
        least = np.uint64(1) << np.uint64(2 * BITS - 1)
        for tree, own in enumerate(self.strings):
            at = np.searchsorted(own, strings[tree])
            for beside in (np.minimum(at, len(own) - 1), np.maximum(at - 1, 0)):
                least = min(least, (own[beside] ^ strings[tree]).min())
        return min(BITS, 2 * BITS - int(least).bit_length())

    def search(self, ids: np.ndarray, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, cosine): the best ``count`` vectors found for each query, and more in part."""
        strings = hash_strings(queries, self.sides)
        lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        low = high = None
        open_ = np.arange(len(ids))
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        worst = np.full(len(ids), -np.inf)
        for bits in range(self.longest_match(strings), -1, -1):
            width = np.uint64(2 * BITS - bits)
            first = strings[:, open_] >> width << width if bits else np.zeros((TREES, len(open_)), np.uint64)
            last = first + (np.uint64(1) << width) - np.uint64(1) if bits else ~first
            new_low = np.stack([np.searchsorted(own, x) for own, x in zip(self.strings, first)])
            new_high = np.stack([np.searchsorted(own, x, "right") for own, x in zip(self.strings, last)])
            low, high = (new_low, new_low) if low is None else (low, high)
            found = [best]
            for tree in range(TREES if bits else 1):
                if not bits:
                    low[0], high[0] = new_low[0], new_low[0]  # one tree holds all vectors
                for starts, ends in ((new_low[tree], low[tree]), (high[tree], new_high[tree])):
                    self._compare(found, tree, open_, starts, ends, queries, lengths, worst)
            best = self._best(found, ids, count, worst)
            low, high = new_low, new_high
            angle = np.arccos(np.clip(worst[open_], -1, 1)) / np.pi
            missed = np.where(np.isinf(worst[open_]), 1, (1 - (1 - angle) ** bits) ** TREES)
            left = missed > MISS
            open_, low, high = open_[left], low[:, left], high[:, left]
            if not len(open_):
                break
        return best

    def _compare(self, found, tree, open_, starts, ends, queries, lengths, worst) -> None:
        """Add what is at least as near as the worst of the best so far, a bounded number of pairs at a time."""
        while (ends > starts).any():
            until = np.minimum(ends, starts + PAIRS)
            until = np.where(np.cumsum(until - starts) - (until - starts) < PAIRS, until, starts)
            of, places = expand(starts, until)
            query, row = open_[of], self.order[tree][places]
            cosine = np.einsum("ij,ij->i", queries[query], self.vectors[row]) / (lengths[query] * self.lengths[row])
            near = cosine >= worst[query]
            found.append((query[near], row[near].astype(np.int64), cosine[near]))
            starts = until

    def _best(self, found, ids, count, worst):
        """Each query's vectors that hold its best ``count`` ids; ``worst`` becomes the least of their cosines."""
        query, row, cosine = map(np.concatenate, zip(*found))
        _, once = np.unique(query * len(self.vectors) + row, return_index=True)
        query, row, cosine = query[once], row[once], cosine[once]
        order = np.lexsort([-cosine, query])
        query, row, cosine = query[order], row[order], cosine[order]
        size = np.diff(self.starts)[row] - self._holds(row, ids[query])
        before = np.cumsum(size) - size
        starts = np.flatnonzero(np.diff(query, prepend=-1))
        before = before - np.repeat(before[starts], np.diff(starts, append=len(query)))
        reached = np.flatnonzero((before < count) & (before + size >= count))
        worst[query[reached]] = cosine[reached]
        keep = cosine >= worst[query]
        return query[keep], row[keep], cosine[keep]

    def _holds(self, row: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """1 where the id itself is among the ids of the vector."""
        first, last = np.searchsorted(self.ids, ids), np.searchsorted(self.ids, ids, "right")
        of, place = expand(first, last)
        return np.minimum(np.bincount(of, self.copy_of[place] == row[of], len(row)), 1).astype(np.int64)

    def nearest(self, ids: np.ndarray, queries: np.ndarray, count: int) -> pa.RecordBatch:
        """(query_id, vec_id, score): at least the best ``count`` found for each query, without itself."""
        query, row, cosine = self.search(ids, queries, count)
        # Of many copies, the smallest ids are enough: one may be the query's own.
        of, place = expand(self.starts[row], np.minimum(self.starts[row + 1], self.starts[row] + count + 1))
        found, own = self.ids[self.members[place]], ids[query[of]]
        other = found != own
        return pa.RecordBatch.from_arrays(
            [pa.array(own[other]), pa.array(found[other]), pa.array(cosine[of][other])],
            names=["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, asked: DataFrame, count: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest of ``vectors`` for each row of ``asked``, by cosine.

    Both have vec_id and embedding. A vector's own id is never among its neighbours; equal scores go by
    the smaller id, and repeated rows count once.
    Null, zero or non-finite vectors take no part, nor do those whose length is not the usual one. Other
    columns are left out.
    """
    def usable(rows: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
        return rows.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding")).filter(
            F.col("vec_id").isNotNull() & finite & F.exists(values, lambda x: x != 0))

    vectors, asked = usable(vectors), usable(asked)
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimension, n = sizes or (0, 0)
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(1, -(-n // SHARD_ROWS), min(tasks, n // SMALL_SHARD_ROWS))
    stored = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn("asked", F.lit(False))
    queries = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
                               ).withColumn("asked", F.lit(True))
    dealt = (stored.unionByName(queries).filter(F.size("embedding") == dimension)
             .repartition(shards, "shard").sortWithinPartitions("shard", "asked"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, forest = None, [], None
        for batch in batches:
            kind = batch["shard"].to_numpy() * 2 + batch["asked"].to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(kind, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(kind)]):
                ids = batch["vec_id"].to_numpy()[start:end]
                own = batch["embedding"].slice(start, end - start).flatten().to_numpy().reshape(-1, dimension)
                if kind[start] // 2 != shard:
                    shard, parts, forest = kind[start] // 2, [], None
                if not kind[start] % 2:
                    parts.append((ids, own))
                    continue
                if parts:
                    forest, parts = Forest(*map(np.concatenate, zip(*parts))), []
                if forest:
                    for at in range(0, len(ids), QUERIES):
                        yield forest.nearest(ids[at:at + QUERIES], own[at:at + QUERIES], count)

    found = dealt.mapInArrow(run, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))
