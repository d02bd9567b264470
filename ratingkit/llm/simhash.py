"""Near-duplicate texts by SimHash fingerprints that meet at anchor points.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a
text's word shingles. Texts are linked when their fingerprints differ in few
bits. To find all such pairs without comparing everything, the words of a
covering code serve as anchors: the binary Golay code of length 23 has exactly
one word within distance 3 of any 23 bits. Two such codes cover bits 0 to 22
and 23 to 45, which gives 2**24 anchors.

Let x and y differ in at most t bits. The anchor nearest to x is within the
covering radius of x, so it is within radius plus t of y. Every fingerprint is
therefore replicated to all anchors within that distance, where it is compared
with the fingerprints that have this anchor as their nearest. No pair is lost.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.components import connected_components
from ratingkit.llm.texts import LOWER_BYTES, chunks, documents
from ratingkit.session import materialize, run_folder

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
CODE_LENGTH, CODE_RADIUS = 23, 3
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
LANE = np.uint64(0x0001000100010001)


def shingle_hashes(text: str, size: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of every shingle of ``size`` words, repeats included, A to Z in lower case."""
    words = text.encode().translate(LOWER_BYTES).split()
    if not words:
        return []
    shingles = zip(*(words[i:] for i in range(size))) if len(words) >= size else [words]
    return list(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)))


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One fingerprint for each run of ``sizes`` hashes; zero for an empty run.

    Four counters of 16 bits share a 64-bit sum, so runs are summed in
    pieces of at most 65,535 hashes.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = np.flatnonzero(within % 65_535 == 0)
    result = np.zeros(len(sizes), np.uint64)
    if not len(starts):
        return result
    for shift in range(16):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & LANE, starts)
        for lane in range(4):
            ones = np.bincount(owner[starts], ((sums >> np.uint64(16 * lane)) & np.uint64(0xFFFF)),
                               minlength=len(sizes))
            result |= (2 * ones > sizes).astype(np.uint64) << np.uint64(shift + 16 * lane)
    return result


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint BIGINT) for each row; null and wordless texts have fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sizes, found = np.zeros(chunk.num_rows, np.int64), []
            for i, text in enumerate(chunk["text"]):
                hashes = shingle_hashes(text.as_py() or "", shingle_words)
                sizes[i] = len(hashes)
                found.append(np.array(hashes, np.uint64))
            bits = majority_bits(np.concatenate(found), sizes)
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(bits.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fingerprint long")


@functools.lru_cache(maxsize=4)
def error_patterns(max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Differences that lead from a 23-bit value to the code words near it.

    Values with the same remainder by the generator share them. Returns the
    patterns in order of remainder and weight, the first pattern of each
    remainder, and for each remainder and 0 <= e <= max_bits the number of
    patterns with weight up to the covering radius plus e.
    """
    of_bit = np.array([remainder(np.array([1 << i]))[0] for i in range(CODE_LENGTH)])
    patterns, remainders, weights = [], [], []
    for weight in range(CODE_RADIUS + max_bits + 1):
        sets = [*combinations(range(CODE_LENGTH), weight)]
        chosen = np.array(sets, np.int64).reshape(len(sets), weight)
        patterns.append((1 << chosen).sum(1))
        remainders.append(np.bitwise_xor.reduce(of_bit[chosen], axis=1))
        weights.append(np.full(len(chosen), weight))
    patterns, remainders, weights = map(np.concatenate, (patterns, remainders, weights))
    order = np.lexsort((weights, remainders))
    first = np.searchsorted(remainders[order], np.arange(1 << 11))
    within = np.stack([np.bincount(remainders[weights <= CODE_RADIUS + e], minlength=1 << 11)
                       for e in range(max_bits + 1)], axis=1)
    return patterns[order], first, within


def remainder(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials by the generator; code words have remainder 0."""
    rest = values.astype(np.int64)
    for bit in range(CODE_LENGTH - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


def near_anchors(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All anchors within the covering radius plus ``max_bits``: (index into ``bits``, anchor).

    With ``max_bits`` 0 that is the one nearest anchor. What one half is
    farther away than its radius, the other half cannot be.
    """
    patterns, first, within = error_patterns(max_bits)
    mask = (1 << CODE_LENGTH) - 1
    halves = [(bits >> shift) & mask for shift in (0, CODE_LENGTH)]
    rests = [remainder(half) for half in halves]

    def expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        index = np.repeat(np.arange(len(counts)), counts)
        return index, np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)

    row, nth = expand(within[rests[0], max_bits])
    low = halves[0][row] ^ patterns[first[rests[0][row]] + nth]
    used = (nth[:, None] >= within[rests[0][row]]).sum(1)
    pair, nth = expand(within[rests[1][row], max_bits - used])
    row, low = row[pair], low[pair]
    return row, low | (halves[1][row] ^ patterns[first[rests[1][row]] + nth]) << CODE_LENGTH


def at_anchors(prints: DataFrame, max_bits: int) -> DataFrame:
    """(anchor, fingerprint): each fingerprint at every anchor within the radius plus ``max_bits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["fingerprint"].to_numpy()
            for start in range(0, len(bits), 5000):
                part = bits[start:start + 5000]
                row, anchor = near_anchors(part, max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[row])],
                                                 names=["anchor", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(run, "anchor long, fingerprint long")


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of the distinct ``fingerprint`` values, a < b, that differ in at most ``max_bits``."""
    nearest = at_anchors(prints, 0).withColumnRenamed("fingerprint", "a")
    replicas = at_anchors(prints, max_bits).withColumnRenamed("fingerprint", "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return nearest.hint("merge").join(replicas, "anchor").filter(close).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint BIGINT, component_id) for each row of ``docs``.

    ``component_id`` is the smallest doc_id that links lead to, the row's
    own included. Wordless texts, null ones too, share fingerprint 0 and so
    one component, which other texts join only if they link to 0. Null ids
    are kept and count only where a component has no other. Repeated rows
    stay repeated. Equal fingerprints are compared once, whatever the number
    of copies.
    """
    folder = run_folder(docs.sparkSession, "simhash")
    rows = materialize(fingerprints(docs, shingle_words), f"{folder}/rows")
    prints = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                         f"{folder}/distinct")
    links = materialize(linked_fingerprints(prints, max_bits), f"{folder}/links")
    labels = connected_components(links).withColumnRenamed("node", "fingerprint")
    linked = materialize(prints.join(labels, "fingerprint"), f"{folder}/linked")
    smallest = materialize(linked.groupBy("component").agg(F.min("first_id").alias("smallest")),
                           f"{folder}/smallest")
    groups = materialize(
        prints.join(linked.join(smallest, "component").select("fingerprint", "smallest"), "fingerprint", "left")
        .select("fingerprint", F.coalesce("smallest", "first_id").alias("component_id")), f"{folder}/groups")
    return rows.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, with all its columns.

    Rows that repeat an id count as one document. Rows without id stay.
    """
    kept = (near_duplicates(docs).filter("doc_id = component_id").select("doc_id").distinct())
    chosen = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.unionByName(docs.filter("doc_id is null"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
