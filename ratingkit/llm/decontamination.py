"""Finding benchmark items inside training texts, exact or edited.

The runs of five words of an item are its seeds, however often the corpus has
them. Each passage of a text that holds a seed is aligned with the item, word by word, by
Smith-Waterman: +1 for an equal word, -1 for another word, a missing or an extra
one. The best score over the number of words of the item is 1 for a copy and
about 0.6 when a fifth of the words were replaced.

To leave most of the corpus where it is, a bitmap of fixed size tells which word
runs may occur in an item. It has no false negatives; the joins that follow
sort out the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.texts import chunks, documents, free_name, row_key, split_words, table
from ratingkit.session import materialize, run_folder

SEED_WORDS = 5
LEAST_SCORE = 0.6
BITMAP_BITS = 26
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PAIRS_AT_ONCE = 128


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text and the hash of each, in lower case, letters and digits only."""
    counts, words = split_words(texts)
    coded = words.dictionary_encode()
    plain = pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), r"[^\pL\pM\pN]+", "")
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, plain.cast(pa.binary()).to_pylist()), np.uint64, len(plain))
    codes = coded.indices.to_numpy()
    filled = (pc.binary_length(plain).to_numpy(zero_copy_only=False) > 0)[codes]
    owner = np.repeat(np.arange(len(texts)), counts)
    return np.bincount(owner[filled], minlength=len(texts)), hashes[codes[filled]]


def run_hashes(sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place of the first word, hash) of every run of SEED_WORDS words inside a text."""
    if len(words) < SEED_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    count = len(words) - SEED_WORDS + 1
    mixed = np.zeros(count, np.uint64)
    for i in range(SEED_WORDS):
        mixed = mixed * MULTIPLIER + words[i:i + count]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.flatnonzero(owner[:count] == owner[SEED_WORDS - 1:])
    return inside, (mixed[inside] ^ mixed[inside] >> np.uint64(31)).view(np.int64)


def item_runs(items: DataFrame) -> DataFrame:
    """(item_id, run, words): every word run of every item, with all the item's word hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sizes, words = hashed_words(chunk["text"])
            at, runs = run_hashes(sizes, words)
            starts = np.cumsum(sizes) - sizes
            owner = np.searchsorted(starts, at, "right") - 1
            lists = [runs[owner == i] for i in range(len(sizes))]
            yield pa.RecordBatch.from_arrays(
                [chunk["item_id"], pa.array(lists, pa.list_(pa.int64())),
                 pa.array(np.split(words.view(np.int64), starts[1:]), pa.list_(pa.int64()))],
                names=["item_id", "runs", "words"])

    return items.select("item_id", "text").mapInArrow(run, "item_id long, runs array<long>, words array<long>")


def suspicious_passages(docs: DataFrame, bitmap: np.ndarray, margin: int) -> DataFrame:
    """(passage, doc_id, row_key, words, runs): the surroundings of word runs that the bitmap holds.

    ``margin`` words on both sides are taken along, so that an item fits in
    wherever it was hit. Overlapping surroundings are one passage.
    """
    sent = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, number = sent.value, TaskContext.get().partitionId() << 33
        for chunk in chunks(batches):
            sizes, words = hashed_words(chunk["text"])
            at, runs = run_hashes(sizes, words)
            place = runs & ((1 << BITMAP_BITS) - 1)
            hit = bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
            at, runs = at[hit], runs[hit]
            if not len(at):
                continue
            starts = np.cumsum(sizes) - sizes
            owner = np.searchsorted(starts + sizes, at, "right")
            first = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(at, prepend=at[0]) > 2 * margin))
            last = np.append(first[1:], len(at)) - 1
            low = np.maximum(at[first] - margin, starts[owner[first]])
            high = np.minimum(at[last] + SEED_WORDS + margin, (starts + sizes)[owner[first]])
            rows = pa.array(owner[first])
            yield pa.RecordBatch.from_arrays([
                pa.array(number + np.arange(len(first))), chunk["doc_id"].take(rows), chunk["row_key"].take(rows),
                pa.array([words[a:b].view(np.int64) for a, b in zip(low, high)], pa.list_(pa.int64())),
                pa.array(np.split(runs, first[1:]), pa.list_(pa.int64()))],
                names=["passage", "doc_id", "row_key", "words", "runs"])
            number += len(first)

    return docs.select("doc_id", "text", row_key().alias("row_key")).mapInArrow(
        run, "passage long, doc_id long, row_key long, words array<long>, runs array<long>")


def align(texts: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """The best Smith-Waterman score of each text with its item, over the item's length.

    All pairs are worked through side by side, one word of the items after
    the other. A row of the score table follows from the one above;
    extra words of the text are a running maximum along the row.
    """
    width, height = max(map(len, texts)), max(map(len, items))
    text = np.zeros((len(texts), width), np.int64)
    item = np.zeros((height, len(texts)), np.int64)
    real = np.zeros((len(texts), width), bool)
    for i, (t, m) in enumerate(zip(texts, items)):
        text[i, :len(t)], real[i, :len(t)], item[:len(m), i] = t, True, m
    lengths = np.array([*map(len, items)])
    above = np.zeros((len(texts), width + 1), np.int32)
    best = np.zeros(len(texts), np.int32)
    steps = np.arange(width + 1, dtype=np.int32)
    for place, word in enumerate(item):
        equal = (text == word[:, None]) & real & (place < lengths)[:, None]
        row = np.maximum(above - 1, 0)
        row[:, 1:] = np.maximum(row[:, 1:], above[:, :-1] + np.where(equal, 1, -1))
        above = np.maximum.accumulate(row + steps, axis=1) - steps
        best = np.maximum(best, above.max(axis=1))
    return best / np.maximum(lengths, 1)


def contaminated(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """(row_key, doc_id, item_id, score): items that a text holds, with the best alignment.

    Repeated rows of ``docs`` give one result. Null texts and items, and
    items of fewer than five words, match nothing.

    Every text that shares a run of five words with an item is aligned with it.
    Frequent runs count too: an edited copy that many texts share has no others.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "decontamination")
    known = materialize(item_runs(items.dropDuplicates(["item_id", "text"])), f"{folder}/items")
    margin = known.agg(F.coalesce(F.max(F.size("words")), F.lit(0))).first()[0]
    seeds = materialize(known.select("item_id", F.explode(F.array_distinct("runs")).alias("run")).distinct(),
                        f"{folder}/seeds")
    places = seeds.select(F.col("run").bitwiseAND((1 << BITMAP_BITS) - 1).cast("int").alias("place")).distinct()
    bits = np.zeros(1 << BITMAP_BITS, np.uint8)
    bits[places.toArrow()["place"].to_numpy()] = 1
    passages = materialize(suspicious_passages(docs, np.packbits(bits, bitorder="little"), int(margin)),
                           f"{folder}/passages")
    found = passages.select("passage", F.explode(F.array_distinct("runs")).alias("run"))
    pairs = found.join(seeds, "run").select("passage", "item_id").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAIRS_AT_ONCE):
                part = batch.slice(start, PAIRS_AT_ONCE)
                values = lambda name: [x.values.to_numpy() for x in part[name]]
                yield pa.RecordBatch.from_arrays(
                    [part["row_key"], part["doc_id"], part["item_id"], pa.array(align(values("words"), values("item")))],
                    names=["row_key", "doc_id", "item_id", "score"])

    return (pairs.join(passages.drop("runs"), "passage")
            .join(known.select("item_id", F.col("words").alias("item")), "item_id")
            .select("row_key", "doc_id", "item_id", "words", "item")
            .mapInArrow(run, "row_key long, doc_id long, item_id long, score double")
            .filter(F.col("score") >= least_score)
            .groupBy("row_key", "doc_id", "item_id").agg(F.max("score").alias("score")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item, with their own columns."""
    names, key = docs.columns, free_name(docs, "_key")
    bad = contaminated(docs, items).select(F.col("row_key").alias(key)).distinct()
    return docs.withColumn(key, row_key()).join(bad, key, "left_anti").select(*names)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the document's id and the alignment score."""
    return contaminated(documents(spark, data_dir), table(spark, data_dir, "benchmark")).drop("row_key")
