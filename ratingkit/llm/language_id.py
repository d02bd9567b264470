"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram of three letters is the
product of their vectors, each permuted (rotated) by its place, and a text is
the sum of its n-grams. The sum over the texts of a language, each with equal
weight, is the language's prototype. A text gets the language whose prototype
has the largest cosine with it, after the part common to all languages is taken
out of both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.texts import chunks, documents, in_fold

DIMENSIONS = 1024
GRAM = 3
LETTERS = 64
GAP = 0
SEED = 7
HELD_OUT = 5
UNKNOWN = "und"


def letter_codes() -> np.ndarray:
    """For each code point its letter vector's number; 0 for all that is no letter.

    a to z have their own, in either case. Other letters share the rest so that
    neighbours in Unicode, which one language tends to use, differ.
    """
    points = np.arange(0x110000)
    codes = np.zeros(len(points), np.uint8)
    for point in points[:0x40000]:
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            codes[point] = 1 + low - ord("a") if "a" <= chr(low) <= "z" else 27 + low % (LETTERS - 27)
    return codes


def letter_vectors() -> np.ndarray:
    """One random vector per letter number, the same in every task."""
    return np.random.default_rng(SEED).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))


def gram_vectors(grams: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Bind the letters of each n-gram: rotate each vector by its place and multiply."""
    bound = letters[grams % LETTERS]
    for place in range(1, GRAM):
        bound = bound * np.roll(letters, place, axis=1)[grams // LETTERS ** place % LETTERS]
    return bound


def gram_shares(texts: list[str | None], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, n-gram, share of the row's n-grams) of the whole texts; gaps between words count as a letter.

    Every text stands between gaps of its own, so that its n-grams don't depend on the others. Rows
    without any letter have none.
    """
    gap = " " * (GRAM - 1)
    points = np.frombuffer((gap + gap.join(t or "" for t in texts) + gap).encode("utf-32-le", "replace"), np.uint32)
    row = np.repeat(np.arange(len(texts)), [len(t or "") + GRAM - 1 for t in texts])
    letters = codes[points[GRAM - 1:]].astype(np.int64)
    inside = (letters != GAP) | (np.append(GAP, letters[:-1]) != GAP)  # one gap between words is enough
    inside |= np.diff(row, append=len(texts)) > 0  # and two between texts
    letters, row = letters[inside], row[inside]
    grams = letters.copy()
    for back in range(1, GRAM):
        grams[back:] += letters[:-back] * LETTERS ** back
    counted = np.diff(row, append=len(texts)) == 0  # the second gap only keeps the next text apart
    row, grams = row[counted], grams[counted]
    keys, n = np.unique(row * LETTERS ** GRAM + grams, return_counts=True)
    row, grams = keys // LETTERS ** GRAM, keys % LETTERS ** GRAM
    return row, grams, n / np.bincount(row, n, len(texts))[row]


def prototypes(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled`` (lang, text) and the mean vector of each.

    Tasks sum up n-gram shares by language and send one vector for each, so
    the Spark driver gets as many vectors as there are languages and tasks
    at most.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, letters = letter_codes(), letter_vectors()
        sums, texts = {}, {}
        for chunk in chunks(batches):
            row, grams, share = gram_shares(chunk["text"].to_pylist(), codes)
            langs = np.array(chunk["lang"].to_pylist(), object)
            for lang in set(langs):
                mine = langs[row] == lang
                sums.setdefault(lang, np.zeros(LETTERS ** GRAM))
                sums[lang] += np.bincount(grams[mine], share[mine], LETTERS ** GRAM)
                texts[lang] = texts.get(lang, 0) + len(np.unique(row[mine]))
        for lang, total in sums.items():
            seen = np.flatnonzero(total)
            vector = np.zeros(DIMENSIONS)
            for part in np.array_split(seen, len(seen) // 4096 + 1):
                vector += total[part] @ gram_vectors(part, letters)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "place": np.arange(DIMENSIONS),
                                              "value": vector, "n": [texts[lang]] * DIMENSIONS})

    sums = (labelled.select("lang", "text").mapInArrow(run, "lang string, place long, value double, n long")
            .groupBy("lang", "place").agg((F.sum("value") / F.greatest(F.sum("n"), F.lit(1))).alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("vector"))
            .orderBy("lang").collect())
    return ([r["lang"] for r in sums],
            np.array([[v["value"] for v in r["vector"]] for r in sums]).reshape(len(sums), DIMENSIONS))


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` without its text, with ``lang_pred`` and ``score``, as learned from ``labelled``.

    ``score`` is the cosine, 0 at least. Null texts and texts without a letter
    are ``und`` with score 0, as are all texts if nothing was learned. Of
    equally near languages the first by name is taken.
    """
    languages, means = prototypes(labelled.filter("lang is not null"))
    common = means.mean(0) if len(languages) > 1 else np.zeros(DIMENSIONS)
    centred = means - common
    centred /= np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), 1e-12)
    sent = docs.sparkSession.sparkContext.broadcast((languages, centred.astype(np.float32), common.astype(np.float32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, letters = letter_codes(), letter_vectors()
        languages, centred, common = sent.value
        for chunk in chunks(batches, max_bytes=1 << 20):
            row, grams, share = gram_shares(chunk["text"].to_pylist(), codes)
            found, at = np.unique(grams, return_inverse=True)
            vectors = gram_vectors(found, letters).astype(np.float32)
            texts = np.empty((chunk.num_rows, DIMENSIONS), np.float32)
            for start in range(0, chunk.num_rows, 64):
                lo, hi = np.searchsorted(row, [start, start + 64])
                block = np.zeros((min(64, chunk.num_rows - start), len(found)), np.float32)
                block[row[lo:hi] - start, at[lo:hi]] = share[lo:hi]
                texts[start:start + 64] = block @ vectors
            texts -= common
            texts /= np.maximum(np.linalg.norm(texts, axis=1, keepdims=True), 1e-12)
            cosines = texts @ centred.T if languages else np.zeros((chunk.num_rows, 1))
            known = (np.bincount(row, minlength=chunk.num_rows) > 0) & bool(languages)
            best = cosines.argmax(1)
            score = np.where(known, np.clip(cosines.max(1), 0, 1), 0).astype(np.float64)
            names = [languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            rest = chunk.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(names, pa.string()), pa.array(score)],
                                             names=[*rest.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    return docs.mapInArrow(run, f"{types}lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out from learning."""
    docs = documents(spark, data_dir)
    held_out = in_fold(HELD_OUT)
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")),
                    docs.filter(~held_out).select("lang", "text"))
