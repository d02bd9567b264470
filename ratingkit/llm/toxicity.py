"""Toxicity categories by a chain of linear classifiers.

Categories are predicted one after the other. Each logistic model sees which of
the telling words a text holds, and the probabilities of all earlier
categories. While training, those probabilities come from models that have not
seen the text (out of fold), so a later model learns to trust them only as far
as they are right on new texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.texts import chunks, documents, free_name, table

#: In the order of the chain; the last is the one that rejects a text.
CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}
MAX_TRAINING = 20_000
WORDS_PER_CATEGORY = 100
LEAST_TEXTS = 5
LEAST_CHI_SQUARE = 20.0  # weaker links between a word and a category are likely chance
STARTS = (4, 5)
FOLDS = 3
RIDGE = 1.0
REJECT_AT = 0.5
TOKEN = re.compile(r"\w+|[^\w\s]+")


def present(text: str | None) -> set[str]:
    """The distinct words and runs of signs of a whole text, in lower case, and how longer words start.

    Insults also come as the first part of compounds that no other text has;
    their start (``abcd*``) then still tells.
    """
    words = set(TOKEN.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STARTS))


def telling_words(training: DataFrame, categories: list[str]) -> list[str]:
    """For each category the words whose presence depends on it most, by chi-square."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            counts = [Counter() for _ in range(len(categories) + 1)]
            labels = [chunk[c].to_pylist() for c in categories]
            for i, text in enumerate(chunk["text"].to_pylist()):
                words = present(text)
                counts[-1].update(words)
                for count, label in zip(counts, labels):
                    if label[i]:
                        count.update(words)
            words = list(counts[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)],
                names=["word", *categories, "texts"])

    fields = "".join(f"`{c}` long, " for c in categories)
    words = (training.mapInArrow(run, f"word string, {fields}texts long").groupBy("word")
             .agg(*[F.sum(c).alias(c) for c in (*categories, "texts")]).filter(F.col("texts") >= LEAST_TEXTS).cache())
    total = training.agg(F.count("text"), *[F.count_if(c) for c in categories]).first()
    found: set[str] = set()
    for category, positive in zip(categories, total[1:]):
        share = positive / max(total[0], 1)
        if 0 < share < 1:
            off = F.col(category) - F.col("texts") * share
            strength = off * off / (F.col("texts") * share * (1 - share))
            found |= {r["word"] for r in words.filter(strength >= LEAST_CHI_SQUARE)
                      .orderBy(strength.desc(), "word").limit(WORDS_PER_CATEGORY).collect()}
    words.unpersist()
    return sorted(found)


def presence(texts: list[str | None], places: dict[str, int]) -> np.ndarray:
    """One row per text with 1 for each known word it holds, and a last column of 1."""
    rows = np.zeros((len(texts), len(places) + 1), np.float32)
    rows[:, -1] = 1
    known = places.keys()
    for row, text in zip(rows, texts):
        row[[places[w] for w in known & present(text)]] = 1
    return rows


def probability(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray, steps: int = 15) -> np.ndarray:
    """Ridge logistic regression by Newton steps; a category without examples gets probability 0."""
    weights = np.zeros(rows.shape[1])
    if not labels.any():
        weights[-1] = -30
        return weights
    ridge = np.full(len(weights), RIDGE)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = probability(rows, weights)
        slope = rows.T @ (p - labels) + ridge * weights
        curve = (rows * (p * (1 - p))[:, None].astype(np.float32)).T @ rows + np.diag(ridge)
        step = np.linalg.solve(curve.astype(np.float64) + 1e-6 * np.eye(len(weights)), slope)
        weights -= step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-3:
            break
    return weights


def with_earlier(rows: np.ndarray, earlier: list[np.ndarray]) -> np.ndarray:
    """The features of a category: probabilities of those before it, then the words."""
    return np.column_stack([*earlier, rows]).astype(np.float32)


def train_chain(rows: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> list[np.ndarray]:
    """The weights of each category's model. ``labels`` has a column per category."""
    models, earlier = [], []
    for label in labels.T:
        features = with_earlier(rows, earlier)
        out_of_fold = np.zeros(len(rows))
        for fold in range(FOLDS):
            inside = folds == fold
            out_of_fold[inside] = probability(features[inside], fit(features[~inside], label[~inside]))
        models.append(fit(features, label))
        earlier.append(out_of_fold)
    return models


def apply_chain(rows: np.ndarray, models: list[np.ndarray]) -> list[np.ndarray]:
    """The probability of each category, each computed from those before."""
    earlier: list[np.ndarray] = []
    for weights in models:
        earlier.append(probability(with_earlier(rows, earlier), weights))
    return earlier


def predict(docs: DataFrame, labelled: DataFrame, categories: list[str]) -> DataFrame:
    """``docs`` with a column ``p_<category>`` for each category and ``rejected``.

    ``labelled`` has text and a boolean column per category. Its features
    are gathered on the Spark driver, so the caller bounds its rows (see
    ``labelled_documents``). Texts that repeat count once, rows with a null
    label not at all. A null text is like an empty one. Without labels
    nothing is rejected.
    """
    training = labelled.dropna(subset=categories).dropDuplicates(["text"]).select("text", *categories).persist()
    places = {w: i for i, w in enumerate(telling_words(training, categories))}

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            held = [sorted(places[w] for w in places.keys() & present(t)) for t in chunk["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([chunk["fold"], *(chunk[c] for c in categories), pa.array(held, pa.list_(pa.int32()))],
                                             names=["fold", *categories, "words"])

    fields = "".join(f"`{c}` boolean, " for c in categories)
    examples = (training.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int"))
                .mapInArrow(words, f"fold int, {fields}words array<int>").toArrow())
    training.unpersist()
    rows = np.zeros((len(examples), len(places) + 1), np.float32)
    rows[:, -1] = 1
    for row, held in zip(rows, examples["words"].to_pylist()):
        row[held] = 1
    labels = np.array([examples[c].to_pylist() for c in categories], float).reshape(len(categories), -1).T
    sent = docs.sparkSession.sparkContext.broadcast(
        (places, train_chain(rows, labels, examples["fold"].to_numpy())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, models = sent.value
        for chunk in chunks(batches):
            found = apply_chain(presence(chunk["text"].to_pylist(), places), models)
            yield pa.RecordBatch.from_arrays(
                [*chunk.columns, *map(pa.array, found), pa.array(found[-1] >= REJECT_AT)],
                names=[*chunk.schema.names, *new, "rejected"])

    new = [f"p_{c}" for c in categories]
    docs = docs.drop(*new, "rejected")
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"{c} double" for c in new]
    return docs.mapInArrow(run, ", ".join([*types, "rejected boolean"]))


def labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training texts (doc_id, text, one boolean per category).

    At most MAX_TRAINING labelled documents are taken, those with the
    smallest hash of the id. The label table is cut before texts are joined
    to it, so that all other texts stay where they are.
    """
    labels = table(spark, data_dir, "labels").select(
        "doc_id", *[F.expr(condition).alias(name) for name, condition in CATEGORIES.items()])
    chosen = labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING)
    return documents(spark, data_dir).select("doc_id", "text").join(chosen, "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each category, and whether it is rejected, for every document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return predict(docs, labelled_documents(spark, data_dir), [*CATEGORIES]).drop("text")


def drop_toxic(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the chain does not reject, with their own columns."""
    own = {c: free_name(docs, f"_{c}") for c in docs.columns if c == "rejected" or c.startswith("p_")}
    found = predict(docs.withColumnsRenamed(own), labelled, [*CATEGORIES])
    return found.filter("not rejected").select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])
