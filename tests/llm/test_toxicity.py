import random

import numpy as np
import pytest

from ratingkit.llm import toxicity


def test_later_model_uses_out_of_fold_probabilities():
    draw = np.random.default_rng(1)
    rows = np.column_stack([draw.random((3000, 3)) < 0.5, np.ones(3000)]).astype(np.float32)
    first = (rows[:, 0] + rows[:, 1] == 2).astype(float)
    labels = np.column_stack([first, np.where(draw.random(3000) < 0.05, 1 - first, first)])
    models = toxicity.train_chain(rows, labels, np.arange(3000) % toxicity.FOLDS)
    assert [len(m) for m in models] == [4, 5]
    found = toxicity.apply_chain(rows, models)
    assert np.mean((found[1] >= 0.5) == first.astype(bool)) > 0.97


def test_held_out_accuracy_on_made_up_insults(spark):
    # The insults and labels are made up for the test.
    draw = random.Random(2)
    plain, insults = [f"word{i}" for i in range(300)], ["nitwit", "dunce", "oaf", "twerp"]

    def make(i):
        bad = i % 4 == 0
        words = draw.choices(plain, k=draw.randint(5, 400)) + (draw.sample(insults, 2) if bad else [])
        draw.shuffle(words)
        return i, " ".join(words), False, bad

    rows = [make(i) for i in range(1600)]
    names = "doc_id long, text string, low_quality boolean, toxic boolean"
    noisy = [(i, t, q, x if draw.random() > 0.04 else not x) for i, t, q, x in rows[:1200]]
    docs = spark.createDataFrame(rows[1200:], names)
    found = toxicity.predict(docs, spark.createDataFrame(noisy, names), ["low_quality", "toxic"]).collect()
    assert np.mean([r["toxic"] == r["rejected"] for r in found]) > 0.98
    assert all(r["p_low_quality"] < 1e-6 for r in found)


def test_documents_with_insults_are_rejected_and_others_kept(spark, data_root):
    insults = {"idiot", "moron", "scum", "worthless", "pathetic"}
    found = toxicity.document_toxicity(spark, f"{data_root}/sf0.01").collect()
    texts = {r["doc_id"]: r["text"] for r in toxicity.documents(spark, f"{data_root}/sf0.01").collect()}
    several = {r["doc_id"]: len(insults & toxicity.present(texts[r["doc_id"]])) for r in found}
    assert np.mean([r["rejected"] for r in found if several[r["doc_id"]] >= 2]) > 0.95
    assert np.mean([r["rejected"] for r in found if several[r["doc_id"]] == 0]) < 0.05


@pytest.mark.parametrize("labels", [[], [(1, None, None, None), (None, None, False, True), (2, "x", True, False)]])
def test_odd_rows(spark, labels):
    rows = [(None, None, "a"), (1, "", "b"), (2, "y", None), (2, "y", None), (3, "z " * 60_000, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rejected string")
    labelled = spark.createDataFrame(labels, "doc_id long, text string, low_quality boolean, toxic boolean")
    assert toxicity.predict(docs, labelled, ["low_quality", "toxic"]).count() == 5
    assert toxicity.drop_toxic(docs, labelled).columns == docs.columns
    if not labels:
        assert toxicity.drop_toxic(docs, labelled).count() == 5
