"""Jobs that filter or change documents leave all other columns alone, whatever their names."""

import pytest
from pyspark.sql import functions as F

from ratingkit.llm import decontamination, line_dedup, simhash, toxicity

NAMES = ["_key", "__key", "_lines", "_bad", "row_key", "line", "lines", "words", "rejected", "_rejected", "p_toxic",
         "fingerprint", "component_id", "fold", "score", "item_id"]
LINES = "\n".join(" ".join(f"w{i}x{j}" for j in range(30)) for i in range(4))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, LINES), (2, "some words before\n" + LINES), (3, "a short text"), (4, None),
            (5, "who wrote the first book about the northern sea"), (6, "a short text")]
    return spark.createDataFrame(rows, "doc_id long, text string").select(
        "*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in NAMES])


def drop_toxic(docs):
    # Made up for the test: one of four labelled texts is toxic.
    rows = [(i, f"text {i}", False, i % 4 == 0) for i in range(40)]
    return toxicity.drop_toxic(docs, docs.sparkSession.createDataFrame(
        rows, "doc_id long, text string, low_quality boolean, toxic boolean"))


def drop_contaminated(docs):
    items = docs.sparkSession.createDataFrame(
        [(1, "who wrote the first book about the northern sea")], "item_id long, text string")
    return decontamination.drop_contaminated(docs, items)


@pytest.mark.parametrize("job, kept", [
    (drop_toxic, {1, 2, 3, 4, 5, 6}), (drop_contaminated, {1, 2, 3, 4, 6}),
    (line_dedup.delete_repeated_runs, {1, 2, 3, 4, 5, 6}), (simhash.keep_one_of_each_group, {1, 2, 3, 4, 5})])
def test_other_columns_stay(docs, job, kept):
    result = job(docs)
    assert result.columns == docs.columns
    rows = result.collect()
    assert {r["doc_id"] for r in rows} == kept and len(rows) == len(kept)
    assert all(r[name] == f"{name} {r['doc_id']}" for r in rows for name in NAMES)
