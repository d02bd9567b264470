from pyspark.sql import functions as F

import corpus_pipeline
from ratingkit.llm import bpe
from ratingkit.llm.texts import documents


def test_stages_filter_and_the_last_one_encodes(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = documents(spark, folder)
    columns, left = docs.columns, {r["doc_id"]: r["text"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        rows = {r["doc_id"]: r["text"] for r in docs.collect()}
        assert docs.columns == columns and rows.keys() <= left.keys()
        assert len(rows) > 0.5 * len(left), name
        left = rows
    result = corpus_pipeline.run(spark, folder)
    pairs = bpe.BytePairs(bpe.default_tokenizer())
    assert result.filter("not decodes_to_text").count() == 0
    assert {r["doc_id"]: pairs.decode(r["token_ids"]) for r in result.collect()} == left


def test_tokens_that_do_not_give_the_text_back_are_told(spark, monkeypatch):
    rows = [(1, "en", "a", "two words"), (2, "en", "a", "Größe 10"), (3, "en", "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    told = lambda: {r["doc_id"]: r["decodes_to_text"] for r in corpus_pipeline.tokenize(spark, docs, "").collect()}
    assert told() == {1: True, 2: True, 3: True}
    encode = bpe.encode
    monkeypatch.setattr(bpe, "encode", lambda *a: encode(*a).withColumn("token_ids", F.expr("slice(token_ids, 2, 99)")))
    assert told() == {1: False, 2: False, 3: True}
