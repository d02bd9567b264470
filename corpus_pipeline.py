"""From raw documents to token ids: the corpus jobs one after the other.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last one returns their tokens. Every
stage's result is written to the shared folder and read again, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm import bpe, decontamination, line_dedup, simhash, toxicity
from ratingkit.llm.texts import documents, table
from ratingkit.session import materialize, run_folder


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.labelled_documents(spark, sf_dir))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document or line already has."""
    return line_dedup.delete_repeated_runs(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace texts by their token ids, and tell whether these decode to the text again."""
    tokenizer, digest = bpe.default_tokenizer(), lambda text: F.sha2(text, 256)
    texts = docs.select("doc_id", "lang", "source", "text", digest(F.coalesce("text", F.lit(""))).alias("text_sha256"))
    return bpe.decode(bpe.encode(texts, tokenizer).drop("text"), tokenizer).select(
        "doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
        (digest(F.col("decoded")) == F.col("text_sha256")).alias("decodes_to_text"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", delete_repeated_lines),
    ("near-duplicates", keep_one_near_duplicate),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of a data folder."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
