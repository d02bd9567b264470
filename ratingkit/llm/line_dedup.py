"""Removal of repeated runs of lines by hashes of windows.

A run is a sequence of lines of one text; lines without a word are left out of
it and stay in the text. A window is a run of at least ``min_words`` words
that a shorter one from the same first line, or up to the same last line, is
not. Windows with the same hash over all their lines are repeats, and the lines
of every occurrence but the first are deleted. The smallest line hash of a
window, its fingerprint, is compared first, to leave out most windows early.

Any run of at least ``min_words`` words that occurs earlier is covered by such
windows, so it goes as a whole, and shorter runs stay. A single long line is a
run too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit.llm.texts import documents, free_name, row_key
from ratingkit.session import materialize, run_folder

MIN_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"


def hashed_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, line, hash, start, end) per line with a word; start and end count words."""
    lines = (docs.select("doc_id", row_key().alias("row_key"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
             .select("doc_id", "row_key", "line", F.xxhash64("text").alias("hash"),
                     F.regexp_count("text", F.lit(WORD)).alias("words"))
             .filter("words > 0"))
    so_far = Window.partitionBy("row_key", "doc_id").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    return (lines.dropDuplicates(["row_key", "doc_id", "line"])
            .withColumn("end", F.sum("words").over(so_far))
            .withColumn("start", F.col("end") - F.col("words")).drop("words"))


def windows(lines: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, row_key, first_line, last_line, fingerprint, content) of every window."""
    text = Window.partitionBy("row_key", "doc_id")
    found = []
    for order, low, high in (("start", 0, min_words - 1), ("end", 1 - min_words, 0)):
        reach = text.orderBy(order).rangeBetween(low, high)
        found.append(F.struct(
            F.min("line").over(reach).alias("first_line"), F.max("line").over(reach).alias("last_line"),
            (F.max("end").over(reach) - F.min("start").over(reach)).alias("words"),
            F.min("hash").over(reach).alias("fingerprint"),
            F.xxhash64(F.collect_list("hash").over(reach)).alias("content")))
    both = lines.select("doc_id", "row_key", F.array_distinct(F.array(*found)).alias("windows"))
    return (both.select("doc_id", "row_key", F.inline("windows"))
            .filter(F.col("words") >= min_words).drop("words"))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(row_key, lines): the numbers of the lines to delete, for each text that has any.

    Occurrences are in order of doc_id (null first), row_key and line. An
    occurrence that overlaps the first one in the same text is no repeat of
    it, so one whole copy always stays.
    """
    folder = run_folder(docs.sparkSession, "line-dedup")
    found = materialize(windows(hashed_lines(docs), min_words), f"{folder}/windows")
    place = F.struct("doc_id", "row_key", "first_line", "last_line")
    recurring = materialize(
        found.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b"))
        .filter("a != b").select("fingerprint"), f"{folder}/fingerprints")
    candidates = found.join(recurring, "fingerprint", "left_semi")
    firsts = materialize(
        candidates.groupBy("fingerprint", "content").agg(F.min(place).alias("original"), F.max(place).alias("last"))
        .filter("original != last").drop("last"), f"{folder}/originals")
    later = (found.join(firsts, ["fingerprint", "content"])
             .filter("row_key != original.row_key or not doc_id <=> original.doc_id "
                     "or first_line > original.last_line"))
    return (later.select("row_key", F.explode(F.sequence("first_line", "last_line")).alias("line"))
            .groupBy("row_key").agg(F.collect_set("line").alias("lines")))


def delete_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with all its rows and columns, without the repeated runs in ``text``.

    Runs of at least ``min_words`` words that occur earlier, in the same or
    another text, lose all their lines; lines without a word stay. A text may
    become empty. Null texts stay null. Rows equal in id and text count as
    one document and are treated alike.
    """
    names, key, gone = docs.columns, free_name(docs, "_key"), free_name(docs, "_lines")
    removed = repeated_lines(docs, min_words).withColumnsRenamed({"row_key": key, "lines": gone})
    joined = docs.withColumn(key, row_key()).join(removed, key, "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(F.col(gone), i)
                                 | ~line.rlike(WORD)), "\n")
    return joined.withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(kept)).select(*names)


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the text that is left."""
    return delete_repeated_runs(documents(spark, data_dir))
