"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements
and one failure bit per rule, so a policy, which is a set of rules, is applied
later with one bitwise AND, and the effect of leaving a rule out is a
count over bits. No text is read again for either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.texts import documents

SPACE = r"[\\x20\\x09-\\x0D]"

#: Rule name and the condition over the measurements under which a document fails it.
#: The place of a rule is its bit, so new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 3 * n_words or word_chars > 15 * n_words",
    "shouting": "2 * n_upper > word_chars",
    "exclamations": "10 * n_exclamations > n_words",
}
BASE_RULES = ("few_words", "repeated_words")

#: The rules that each policy version applies.
POLICIES = {
    1: BASE_RULES,
    2: (*BASE_RULES, "symbols", "repeated_lines", "word_length", "shouting", "exclamations"),
}
LATEST = max(POLICIES)


def mask(rules) -> int:
    """The bits of the named rules."""
    return sum(1 << place for place, name in enumerate(RULES) if name in rules)


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, measurements) of every whole text; a null text measures like an empty one.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the
    words inside 3-word windows that occur at least twice in the text,
    ``n_dup_lines`` the lines with a word that equal an earlier line. The
    windows' hashes are sorted with their places, so that equal ones
    meet and the cost stays near linear in the length of a text.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = text.selectExpr(
        "doc_id", "text",
        f"array_remove(split(text, '{SPACE}+'), '') as words",
        f"filter(split(text, '\\n'), line -> line rlike '[^\\\\x20\\\\x09-\\\\x0D]') as lines")
    windows = parts.selectExpr(
        "doc_id", "text", "words", "lines",
        "if(size(words) < 3, array(), transform(sequence(0, size(words) - 3), place -> "
        "struct(xxhash64(words[place], words[place + 1], words[place + 2]) as hash, place))) as windows")
    ordered = windows.withColumn("windows", F.sort_array("windows"))
    repeated = ordered.withColumn("windows", F.expr(
        "filter(windows, (w, i) -> w.hash <=> get(windows, i - 1).hash or w.hash <=> get(windows, i + 1).hash)"))
    return repeated.selectExpr(
        "doc_id",
        "cast(size(words) as long) as n_words",
        "cast(length(array_join(words, '')) as long) as word_chars",
        "cast(regexp_count(text, '[#*$%&|<>]') as long) as n_symbols",
        "cast(size(lines) - size(array_distinct(lines)) as long) as n_dup_lines",
        "cast(size(array_distinct(flatten(transform(windows, w -> array(w.place, w.place + 1, w.place + 2))))) "
        "as long) as n_repeat_words",
        "cast(size(lines) as long) as n_lines",
        "cast(regexp_count(text, '\\\\p{Lu}') as long) as n_upper",
        "cast(regexp_count(text, '!') as long) as n_exclamations")


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of each document and ``failures``, a BIGINT with one bit per failed rule.

    One row for each row of ``docs``; repeated rows stay repeated.
    """
    bits = [F.when(F.expr(fails), F.lit(1 << place)).otherwise(F.lit(0)).cast("long")
            for place, fails in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs).withColumn("failures", failures)


def apply_policy(entries: DataFrame, version: int = LATEST) -> DataFrame:
    """The ledger with ``kept``: true where no rule of the policy failed."""
    return entries.withColumn("kept", F.col("failures").bitwiseAND(mask(POLICIES[version])) == 0)


def ablation(entries: DataFrame, version: int = LATEST) -> DataFrame:
    """(rule, n_failed, n_only): per rule of a policy, the documents that fail it and those only it rejects.

    Leaving the rule out would bring back ``n_only`` documents.
    """
    rules = [name for name in RULES if name in POLICIES[version]]
    failed = F.col("failures").bitwiseAND(mask(rules))
    sums = entries.groupBy(failed.alias("failed")).count()
    rows = sums.select("failed", "count", F.explode(F.create_map(*[
        F.lit(x) for name in rules for x in (name, mask([name]))])).alias("rule", "bit"))
    return rows.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count"))), F.lit(0))
        .alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count"))), F.lit(0)).alias("n_only"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of the latest policy for every document."""
    entries = apply_policy(ledger(documents(spark, data_dir)))
    failed_base = F.col("failures").bitwiseAND(mask(BASE_RULES)) != 0
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed_base.alias("base_failed"), "kept", "failures")
