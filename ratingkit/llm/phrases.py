"""Phrases of two to five words that belong together.

Phrases are found level by level. A phrase can only be frequent if the two phrases that it
has without its last and without its first word are. So the frequent phrases of one length go to the tasks as a
double-array trie: an arc from a state leads to the slot at the state's base plus the word's number, if
that slot says that it belongs to the state. All positions of a chunk of texts move through the trie at
the same time, a word at each step. Where two neighbouring positions both end in
an accepting state, there is a phrase with one word more, and only such phrases are counted.

Tries have a bounded size. If more phrases are frequent, they are dealt over several tries, and
the texts are read once for each. A phrase belongs to the trie that holds its first words, so its count is whole.

A null text is empty; a null language is ``und``. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit.llm.texts import ASCII_UPPER, chunks, documents
from ratingkit.session import materialize, run_folder

LONGEST = 5
LEAST = 100
REPORTED = 2000
TRIE_PHRASES = 1_000_000
PARTS = 64
WINDOW = 4096

BLANK, BREAK = 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[list(ASCII_UPPER.encode())] += 32


def words_and_pieces(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """For all words of the texts in order a number and the piece it lies in, and the word of each number.

    Pieces end at punctuation, line ends and the end of a text.
    """
    raw = np.frombuffer("\n".join(t or "" for t in texts.to_pylist()).encode(), np.uint8)
    kinds = KINDS[raw]
    inside = np.concatenate([[False], kinds == 0, [False]])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = LOWER[raw[kinds == 0]]
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    return words.indices.to_numpy(), words.dictionary, np.cumsum(kinds == BREAK, dtype=np.int32)[starts]


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """The texts of a few megabytes at a time that have the same language."""
    for chunk in chunks(batches):
        languages = pc.fill_null(chunk["lang"], "und")
        for language in languages.unique().to_pylist():
            yield language, chunk["text"].filter(pc.equal(languages, language))


def counted(language: str, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.repeat(pa.scalar(language), len(n)), phrases.cast(pa.string()), pa.array(n, pa.int64())], names=["lang", "phrase", "a"])


def total(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, phrase, a): how often each word occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, texts in by_language(batches):
            numbers, words, _ = words_and_pieces(texts)
            yield counted(language, words, np.bincount(numbers, minlength=len(words)))

    return total(docs.select("lang", "text").mapInArrow(run, "lang string, phrase string, a long"))


@dataclass
class Trie:
    """Phrases of one length. State 0 is the root; no arc leads from ``dead``."""

    length: int
    words: dict[str, pa.Array]
    numbers: dict[str, np.ndarray]
    base: np.ndarray
    owner: np.ndarray
    dead: int

    @classmethod
    def build(cls, languages: pa.Array, phrases: pa.Array, length: int) -> Trie:
        split = pc.split_pattern(phrases, " ").flatten()
        repeated = languages.take(pa.array(np.repeat(np.arange(len(languages)), length)))
        named = pc.binary_join_element_wise(repeated, split, "\t").dictionary_encode()
        paths = named.indices.to_numpy().reshape(-1, length).astype(np.int64) + 1
        taken = np.zeros(4 * len(phrases) * length + 2 * len(named.dictionary) + 2 * WINDOW, bool)
        base, owner = np.zeros(len(taken), np.int32), np.full(len(taken), -1, np.int32)
        taken[0] = True
        state = np.zeros(len(paths), np.int64)
        for step in range(length):
            arcs, arc_of = np.unique(state << 32 | paths[:, step], return_inverse=True)
            source, number = arcs >> 32, arcs & 0xFFFFFFFF
            if step:
                place_arcs(source, number, base, taken)
            slots = base[source] + number
            taken[slots], owner[slots] = True, source
            state = slots[arc_of]
        end = int(np.flatnonzero(taken)[-1]) + len(named.dictionary) + 2
        words, numbers = {}, {}
        languages_of, words_of = (pa.array(x, pa.large_string()) for x in zip(
            *(name.rsplit("\t", 1) for name in named.dictionary.to_pylist())))
        for language in languages_of.unique().to_pylist():
            own = pc.equal(languages_of, language)
            words[language] = words_of.filter(own)
            numbers[language] = np.flatnonzero(own.to_numpy(zero_copy_only=False)) + 1
        return cls(length, words, numbers, base[:end], owner[:end], end - len(named.dictionary) - 1)

    def accept(self, language: str, numbers: np.ndarray, words: pa.Array, pieces: np.ndarray) -> np.ndarray:
        """For each position the state of the phrase that starts there, or 0."""
        if language not in self.words:
            return np.zeros(len(numbers), np.int32)
        at = pc.index_in(words, self.words[language])
        known = np.where(at.is_valid().to_numpy(zero_copy_only=False),
                         self.numbers[language][at.fill_null(0).to_numpy()], 0)[numbers]
        state = np.zeros(len(numbers), np.int64)
        for step in range(self.length):
            word = known[step:]
            here = state[:len(word)]
            slot = self.base[here] + word
            fits = (word > 0) & (self.owner[slot] == here) & (pieces[:len(word)] == pieces[step:])
            state[:len(word)] = np.where(fits, slot, self.dead)
            state[len(word):] = self.dead
        return np.where(state == self.dead, 0, state)


def place_arcs(source: np.ndarray, number: np.ndarray, base: np.ndarray, taken: np.ndarray) -> None:
    """Choose a base for every source so that its arcs, sorted by source, lead to free slots of their own."""
    starts = np.flatnonzero(np.diff(source, prepend=-1))
    sizes = np.diff(starts, append=len(source))
    window = 0
    for group in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]:
        arcs = number[starts[group]:starts[group] + sizes[group]]
        at = window
        while True:
            free = np.flatnonzero(~taken[at:at + WINDOW]) + at
            if at == window and len(free) < WINDOW // 16:
                window += WINDOW
            bases = free[free >= arcs[0]] - arcs[0]
            for arc in arcs[1:]:
                bases = bases[~taken[bases + arc]]
            if len(bases):
                break
            at += WINDOW
        base[source[starts[group]]] = bases[0]
        taken[bases[0] + arcs] = True
    single = starts[sizes == 1]
    free = np.flatnonzero(~taken[number.max(initial=0):])[:len(single)] + number.max(initial=0)
    base[source[single]] = free - number[single]


def count_extended(docs: DataFrame, trie: Trie, whole: bool) -> DataFrame:
    """(lang, phrase, a): how often phrases occur that are one word longer than those of the trie.

    Their first words are a phrase of the trie, and if it is ``whole``, so are their last words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(trie)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = sent.value
        for language, texts in by_language(batches):
            numbers, words, pieces = words_and_pieces(texts)
            states = trie.accept(language, numbers, words, pieces)
            last = numbers[trie.length:].astype(np.int64)
            open_ = (states[:len(last)] > 0) & (pieces[:len(last)] == pieces[trie.length:])
            if whole:
                open_ &= states[1:len(last) + 1] > 0
            at = np.flatnonzero(open_)
            _, first, n = np.unique(states[at].astype(np.int64) << 32 | last[at], return_index=True, return_counts=True)
            parts = [words.take(pa.array(numbers[at[first] + step])) for step in range(trie.length + 1)]
            yield counted(language, pc.binary_join_element_wise(*parts, pa.scalar(" ", words.type)), n)

    return total(docs.select("lang", "text").mapInArrow(run, "lang string, phrase string, a long"))


def frequent_phrases(docs: DataFrame, least: int = LEAST, trie_phrases: int = TRIE_PHRASES) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, a, size) for all phrases that occur ``least`` times or more, and (lang, n), all words."""
    folder = run_folder(docs.sparkSession, "phrases")
    words = materialize(count_words(docs), f"{folder}/words")
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    levels = [materialize(words.filter(F.col("a") >= least), f"{folder}/frequent-1")]
    for length in range(1, LONGEST):
        tries = -(-levels[-1].count() // trie_phrases)
        longer = []
        for number in range(tries):
            own = levels[-1].filter(F.pmod(F.xxhash64("lang", "phrase"), F.lit(tries)) == number).toArrow()
            if own.num_rows:
                trie = Trie.build(*(own[c].combine_chunks() for c in ("lang", "phrase")), length)
                found = count_extended(docs, trie, tries == 1).filter(F.col("a") >= least)
                longer.append(materialize(found, f"{folder}/frequent-{length + 1}-{number}"))
        if not longer:
            break
        level = longer[0]
        for part in longer[1:]:
            level = level.union(part)
        levels.append(level)
    phrases = None
    for size, level in enumerate(levels, 1):
        level = level.withColumn("size", F.lit(size))
        phrases = level if phrases is None else phrases.union(level)
    return phrases, sizes


def cohesion(a: str, n: str, left: str, right: str) -> Column:
    """1000 times how much more often a phrase occurs than its two parts would meet by chance, rounded down.

    The counts are long columns. Products may need more than 64 bits, so they are decimals.
    """
    a, n, left, right = (f"CAST({c} AS DECIMAL(18, 0))" for c in (a, n, left, right))
    return F.expr(f"(1000 * {a} * {n}) DIV ({left} * {right})")


def some_words(count: Column) -> Column:
    """The first words of a phrase, or its last ones if ``count`` is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)


def collocations(docs: DataFrame, least: int = LEAST, reported: int = REPORTED,
                 trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``n`` all words of the language, ``l`` and ``r`` the two parts of the phrase at the cut
    where they are least bound to each other. A phrase that never occurs without a certain longer one is left out.
    """
    phrases, sizes = frequent_phrases(docs, least, trie_phrases)
    longer = phrases.filter("size > 1")
    cuts = longer.join(sizes, "lang").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    parts = cuts.withColumn("first", some_words(F.col("cut"))).withColumn(
        "rest", some_words(F.col("cut") - F.col("size")))
    count_of = lambda part, name: phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(name))
    scored = parts.join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"])
    weakest = scored.withColumn("score", cohesion("a", "n", "l", "r")).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best")).select("lang", "phrase", "best.*")
    inner = F.array(some_words(F.col("size") - 1), some_words(1 - F.col("size")))
    covered = longer.filter("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").distinct()
    kept = weakest.join(covered, ["lang", "phrase", "a"], "left_anti")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    for keys in ([F.col("lang"), part], [F.col("lang")]):  # one language may have nearly all phrases
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(
            F.col("rank") <= reported)
    return kept.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words are most bound to each other."""
    return collocations(documents(spark, data_dir))
