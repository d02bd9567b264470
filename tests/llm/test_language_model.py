import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ratingkit.llm import language_model as lm


def plain_words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_model(texts: list[str]):
    """log10-probability of a letter after a context, straight from the definition."""
    counts = [Counter() for _ in range(lm.ORDER)]
    for text in texts:
        letters = "\n" * (lm.ORDER - 1) + "".join(w + " " for w in plain_words(text)) + "\n"
        for i in range(lm.ORDER - 1, len(letters)):
            for n in range(lm.ORDER):
                counts[n][letters[i - n:i], letters[i]] += 1

    def probability(context: str, letter: str) -> float:
        lower = 1 / lm.SYMBOLS if not context else probability(context[1:], letter)
        after = {c: n for (h, c), n in counts[len(context)].items() if h == context}
        if not after:
            return lower
        total = sum(after.values())
        return max(after.get(letter, 0) - lm.DISCOUNT, 0) / total + lm.DISCOUNT * len(after) / total * lower

    return probability


def plain_contexts(texts: list[str]):
    """Probability of a token after two others, from the one it has without them, straight from the definition."""
    after = {}
    for text in texts:
        tokens = ["\n", "\n", *plain_words(text), "\n"]
        for i in range(2, len(tokens)):
            for n in (1, 2):
                after.setdefault(tuple(tokens[i - n:i]), Counter())[tokens[i]] += 1

    def probability(context: tuple, token: str, lower: float) -> float:
        for n, weight in zip((1, 2), lm.CONTEXT_WEIGHTS):
            seen = after.get(context[-n:], Counter())
            lower = (seen[token] + weight * lower) / (sum(seen.values()) + weight)
        return lower

    return probability


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    words = ["the", "cat", "sat", "On", "mat", "É", "x1", "aa", "b"]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 12))) for _ in range(60)]
    return [*enumerate([*texts, None, " \n", "the  CAT\nzebra", "é" * 1500])]


@pytest.mark.parametrize("block_bytes,range_bytes", [(lm.BLOCK_BYTES, lm.RANGE_BYTES), (100, 150)])
def test_scores_equal_brute_force(spark, rows, monkeypatch, block_bytes, range_bytes):
    monkeypatch.setattr(lm, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lm, "RANGE_BYTES", range_bytes)
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in rows}
    train = [t for i, t in rows if not held_out[i]]
    counts = Counter(w for t in train for w in [*plain_words(t), "\n"])
    total = sum(counts.values())
    one = lambda w: math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1)))
    probability, in_context = plain_model(train), plain_contexts(train)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("held_out", lm.in_fold(10))
    got = {r["doc_id"]: r for r in lm.score(docs).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        tokens = [*plain_words(text), "\n"]
        r = got[i]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held_out[i], len(tokens), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in tokens)
        assert r["base_score"] == pytest.approx(sum(map(one, tokens)))
        seen = {c for t in train for c in "".join(plain_words(t))}
        if set("".join(plain_words(text))) <= seen:
            before, want = "\n" * (lm.ORDER - 1), 0.0
            for place, token in enumerate(tokens):
                by_letters = 1.0
                for letter in token if token == "\n" else token + " ":
                    by_letters *= probability(before[1 - lm.ORDER:], letter)
                    before += letter
                alone = lm.WORD_SHARE * counts[token] / total + (1 - lm.WORD_SHARE) * by_letters
                want += math.log10(in_context(("\n", "\n", *tokens)[place:place + 2], token, alone))
            assert r["score"] == pytest.approx(want, rel=1e-5)


def test_the_order_of_words_counts(spark):
    # Words with the same last letters, so that letters across a word border tell nothing.
    words = ["kindness", "darkness", "illness", "fitness", "weakness", "sadness", "boldness", "madness"]
    mixed_up = [words[i] for i in (0, 3, 6, 1, 4, 2, 5, 7)]
    train = [(2 + i, " ".join(words), False) for i in range(20)]
    docs = spark.createDataFrame([(0, " ".join(words), True), (1, " ".join(mixed_up), True), *train],
                                 "doc_id long, text string, held_out boolean")
    got = {r["doc_id"]: r["score"] for r in lm.score(docs).collect()}
    assert got[0] > got[1] + 3


def test_probabilities_of_each_state_sum_to_one():
    draw = np.random.default_rng(7)
    grams, counts = np.unique(draw.integers(0, 32, (500, 5)) ** 2 // 32 @ (32 ** np.arange(5)), return_counts=True)
    automaton = lm.Automaton.build(grams, counts)
    assert np.allclose((10.0 ** automaton.weights).sum(1), 1, atol=1e-4)


def test_held_out_texts_are_likelier_after_texts_of_their_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("held_out", lm.in_fold(10))
    english, training = docs.filter("lang = 'en' and held_out"), docs.filter("not held_out")
    total = lambda lang: (lm.score(english.union(training.filter(f"lang = '{lang}'"))).filter("held_out")
                          .groupBy().sum("score").first()[0])
    assert total("en") > 0.8 * total("de")


@pytest.mark.parametrize("rows", [[], [(None, None), (None, "a b"), (0, "a"), (0, "a")]])
def test_odd_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("held_out", lm.in_fold(10))
    scored = lm.score(docs).collect()
    assert len(scored) == len(rows) and all(r["score"] <= 0 and r["base_score"] <= 0 for r in scored)
