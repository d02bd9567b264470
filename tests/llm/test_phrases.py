"""Phrases against counting all runs of words one by one."""

import re
from collections import Counter

import numpy as np
import pytest

from ratingkit.llm import phrases

# Made up for the test: odd blanks, marks, capitals, other letters.
ODD = [("en", None), (None, ""), ("en", "a b, a b; A B! a\tb\na b  a b a ."), (None, "É b É b é b"), ("fr", "a a a a a a a a"),
       ("en", ",,, ..."), ("en", "x")]


def brute_force(rows, least, reported):
    n, f = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if a >= least and len(p) > 2}
    result = {}
    for (lang, *words), a in found.items():
        score, _, left, right = min((1000 * a * n[lang] // (f[lang, *words[:k]] * f[lang, *words[k:]]), k,
                                     f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words)))
        inside = any(p[0] == lang and len(p) > len(words) + 1 and f[p] >= a and
                     any(list(p[i:i + len(words)]) == words for i in range(1, len(p))) for p in found)
        if not inside:
            result.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, n[lang], -score) for lang, best in result.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:reported], 1))


@pytest.mark.parametrize("trie_phrases", [1_000_000, 7])
def test_equals_brute_force(spark, trie_phrases):
    random = np.random.default_rng(5)
    words = "the of a cat dog sat New York city is big é".split()
    rows = ODD + [(["en", "fr", None][i % 3], "".join(random.choice(words) + random.choice([" ", " ", " ", ", ", "\n"])
                                                    for _ in range(60)) + "the big cat sat.") for i in range(60)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, a int").repartition(3)
    got = phrases.collocations(docs, 4, 25, trie_phrases).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 4, 25)


@pytest.mark.parametrize("rows", [[], ODD])
def test_without_frequent_phrases(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert phrases.collocations(docs, 100).collect() == []


def test_cohesion_is_exact_beyond_64_bits(spark):
    rows = [(10 ** 13 + 7, 10 ** 15 + 3, 10 ** 13 + 9, 10 ** 13 + 11), (100, 7, 3, 900), (5, 10 ** 16, 50, 5)]
    got = spark.createDataFrame(rows, "a long, n long, l long, r long").select(phrases.cohesion("a", "n", "l", "r")).collect()
    assert [row[0] for row in got] == [1000 * a * n // (left * right) for a, n, left, right in rows]
