import random
import re
from collections import Counter

import pytest

from ratingkit.llm import quality_rules as rules


def plain_measures(text) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [l for l in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", l)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_brute_force(spark):
    draw = random.Random(4)
    texts = [None, "", " \n\t", "a", "a b", "a b c a b c", "🙂 é|<x>", "x\x1cy z\x85\n\n x\x1cy z\x85\n", "a " * 30_000]
    texts += ["".join(draw.choices(["a ", "b ", "c", "\n", " d", "#", "É "], k=draw.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    got = {r["doc_id"]: tuple(r)[1:6] for r in rules.measure(docs).collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_policies_and_ablation_agree_with_the_rules(spark):
    good = " ".join(f"word{i}" for i in range(80))
    texts = [good, good.upper() + "!" * 40, good.replace(" ", " | "), "short", None, "same old words " * 40, good]
    entries = rules.ledger(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    rows = entries.collect()
    for version in rules.POLICIES:
        kept = {r["doc_id"]: r["kept"] for r in rules.apply_policy(entries, version).collect()}
        fails = {r["doc_id"]: {n for i, n in enumerate(rules.RULES) if r["failures"] >> i & 1
                               and n in rules.POLICIES[version]} for r in rows}
        assert kept == {i: not f for i, f in fails.items()}
        got = {r["rule"]: (r["n_failed"], r["n_only"]) for r in rules.ablation(entries, version).collect()}
        assert got == {n: (sum(n in f for f in fails.values()), sum(f == {n} for f in fails.values()))
                       for n in rules.POLICIES[version]}
    assert kept[0] and kept[6] and not any(kept[i] for i in range(1, 6))


@pytest.mark.parametrize("rows", [[], [(None, None), (None, "x"), (1, "y"), (1, "y")]])
def test_odd_rows(spark, rows):
    assert rules.ledger(spark.createDataFrame(rows, "doc_id long, text string")).count() == len(rows)
