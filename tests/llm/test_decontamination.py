import random

import numpy as np
import pytest

from ratingkit.llm import decontamination as dc


def plain_score(text: list, item: list) -> float:
    table = np.zeros((len(item) + 1, len(text) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (1 if a == b else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
    return table.max() / len(item)


def test_alignment_equals_the_textbook_table():
    draw = np.random.default_rng(3)
    texts = [draw.integers(1, 5, draw.integers(1, 40)) for _ in range(200)]
    items = [draw.integers(0, 5, draw.integers(1, 25)) for _ in range(200)]
    assert np.allclose(dc.align(texts, items), [plain_score([*t], [*m]) for t, m in zip(texts, items)])


def test_copies_and_edited_copies_are_found_and_clean_texts_are_not(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghij", k=6))
    common = "once upon a time there was"
    items = [(i, f"{common} " + " ".join(word() for _ in range(30))) for i in range(6)]

    def edited(text, every):
        return " ".join(word() if i % every == every - 1 else w for i, w in enumerate(text.split()))

    def around(text):
        return f"{' '.join(word() for _ in range(90))}\n{text}, {' '.join(word() for _ in range(90))}"

    docs = [(i, around(items[i % 6][1].upper())) for i in range(12)]
    docs += [(100 + i, around(edited(items[i][1], 8))) for i in range(6)]
    docs += [(200 + i, around(common)) for i in range(300)] + [(900, None), (901, "")]
    frame = spark.createDataFrame([(*d, 1.0) for d in docs], "doc_id long, text string, score double")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in dc.contaminated(frame, bench).collect()}
    assert set(got) == {(i, i % 6) for i in range(12)} | {(100 + i, i) for i in range(6)}
    assert all(got[i, i % 6] == 1 for i in range(12)) and all(0.6 <= got[100 + i, i] < 1 for i in range(6))
    kept = dc.drop_contaminated(frame, bench)
    assert kept.columns == frame.columns
    assert {r["doc_id"] for r in kept.collect()} == {*range(200, 500), 900, 901}


def test_an_edited_copy_in_many_texts_is_found_in_each(spark):
    # Made up for this test: one item with every eighth word replaced, in 50 texts, and its first words in 20 others.
    words = [f"w{i}" for i in range(36)]
    copy = " ".join("other" if i % 8 == 7 else w for i, w in enumerate(words))
    rows = [(i, f"text {i} says {copy} and ends") for i in range(50)]
    rows += [(100 + i, f"text {i} says {' '.join(words[i:i + 5])} and ends") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert sorted(r["doc_id"] for r in dc.contaminated(docs, bench).collect()) == [*range(50)]


@pytest.mark.parametrize("items", [[], [(None, None), (1, "too short"), (1, ""), (2, "a b c d e f g"), (2, "a b c d e f g")]])
def test_odd_rows(spark, items):
    rows = [(None, "x A b, c d e f g y"), (None, None), (3, "a b c d e f g"), (3, "a b c d e f g"), (4, "q " * 60_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = [(r["doc_id"], r["item_id"], r["score"]) for r in dc.contaminated(docs, bench).collect()]
    assert sorted(got, key=str) == ([(3, 2, 1.0), (None, 2, 1.0)] if items else [])
    assert dc.drop_contaminated(docs, bench).count() == (2 if items else 5)
    assert dc.contaminated(docs.limit(0), bench).count() == 0
