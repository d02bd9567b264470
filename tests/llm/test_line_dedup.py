import random
import re

import pytest

from ratingkit.llm import line_dedup


def plain_dedup(rows: list[tuple], min_words: int) -> dict:
    """Deletes every window whose first equal occurrence is elsewhere, by looking at all runs of lines."""
    first, gone, texts = {}, {}, {}
    for i, text in sorted(rows):
        lines = text.split("\n")
        filled = [(n, l, len(re.findall(line_dedup.WORD, l))) for n, l in enumerate(lines) if re.search(line_dedup.WORD, l)]
        texts[i], gone[i] = lines, set()
        for a in range(len(filled)):
            for b in range(a, len(filled)):
                run = filled[a:b + 1]
                words = sum(w for _, _, w in run)
                if words < min_words or min(words - run[0][2], words - run[-1][2]) >= min_words:
                    continue
                place = (i, run[0][0], run[-1][0])
                origin = first.setdefault(tuple(l for _, l, _ in run), place)
                if origin[0] != i or place[1] > origin[2]:
                    gone[i].update(n for n, _, _ in run)
    return {i: "\n".join(l for n, l in enumerate(lines) if n not in gone[i]) for i, lines in texts.items()}


@pytest.mark.parametrize("seed,min_words", [(1, 1), (2, 3), (3, 5), (4, 8)])
def test_result_equals_brute_force(spark, seed, min_words):
    draw = random.Random(seed)
    lines = ["a", "b b", "c c c", "d d d d", "", " ", "e f g h i j"]
    rows = [(i, "\n".join(draw.choices(lines, k=draw.randint(1, 9)))) for i in range(60)]
    got = line_dedup.delete_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"), min_words)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == plain_dedup(rows, min_words)


def test_long_shared_passages_go_and_short_ones_stay(spark):
    passage = "\n".join(" ".join(f"p{i}w{j}" for j in range(11)) for i in range(5))
    single = " ".join(f"s{j}" for j in range(55))
    short = " ".join(f"short{j}" for j in range(40))
    rows = [(i, f"own{i} start\n{passage}\nown{i} middle\n{single}\nown{i} then\n{short}\nown{i} end", "x") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.delete_repeated_runs(docs).collect()}
    assert got[0] == rows[0][1]
    assert all(got[i] == f"own{i} start\nown{i} middle\nown{i} then\n{short}\nown{i} end" for i in (1, 2, 3))


def test_odd_rows_and_columns(spark):
    long_line = "w " * 60
    rows = [(None, None, 1), (None, long_line, 2), (1, long_line, 3), (1, long_line, 3), (2, "", 4), (3, "x\n" * 20_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines int")
    got = line_dedup.delete_repeated_runs(docs)
    assert got.columns == docs.columns
    texts = {(r["doc_id"], r["lines"]): r["text"] for r in got.collect()}
    assert texts[None, 1] is None and texts[None, 2] == long_line and texts[1, 3] == "" and texts[2, 4] == ""
    assert texts[3, 5] == "\n".join(["x"] * 50 + [""])
    assert got.count() == 6
    assert line_dedup.delete_repeated_runs(docs.limit(0)).count() == 0
