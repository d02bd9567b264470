import numpy as np
import pytest

from ratingkit.llm import language_id as li


def test_text_vector_is_the_sum_of_bound_letters():
    codes, letters = li.letter_codes(), li.letter_vectors()
    row, grams, share = li.gram_shares(["Ab, c"], codes)
    got = share @ li.gram_vectors(grams, letters)
    sequence = [0, 0, 1, 2, 0, 3, 0]
    want = sum(letters[c].astype(int) * np.roll(letters[b], 1) * np.roll(letters[a], 2)
               for a, b, c in zip(sequence, sequence[1:], sequence[2:]))
    assert np.allclose(got, want / 5)


# Made up for the test: short words, letters beyond the common planes, marks at the ends.
SHORT = ["so", "No!", "", None, "la", "12", " was ", "\U00030010", "der", "so", "a", "été.", "x\n\ny"]


def test_texts_do_not_depend_on_their_neighbours():
    codes = li.letter_codes()
    alone = [dict(zip(*(x.tolist() for x in li.gram_shares([t], codes)[1:]))) for t in SHORT]
    for order in (range(len(SHORT)), reversed(range(len(SHORT))), [3, 7, 0, 4, 0, 2, 11, 5]):
        order = list(order)
        row, grams, share = li.gram_shares([SHORT[i] for i in order], codes)
        assert [dict(zip(grams[row == r].tolist(), share[row == r].tolist())) for r in range(len(order))] == [alone[i] for i in order]
    assert [bool(a) for a in alone] == [any(c.isalpha() for c in t or "") for t in SHORT]


def test_equals_a_brute_force_version(spark):
    learned = [("en", "so was the man"), ("en", "No way, sir"), ("de", "so war der Mann"), ("fr", "l'été est là"), ("fr", "la vie")]
    codes, letters = li.letter_codes(), li.letter_vectors().astype(float)

    def vector(text):
        runs = [0, 0]
        for c in [codes[ord(c)] for c in text or ""] + [0]:
            runs += [c] if c or runs[-1] else []
        grams = [letters[c] * np.roll(letters[b], 1) * np.roll(letters[a], 2) for a, b, c in zip(runs, runs[1:], runs[2:])]
        return np.mean(grams, axis=0) if grams else None

    means = {lang: np.mean([vector(t) for own, t in learned if own == lang], axis=0) for lang in ("de", "en", "fr")}
    common = np.mean(list(means.values()), axis=0)
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    docs = spark.createDataFrame(list(enumerate(SHORT)), "doc_id long, text string").coalesce(1)
    for row in li.identify(docs, spark.createDataFrame(learned, "lang string, text string")).collect():
        own = vector(SHORT[row.doc_id])
        scores = {} if own is None else {lang: cosine(own - common, mean - common) for lang, mean in means.items()}
        assert row.lang_pred == max(scores, key=scores.get, default="und")
        assert abs(row.score - max([0, *scores.values()])) < 1e-4


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = li.document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id").filter("held_out").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found)


@pytest.mark.parametrize("labels", [[], [("en", "the cat sat on the mat"), ("de", "der hund und die katze"), (None, "x"), ("xx", None)]])
def test_odd_rows(spark, labels):
    rows = [(None, None, "a"), (1, "", "b"), (2, "12 ?!", "c"), (3, "the mat", "d"), (3, "the mat", "d"), (4, "die katze " * 9000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = li.identify(docs, spark.createDataFrame(labels, "lang string, text string"))
    got = sorted((r["doc_id"] or 0, r["lang_pred"]) for r in found.collect())
    want = ["en", "en", "de"] if labels else ["und"] * 3
    assert got == [(0, "und"), (1, "und"), (2, "und"), (3, want[0]), (3, want[1]), (4, want[2])]
