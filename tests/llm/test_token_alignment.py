"""Token groups against a brute-force version that uses the tokenizers directly."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from ratingkit.llm import token_alignment
from ratingkit.llm.bpe import byte_letters

# Made up for the test: odd spacing, line ends, special names, other scripts, long words.
TEXTS = [None, "", " ", "  ", "a", "a ", " a  b\n  c\n\n d \t e", "Token alignment of two vocabularies.",
         "<|endoftext|> is <s>plain</s> text", "naïve café — 東京 👍🏽", "x" * 5000, "line\r\n line\r\n", "\n a", "  b c 　d",
         "a▁b changes", "nul \x00 \x1f end", "'s 't don't  I'll", "same words same words same words", "Token alignment of two vocabularies.",
         "word " * 40000]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def brute_force(texts, folder):
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = byte_letters()

    def second_bytes(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:-1], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    def ends(pieces):
        return np.cumsum([len(p) for p in pieces]).tolist()

    rows = []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_pieces = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_pieces = [second_bytes(i) for i in b]
        if not text or not b"".join(a_pieces) == b"".join(b_pieces) == f" {text}".encode():
            rows.append(([], [], [], ""))
            continue
        groups, links, start = [], [], (0, 0)
        a_at, b_at = {e: i for i, e in enumerate(ends(a_pieces))}, {e: i for i, e in enumerate(ends(b_pieces))}
        for end in sorted(a_at.keys() & b_at.keys()):
            stop = (a_at[end] + 1, b_at[end] + 1)
            groups.append("|".join(",".join(map(str, ids[x:y])) for ids, x, y in zip((a, b), start, stop)))
            links.append((a[a_at[end]], b[b_at[end]]))
            start = stop
        rows.append((a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for *_, links, _ in rows for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [(len(a), len(b), len(links), len(links), sum(counts[x] == best[x[1]] for x in links),
             sum(counts[x] for x in links), digest) for a, b, links, digest in rows]


@pytest.mark.parametrize("texts", [TEXTS, [None, ""], []])
def test_scores_equal_a_brute_force_version(spark, scratch, folder, texts):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = token_alignment.document_alignments(spark, scratch).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in got] == brute_force(texts, folder)


def test_groups_cover_the_same_bytes(spark, folder):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(TEXTS)], "doc_id long, text string, a_ids int, n int")
    vocabularies = token_alignment.Vocabularies.read()
    both = [e.pieces.to_pylist() for e in token_alignment.encoders(vocabularies)]
    rows = token_alignment.align(docs, vocabularies).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        cut = []
        for pieces, ids, ends in zip(both, (row.a_ids, row.b_ids), (row.a_ends, row.b_ends)):
            assert ends == [] and ids == [] or ends[-1] == len(ids)
            cut.append([b"".join(pieces[i] for i in ids[x:y]) for x, y in zip([0, *ends], ends)])
        assert cut[0] == cut[1] and b"".join(cut[0]).decode() in ("", f" {row.text}")


@pytest.mark.parametrize("steps", [1, 3, 64])
def test_merge_path_equals_a_plain_merge(steps):
    random = np.random.default_rng(1)
    for _ in range(50):
        a, b = (np.unique(random.integers(0, 60, random.integers(1, 40))) for _ in range(2))
        taken, want = [0, 0], []
        while sum(taken) < len(a) + len(b):
            want.append(tuple(taken))
            from_a = taken[1] == len(b) or taken[0] < len(a) and a[taken[0]] <= b[taken[1]]
            taken[not from_a] += 1
        assert list(zip(*(x.tolist() for x in token_alignment.merge_path(a, b, steps)))) == want


def test_words_are_encoded_in_parts_of_bounded_size(folder):
    encoders = token_alignment.encoders(token_alignment.Vocabularies.read(folder))
    asked = []
    watched = [token_alignment.Encoder(e.pieces, lambda words, e=e: asked.append(len(words)) or e.encode(words)) for e in encoders]
    text = " ".join(map(str, range(12_000)))  # made up for the test: all words differ
    found = token_alignment.Aligned.of([text], token_alignment.Words(watched))
    assert max(asked) <= 5000 and sum(asked) == 2 * 12_000
    assert len(found.ids[0]) == len(encoders[0].encode([f" {text}"])[0])
