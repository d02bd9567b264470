import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from ratingkit.llm import bpe

PIECES = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "'s", "'", "a", "aa", "th", "e", "ing", "é", "1", "²", "-",
          "==", "́", "क", "ि", "日本", "🙂", "<|endoftext|>", "<|", "\x00"]


@pytest.fixture(scope="module")
def tokenizer_json():
    return bpe.default_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def random_texts(n: int) -> list[str]:
    draw = random.Random(3)
    return ["".join(draw.choices(PIECES, k=draw.randint(0, 40))) for _ in range(n)]


def test_ids_and_texts_equal_those_of_the_tokenizers_library(tokenizer_json, library):
    pairs = bpe.BytePairs(tokenizer_json)
    texts = random_texts(3000) + ["a" * 5000, " " * 3000 + "x", "ab" * 40 + " " + "-" * 200, ""]
    for text, ids in zip(texts, pairs.encode(texts, {})):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want, text
        assert pairs.decode(want) == library.decode(want, skip_special_tokens=False) == text


def test_both_ways_to_merge_agree(tokenizer_json):
    pairs = bpe.BytePairs(tokenizer_json)
    words = [w.encode() for w in random_texts(500) if w and len(w.encode()) <= 60]
    assert pairs.merge_short(words) == [pairs.merge(w) for w in words]


def test_greedy_guess_is_rejected_exactly_where_it_is_wrong(tokenizer_json):
    pairs = bpe.BytePairs(tokenizer_json)
    draw = random.Random(5)
    words = list({"".join(draw.choices("aehinorst", k=draw.randint(2, 9))) for _ in range(4000)})
    wrong = sum(pairs.propose(w.encode()) != pairs.merge(w.encode()) for w in words)
    assert pairs.encode_words(words)[1] == wrong > 0


def test_rows_keep_their_columns_and_nulls_have_no_tokens(spark, tokenizer_json):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, None, None), (2, "", "y"), (3, "z" * 70_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    encoded = bpe.encode(docs, tokenizer_json)
    assert encoded.columns == ["doc_id", "text", "token_ids"]
    back = bpe.decode(encoded, tokenizer_json).collect()
    assert len(back) == 5
    assert all(r["decoded"] == (r["text"] or "") for r in back)
    assert bpe.encode(docs.limit(0), tokenizer_json).count() == 0


def test_digests_of_a_table(spark, scratch, library):
    texts = {1: "Hello  world\n", 2: None, 3: "don't <|endoftext|>"}
    spark.createDataFrame([*texts.items()], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for row in bpe.token_digests(spark, scratch).collect():
        text = texts[row["doc_id"]] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == digest(",".join(map(str, ids)))
        assert row["decoded_sha256"] == digest(text)
