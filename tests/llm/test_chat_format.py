import hashlib
import random

import pytest

from ratingkit.llm import chat_format as chat

# Turns and their marks below are made up for the test.
PIECES = ["[INST]", "[/INST]", " [/INST]", "<s>", "</s>", "<\\s>", "<<SYS>>", "<</SYS>>", "<", "[", "\\", "/s>", " ",
          "[ROLE]", "[TEXT]", "[/ROLE]", "ok", "é🙂", "\n", "<\\\\/s>", "INST]"]


def random_turns(seed: int, n: int) -> list[tuple[str, str]]:
    draw = random.Random(seed)
    roles = ["user", "assistant", "system", "tool", "", "[/ROLE] x", "a [TEXT] b"]
    return [(draw.choice(roles), "".join(draw.choices(PIECES, k=draw.randint(0, 8)))) for _ in range(n)]


def test_any_conversation_parses_back():
    for seed in range(1500):
        turns = random_turns(seed, 5)
        done = [chat.format_turn(*t) for t in turns]
        assert chat.parse("".join(d[0] for d in done)) == turns
        assert [chat.unescape(f[a:b]) for f, a, b in done] == [t for _, t in turns]


def test_texts_without_marks_are_left_alone():
    assert chat.format_turn("user", "a < b [1] \\ c")[0] == "[INST] a < b [1] \\ c [/INST]"
    assert chat.parse("[INST] a </s>") is None and chat.parse("x") is None and chat.parse("[INST] a") is None


def test_read_back_equals_the_source(spark):
    conversations = {i: random_turns(i, i % 7 + 1) for i in range(40)}
    rows = [(i, k, role, text, 1) for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    got = {r["conv_id"]: r for r in chat.read_back(chat.format_turns(frame)).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert len(got) == len(conversations)
    for i, turns in conversations.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        assert got[i]["n_turns"] == len(turns)
        assert got[i]["turns_sha256"] == digest("".join(f"{r}\n{t}\n" for r, t in turns))
        assert (got[i]["loss_chars"], got[i]["loss_sha256"]) == (len(learned), digest(learned))


@pytest.mark.parametrize("rows", [[], [(None, None, None, None), (1, 0, "user", "x" * 500_000), (1, 0, "user", "x"), (1, 0, "user", "x")]])
def test_odd_rows(spark, rows):
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r["n_turns"] for r in chat.read_back(chat.format_turns(frame)).collect()}
    assert got == ({None: 1, 1: 3} if rows else {})
