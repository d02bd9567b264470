"""Chat turns as training text that parses back to the same turns.

A turn is written between two marks that name its role. The text is read back
with a deterministic parser. If it does not return the same turn, because the
text holds a mark itself, marks inside the text are escaped and the turn is
written again. A conversation is the concatenation of its turns, so each turn
can be formatted on its own, however long the conversation is.

Grammar::

    conversation = { turn }
    turn  = "[INST] " text " [/INST]"  |  "<s> " text " </s>"  |  "<<SYS>> " text " <</SYS>>"
          | "[ROLE] " role " [TEXT] " text " [/ROLE]"
    text  = any characters without a mark; "[" or "<" and n + 1 backslashes before the rest of
            a mark stand for the same with n backslashes
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.texts import chunks

MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s> ", " </s>"), "system": ("<<SYS>> ", " <</SYS>>")}
OTHER = ("[ROLE] ", " [TEXT] ", " [/ROLE]")
LEARNED = "assistant"
_REST = r"/?INST\]|/?s>|</?SYS>>|/?ROLE\]|TEXT\]"
MARK = re.compile(rf"[\[<](?:{_REST})")
ESCAPABLE = re.compile(rf"([\[<]\\*)(?={_REST})")
ESCAPED = re.compile(rf"([\[<]\\*)\\(?={_REST})")


def escape(text: str) -> str:
    return ESCAPABLE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def write_turn(role: str, text: str) -> tuple[str, int]:
    """One turn between its marks, and where its text starts."""
    before, after = MARKS.get(role) or (f"{OTHER[0]}{role}{OTHER[1]}", OTHER[2])
    return f"{before}{text}{after}", len(before)


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The turns (role, text) of a formatted conversation, or None if it breaks the grammar."""
    turns, place, marks = [], 0, MARK.finditer(formatted)
    role_of = {before.strip(): role for role, (before, _) in MARKS.items()}

    def until(mark: str) -> str | None:
        """The text up to the next mark, which must be this one."""
        nonlocal place
        start, found = place, next(marks, None)
        end = found.start() - 1 if found else -1
        if end < start or not formatted.startswith(mark, end):
            return None
        place = end + len(mark)
        return unescape(formatted[start:end])

    while place < len(formatted):
        found = next(marks, None)
        if not found or found.start() != place or formatted[found.end():found.end() + 1] != " ":
            return None
        place = found.end() + 1
        role = role_of.get(found[0])
        if role is None:
            if found[0] != OTHER[0].strip() or (role := until(OTHER[1])) is None or role in MARKS:
                return None
            text = until(OTHER[2])
        else:
            text = until(MARKS[role][1])
        if text is None:
            return None
        turns.append((role, text))
    return turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """One formatted turn that parses back to itself, and where its text starts and ends."""
    written_role, written_text = role, text
    while True:
        formatted, start = write_turn(written_role, written_text)
        if parse(formatted) == [(role, text)]:
            return formatted, start, start + len(written_text)
        if written_text != text:
            raise ValueError(f"turn of role {role!r} cannot be written reversibly")
        written_role, written_text = role if role in MARKS else escape(role), escape(text)
        if (written_role, written_text) == (role, text):
            raise ValueError(f"turn of role {role!r} cannot be written reversibly")


def format_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, formatted, loss_start, loss_end) for each row (conv_id, turn, role, text).

    The loss span, in characters of ``formatted``, holds the text of an
    assistant's turn; it is null for all others. A null text or role is an
    empty one. Repeated rows stay repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            roles = [r or "" for r in chunk["role"].to_pylist()]
            done = [format_turn(r, t or "") for r, t in zip(roles, chunk["text"].to_pylist())]
            spans = [d[1:] if r == LEARNED else (None, None) for r, d in zip(roles, done)]
            yield pa.RecordBatch.from_arrays(
                [chunk["conv_id"], chunk["turn"], pa.array([d[0] for d in done], pa.string()),
                 *(pa.array([s[i] for s in spans], pa.int64()) for i in (0, 1))],
                names=["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    return turns.select("conv_id", "turn", "role", "text").mapInArrow(
        run, "conv_id long, turn long, formatted string, loss_start long, loss_end long")


class _Reader:
    """What is read back from one conversation, turn after turn, in constant memory."""

    def __init__(self):
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def read(self, parts: list[str], spans: list[tuple[int | None, int | None]]) -> None:
        turns = parse("".join(parts))
        if turns is None or len(turns) != len(parts):
            raise ValueError("a formatted conversation does not parse")
        self.n_turns += len(turns)
        self.formatted_chars += sum(map(len, parts))
        self.turns.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        for part, (start, end) in zip(parts, spans):
            if start is not None:
                learned = unescape(part[start:end])
                self.loss_chars += len(learned)
                self.loss.update(learned.encode())


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation with digests of its turns and of the text under the loss mask.

    Everything is recovered from the formatted text. Turns come in order of
    ``turn`` (null first), equal ones in order of their text. A digest needs
    the turns of a conversation in order, so they pass through one task, as
    a stream that is never held as a whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, reader = None, None

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in (
                (current, pa.int64()), (reader.n_turns, pa.int64()), (reader.turns.hexdigest(), pa.string()),
                (reader.loss_chars, pa.int64()), (reader.loss.hexdigest(), pa.string()),
                (reader.formatted_chars, pa.int64()))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        for chunk in chunks(batches, "formatted"):
            ids, parts = chunk["conv_id"].to_pylist(), chunk["formatted"].to_pylist()
            spans = [*zip(chunk["loss_start"].to_pylist(), chunk["loss_end"].to_pylist())]
            start = 0
            for i in range(1, len(ids) + 1):
                if i == len(ids) or ids[i] != ids[start]:
                    if reader is None or ids[start] != current:
                        if reader is not None:
                            yield result()
                        current, reader = ids[start], _Reader()
                    reader.read(parts[start:i], spans[start:i])
                    start = i
        if reader is not None:
            yield result()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "formatted")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long")
