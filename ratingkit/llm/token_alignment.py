"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut the same bytes. Where a token of each ends at the same
place, a group ends: the smallest pieces of text that both cut into whole tokens.
Finding them means merging two sorted lists of token ends. The lists of
a chunk of texts are merged as one path of steps, and the path is cut into
pieces of equal length: a binary search along a diagonal finds where in both lists
a piece starts, so that all pieces are walked side by side. A piece knows the
ends before it only from the lists, so groups that lie across pieces
come out whole when their steps are put in order again.

A text is encoded by its words. Neither tokenizer joins a character with
a space after it, so that cutting there changes no token, and a word is
encoded once however often it comes.

Texts that are null, empty, or that either tokenizer does not give back unchanged
have no tokens. Repeated rows stay repeated, and an empty table gives an empty one.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.bpe import byte_letters, read_tokenizer
from ratingkit.llm.texts import chunks, documents
from ratingkit.session import materialize, run_folder

CHUNK_BYTES = 1 << 19
STEPS = 256
MAX_WORDS = 200_000
WORDS_AT_ONCE = 5000
SPACE = "▁"
WORD = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")  # from a space after a visible character to the next such space


def merge_path(a: np.ndarray, b: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The steps that merge two ascending lists, equal values of ``a`` first.

    Returns for each step how many of ``a`` and of ``b`` were taken before it.
    """
    total = len(a) + len(b)
    starts = np.arange(0, total, steps)
    low, high = np.maximum(starts - len(b), 0), np.minimum(starts, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        further = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(starts - middle - 1, 0, len(b) - 1)])
        low, high = np.where(further, middle + 1, low), np.where(open_ & ~further, middle, high)
    last = np.iinfo(np.int64).max
    a, b = np.append(a, last), np.append(b, last)
    at_a, at_b = low, starts - low
    from_a, from_b = np.empty((2, steps, len(starts)), np.int32)
    for step in range(steps):
        from_a[step], from_b[step] = at_a, at_b
        take_a = a[at_a] <= b[at_b]
        at_a, at_b = np.minimum(at_a + take_a, len(a) - 1), np.minimum(at_b + ~take_a, len(b) - 1)
    return from_a.T.ravel()[:total], from_b.T.ravel()[:total]


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value in both ascending lists, how many of ``a`` and of ``b`` are not above it."""
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    taken_a, taken_b = merge_path(a, b)
    both = (taken_a > 0) & (taken_b < len(b))
    both[both] = a[taken_a[both] - 1] == b[taken_b[both]]
    return taken_a[both].astype(np.int64), taken_b[both].astype(np.int64) + 1


@dataclass
class Encoder:
    """A tokenizer as the bytes of each token and a function from words to lists of ids.

    Words begin with a space.
    """

    pieces: pa.Array
    encode: Callable[[list[str]], list[list[int]]]

    def tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of the words, the number of each word's, and whether they give the word back."""
        found = self.encode(words)
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        joined = bytes(self.pieces.take(pa.array(ids)).buffers()[2] or b"")
        raw = [word.encode() for word in words]
        if joined == b"".join(raw):
            return ids, counts, np.ones(len(words), bool)
        size = np.append(0, np.cumsum(pc.binary_length(self.pieces).to_numpy()[ids], dtype=np.int64))
        ends = size[np.cumsum(np.append(0, counts))].tolist()
        return ids, counts, np.array([joined[start:end] == word for start, end, word in zip(ends, ends[1:], raw)], bool)


@functools.lru_cache(maxsize=2)
def byte_encoder(tokenizer_json: str) -> Encoder:
    """A byte-level tokenizer. Names of special tokens inside a text are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer, letters = tokenizers.Tokenizer.from_str(tokenizer_json), byte_letters()
    tokenizer.encode_special_tokens = True
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    pieces = [bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode() for name in names]
    return Encoder(pa.array(pieces, pa.binary()), lambda words: [
        e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])


@functools.lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> Encoder:
    """A sentence-piece tokenizer, which puts a space before every text itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(re.search(f"[^{SPACE}]{SPACE}", name) for name in names):
        raise ValueError("tokens that go beyond a word are not supported")
    pieces = [bytes([int(name[3:-1], 16)]) if processor.is_byte(i) else name.replace(SPACE, " ").encode()
              for i, name in enumerate(names)]
    space = [processor.piece_to_id(SPACE)]
    return Encoder(pa.array(pieces, pa.binary()), lambda words: [
        ids or space for ids in processor.encode([word[1:] for word in words], num_threads=1)])


@dataclass
class Vocabularies:
    """The files of the two tokenizers, as they are sent to the tasks."""

    byte_level: str
    sentence_piece: bytes

    @classmethod
    def read(cls, folder: str | None = None) -> Vocabularies:
        """The two vocabularies in ``folder`` (default: TOKENIZER_DIR)."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
            return cls(read_tokenizer(os.path.join(folder, "byte_bpe_50k.json")), file.read())


class Words:
    """The words met so far in a task with their tokens by each tokenizer.

    Beyond MAX_WORDS they are forgotten and start anew. New words are encoded WORDS_AT_ONCE at a time,
    since a tokenizer's own results take far more memory than the ids.
    """

    def __init__(self, encoders: list[Encoder]):
        self.encoders, self.numbers = encoders, {}
        self.tokens = [(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, bool)) for _ in encoders]

    def look_up(self, words: list[list[str]]) -> np.ndarray:
        """The number of every word, new ones encoded."""
        if len(self.numbers) > MAX_WORDS:
            self.__init__(self.encoders)
        numbers = self.numbers
        before = len(numbers)
        at = np.fromiter((numbers.setdefault(w, len(numbers)) for w in chain.from_iterable(words)), np.int64)
        new = list(islice(numbers, before, None))
        parts = [new[start:start + WORDS_AT_ONCE] for start in range(0, len(new), WORDS_AT_ONCE)]
        self.tokens = [tuple(map(np.concatenate, zip(old, *map(encoder.tokens, parts))))
                       for old, encoder in zip(self.tokens, self.encoders)]
        return at


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class Aligned:
    """Tokens of a chunk of texts, and where their groups end.

    ``ids`` and ``texts`` hold for each of the two tokenizers all tokens and the number of
    each text's; ``ends`` how many of all tokens come before the end of each group, and ``groups``
    the number of each text's groups.
    """

    ids: list[np.ndarray]
    texts: list[np.ndarray]
    ends: tuple[np.ndarray, np.ndarray]
    groups: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], known: Words) -> Aligned:
        words = [WORD.findall(f" {text}") if text else [] for text in texts]
        owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, words), np.int64, len(words)))
        at = known.look_up(words)
        changed = np.zeros(len(texts), bool)
        for _, _, whole in known.tokens:
            changed[owner[~whole[at]]] = True
        at, owner = at[~changed[owner]], owner[~changed[owner]]
        ids, counts, ends = [], [], []
        for encoder, (found, sizes, _) in zip(known.encoders, known.tokens):
            ids.append(found[ranges((np.cumsum(sizes) - sizes)[at], sizes[at])])
            counts.append(np.bincount(owner, sizes[at], len(texts)).astype(np.int64))
            ends.append(np.cumsum(pc.binary_length(encoder.pieces).to_numpy()[ids[-1]], dtype=np.int64))
        ends = common_ends(*ends)
        text_of = np.repeat(np.arange(len(texts)), counts[0])
        return cls(ids, counts, ends, np.bincount(text_of[ends[0] - 1], minlength=len(texts)))

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The two tokens that end together at the end of each group."""
        return self.ids[0][self.ends[0] - 1], self.ids[1][self.ends[1] - 1]


def encoders(vocabularies: Vocabularies) -> list[Encoder]:
    return [byte_encoder(vocabularies.byte_level), piece_encoder(vocabularies.sentence_piece)]


def align(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """All rows and columns of ``docs`` plus the tokens of the text and its groups.

    ``a_ids`` and ``b_ids`` are the tokens of a space and the text. ``a_ends`` and ``b_ends`` tell for each
    group how many of them come before its end. Columns with these names are replaced.
    """
    added = ["a_ids", "b_ids", "a_ends", "b_ends"]
    docs = docs.drop(*added)
    sent = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]).astype(np.int32)), pa.array(values.astype(np.int32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(encoders(sent.value))
        for chunk in chunks(batches, max_bytes=CHUNK_BYTES):
            found = Aligned.of(chunk["text"].to_pylist(), words)
            before = [np.repeat(np.cumsum(sizes) - sizes, found.groups) for sizes in found.texts]
            yield pa.RecordBatch.from_arrays(
                [*chunk.columns, *map(lists, found.ids, found.texts),
                 *(lists(ends - b, found.groups) for ends, b in zip(found.ends, before))],
                names=[*chunk.schema.names, *added])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{types}, " + ", ".join(f"{name} array<int>" for name in added))


def write_groups(found: Aligned, names: list[pa.Array]) -> tuple[pa.Array, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2,b3;``, in parts, and how many parts belong to each text.

    ``names`` are the ids as text with a comma, then with a bar, then with a semicolon.
    """
    sizes = [np.diff(ends, prepend=0) for ends in found.ends]
    order = [ranges(np.cumsum(sizes[0] + sizes[1]) - sizes[0] - sizes[1], sizes[0]),
             ranges(np.cumsum(sizes[0] + sizes[1]) - sizes[1], sizes[1])]
    kinds = len(names[0])
    parts = np.empty(sum(map(len, found.ids)), np.int32)
    for side, (ids, ends) in enumerate(zip(found.ids, found.ends)):
        ids = ids.copy()
        ids[ends - 1] += kinds * (side + 1)
        parts[order[side]] = ids
    return pa.concat_arrays(names).take(pa.array(parts)), found.texts[0] + found.texts[1]


def describe(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): n_a, n_b, n_groups, groups_sha256 and ``links``.

    A link stands for the two tokens that end together: the first one's id in the upper 32 bits, the second one's below.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(encoders(sent.value))
        known = max(len(encoder.pieces) for encoder in words.encoders)
        names = [pa.array([b"%d%s" % (i, mark) for i in range(known)], pa.large_binary()) for mark in (b",", b"|", b";")]
        for chunk in chunks(batches, max_bytes=CHUNK_BYTES):
            found = Aligned.of(chunk["text"].to_pylist(), words)
            a, b = found.links()
            links = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *found.groups]).astype(np.int32)),
                                             pa.array(a.astype(np.int64) << 32 | b))
            parts, sizes = write_groups(found, names)
            written = memoryview(parts.buffers()[2] or b"")
            offsets = np.frombuffer(parts.buffers()[1], np.int64)[np.cumsum([0, *sizes])]
            digests = [hashlib.sha256(written[start:end - 1]).hexdigest() if end > start else ""
                       for start, end in zip(offsets.tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [chunk["doc_id"], *map(pa.array, (*found.texts, found.groups, digests)), links],
                names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>")


def score_links(described: DataFrame) -> DataFrame:
    """``described`` with ``n_best`` and ``count_sum`` in place of ``links``, by how often each link occurs in all rows.

    One of two tokens that end together ends with the other. So there are no more different links than
    the vocabularies have bytes, however many texts there are, and their counts can be sent to every task.
    """
    table = described.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")).orderBy("link").toArrow()
    links, n = table["link"].to_numpy(), table["n"].to_numpy()
    b = links & 0xFFFFFFFF
    highest = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b, n)
    sent = described.sparkSession.sparkContext.broadcast((links, n, n == highest[b]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n, best = sent.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                at = np.searchsorted(links, part["links"].flatten().to_numpy())
                ends = np.cumsum([0, *part["links"].value_lengths().to_pylist()])
                sums = (np.diff(np.append(0, np.cumsum(x[at], dtype=np.int64))[ends]) for x in (best, n))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *map(pa.array, sums)],
                                                 names=[*part.schema.names[:-1], "n_best", "count_sum"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in described.schema if f.name != "links")
    return described.mapInArrow(run, f"{types}, n_best long, count_sum long")


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: how the tokens of the two vocabularies meet, and how usual their links are in the corpus."""
    described = materialize(describe(documents(spark, data_dir), Vocabularies.read(tokenizer_dir)),
                            f"{run_folder(spark, 'token-alignment')}/described")
    return score_links(described).select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
                                         "n_best", "count_sum", "groups_sha256")
