"""Byte-pair encoding that guesses tokens first and merges only where the guess fails.

A text is cut into pre-tokens by the tokenizer's pattern. For each distinct
pre-token, greedy longest match proposes tokens. Such a proposal is the right
encoding exactly when no merge would have crossed the border of any two
adjacent tokens, and that is checked for all pairs of a chunk at once. Only
pre-tokens with a failing pair go through the ordered merges.

The check holds for vocabularies made by training: every token has one merge,
and a merge comes after those of its parts. It is made sure of when the file is
loaded; for any other vocabulary every pre-token is merged in order.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.texts import chunks, documents

PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NEVER = np.iinfo(np.int64).max
SHORT_WORD = 64
MAX_KNOWN = 400_000
CHUNK_BYTES = 4 << 20


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """A byte-level BPE vocabulary with its merges, ready to encode and decode."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        before = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"] \
                or not before["use_regex"]:
            raise ValueError("only byte-level BPE without normalizer or prefix space is supported")
        letters = byte_letters()
        plain = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if all(c in letters for c in token)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that strip or need word borders are not supported")
        self.size = 1 + max([*plain.values(), *self.special.values()])
        self.pieces = [b""] * self.size
        for piece, i in chain(plain.items(), ((t.encode(), i) for t, i in self.special.items())):
            self.pieces[i] = piece
        self.ids = {p: i for p, i in plain.items() if p.decode("utf-8", "replace") not in self.special}
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None

        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        to_bytes = lambda token: bytes(letters[c] for c in token)
        left = np.array([self.ids[to_bytes(a)] for a, _ in pairs], np.int64)
        right = np.array([self.ids[to_bytes(b)] for _, b in pairs], np.int64)
        made = np.array([self.ids[to_bytes(a + b)] for a, b in pairs], np.int64)
        ranks = np.arange(len(pairs))
        self.merges = {(a, b): (r, m) for a, b, r, m in
                       zip(left.tolist(), right.tolist(), ranks.tolist(), made.tolist())}
        self.left, self.right = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        self.made_at = np.full(self.size, -1, np.int64)
        self.left[made], self.right[made], self.made_at[made] = left, right, ranks
        self.products = made
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        order = np.argsort(left * self.size + right)
        self.pair_keys, self.pair_ranks = (left * self.size + right)[order], ranks[order]
        self.ordered = bool(len(np.unique(made)) == len(made)
                            and (np.maximum(self.made_at[left], self.made_at[right]) < ranks).all())
        # A token that its own letters do not lead to must not be proposed.
        reached = self.compatible(left, right, ranks)
        lost = set(made[~reached].tolist())
        self.proposals = {p: i for p, i in self.ids.items() if i not in lost}
        self.reach: dict[bytes, int] = {}  # the longest token that starts with these three bytes
        for piece in self.proposals:
            self.reach[piece[:3]] = max(len(piece), self.reach.get(piece[:3], 2))

    def pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether no merge joins the end of token ``a`` with the start of ``b`` before ``until``.

        Walks back through the merges that made the two tokens. At each
        step the pieces that touch at the border stay there until the next
        merge of either side takes them in; a merge of the two with a lower
        rank would have come first. Of equal merges the left one goes first.
        """
        fits = np.ones(len(a), bool)
        at = np.arange(len(a))
        a, b = a.copy(), b.copy()
        a_until = np.broadcast_to(np.asarray(until, np.int64), len(a)).copy()
        b_until = a_until.copy()
        top = True
        while len(at):
            rank = self.pair_rank(a, b)
            crossed = (rank < a_until) & ((rank < b_until) if top else (rank <= b_until))
            crossed &= rank != NEVER
            fits[at[crossed]] = False
            a_made, b_made = self.made_at[a], self.made_at[b]
            go = ~crossed & (np.maximum(a_made, b_made) >= 0)
            back_a = a_made > b_made
            a_until, b_until = np.where(back_a, a_made, a_until), np.where(back_a, b_until, b_made)
            a, b = np.where(back_a, self.right[a], a), np.where(back_a, b, self.left[b])
            at, a, b, a_until, b_until = at[go], a[go], b[go], a_until[go], b_until[go]
            top = False
        return fits

    def propose(self, word: bytes) -> list[int]:
        """Tokens by greedy longest match."""
        get, reach, found, start, size = self.proposals.get, self.reach.get, [], 0, len(word)
        while start < size:
            end = start + reach(word[start:start + 3], 2)
            if end > size:
                end = size
            while (token := get(word[start:end])) is None:
                end -= 1
            found.append(token)
            start = end
        return found

    def merge(self, word: bytes) -> list[int]:
        """Tokens by the merges in their order, the leftmost of equal ones first."""
        tokens = [self.ids[word[i:i + 1]] for i in range(len(word))]
        following = [*range(1, len(tokens)), -1]
        previous = [*range(-1, len(tokens) - 1)]
        merges, heap = self.merges, []
        for i, pair in enumerate(zip(tokens, tokens[1:])):
            if pair in merges:
                heap.append((merges[pair][0], i, pair))
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = following[i]
            if j < 0 or (tokens[i], tokens[j]) != pair:
                continue
            tokens[i], tokens[j] = merges[pair][1], -1
            following[i] = k = following[j]
            following[j] = -1
            if k >= 0:
                previous[k] = i
                if (new := (tokens[i], tokens[k])) in merges:
                    heapq.heappush(heap, (merges[new][0], i, new))
            if (h := previous[i]) >= 0 and (new := (tokens[h], tokens[i])) in merges:
                heapq.heappush(heap, (merges[new][0], h, new))
        return [t for t in tokens if t >= 0]

    def merge_short(self, words: list[bytes]) -> list[list[int]]:
        """As ``merge``, for many short words at once: each step does the next merge of every word."""
        done: list[list[int]] = [[]] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), sizes)
        tokens = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.full(len(tokens), NEVER)
        inside = np.flatnonzero(word[1:] == word[:-1])
        ranks[inside] = self.pair_rank(tokens[inside], tokens[inside + 1])
        while len(tokens):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            least = np.minimum.reduceat(ranks, starts)
            if (least == NEVER).any():
                over = np.repeat(least == NEVER, sizes)
                ready = tokens[over].tolist()
                ends = np.cumsum(sizes[least == NEVER]).tolist()
                for w, a, b in zip(word[starts[least == NEVER]].tolist(), [0, *ends], ends):
                    done[w] = ready[a:b]
                word, tokens, ranks = word[~over], tokens[~over], ranks[~over]
                continue
            lowest = np.flatnonzero(ranks == np.repeat(least, sizes))
            at = lowest[np.flatnonzero(np.diff(word[lowest], prepend=-1))]
            tokens[at] = self.products[ranks[at]]
            keep = np.ones(len(tokens), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            word, tokens, ranks = word[keep], tokens[keep], ranks[keep]
            for i in (at, at[at > 0] - 1):
                after = np.minimum(i + 1, len(word) - 1)
                joined = (after > i) & (word[after] == word[i])
                ranks[i] = np.where(joined, self.pair_rank(tokens[i], tokens[after]), NEVER)
        return done

    def encode_words(self, words: list[str]) -> tuple[list[list[int]], int]:
        """The tokens of each word, and how many words had to be merged in order."""
        raw = [w.encode() for w in words]
        if not self.ordered:
            return [self.merge(w) for w in raw], len(raw)
        found = [self.propose(w) for w in raw]
        flat = np.fromiter(chain.from_iterable(found), np.int64)
        owner = np.repeat(np.arange(len(found)), np.fromiter(map(len, found), np.int64, len(found)))
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        keys, of = np.unique(flat[inside] * self.size + flat[inside + 1], return_inverse=True)
        fits = self.compatible(keys // self.size, keys % self.size)
        failing = np.unique(owner[inside[~fits[of]]]).tolist()
        short = [i for i in failing if len(raw[i]) <= SHORT_WORD]
        for i, tokens in zip(short, self.merge_short([raw[i] for i in short])):
            found[i] = tokens
        for i in failing:
            if len(raw[i]) > SHORT_WORD:
                found[i] = self.merge(raw[i])
        return found, len(failing)

    def pre_tokens(self, text: str) -> list[str]:
        if self.special_pattern is None or not self.special_pattern.search(text):
            return PRE_TOKEN.findall(text)
        return [t for part in self.special_pattern.split(text)
                for t in ([part] if part in self.special else PRE_TOKEN.findall(part))]

    def encode(self, texts: list[str], known: dict[str, bytes]) -> list[np.ndarray]:
        """The token ids of each text. ``known`` keeps the tokens of words between calls, 4 bytes each.

        Beyond MAX_KNOWN words, only those of these texts are kept.
        """
        cut = [self.pre_tokens(t) for t in texts]
        words = set(chain.from_iterable(cut))
        new = list(words - known.keys())
        tokens = self.encode_words(new)[0]
        ids = np.fromiter(chain.from_iterable(tokens), np.int32).tobytes()
        ends = (4 * np.cumsum([0, *map(len, tokens)])).tolist()
        known.update((w, ids[a:b]) for w, a, b in zip(new, ends, ends[1:]))
        known.update((t, np.int32(i).tobytes()) for t, i in self.special.items())
        if len(known) > MAX_KNOWN:
            for word in known.keys() - words - self.special.keys():
                del known[word]
        look = known.__getitem__
        return [np.frombuffer(b"".join(map(look, words)), np.int32) for words in cut]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def _loaded(tokenizer_json: str) -> BytePairs:
    return BytePairs(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file. It is sent to the tasks, so they need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """All rows and columns of ``docs`` plus ``token_ids``, the tokens of the whole text.

    A null or empty text has no tokens. Columns of ``docs`` named
    ``token_ids`` are replaced. Rows are encoded where they are, without a
    shuffle, and repeated rows stay repeated.
    """
    docs = docs.drop("token_ids")
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, known = _loaded(sent.value), {}
        for chunk in chunks(batches, max_bytes=CHUNK_BYTES):
            ids = pairs.encode([t or "" for t in chunk["text"].to_pylist()], known)
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([*chunk.columns, column],
                                             names=[*chunk.schema.names, "token_ids"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{types}, token_ids array<int>")


def decode(encoded: DataFrame, tokenizer_json: str, into: str = "decoded") -> DataFrame:
    """``encoded`` with the text that ``token_ids`` stand for in column ``into``.

    Bytes that are no valid UTF-8 become U+FFFD. Null ids give an empty text.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _loaded(sent.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [pairs.decode(ids.values.to_numpy().tolist() if ids.is_valid else [])
                         for ids in part["token_ids"]]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*part.schema.names, into])

    encoded = encoded.drop(into)
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{types}, `{into}` string")


def default_tokenizer(folder: str | None = None) -> str:
    """The byte-level vocabulary of 50,257 tokens in ``folder`` (default: TOKENIZER_DIR)."""
    return read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of tokens, digest of their ids, digest of the text decoded from them."""
    tokenizer = default_tokenizer(tokenizer_dir)
    encoded = encode(documents(spark, data_dir).select("doc_id", "text"), tokenizer).drop("text")
    return decode(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
