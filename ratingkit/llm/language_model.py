"""Text scores by word n-grams with backoff, beside plain word frequencies.

The tokens are the words of a text and one end. All runs of up to three tokens
are counted over the training texts; none is cut off, so the counts grow with
the corpus. A context that was seen n times is a state whose failure arc, to the
context without its first token, has the weight m / (n + m); what is left goes
to the tokens that followed it, by their counts (Dirichlet smoothing). A text is
read once from left to right. As the count of a token's context is the count of the run
that ended just before it, the state is carried along and needs no table of its own.

Without a context, a token goes by its relative frequency and by its letters.
That part spells a text's words letter by letter, with a space after each and
one end. Its n-grams of up to five symbols are counted over all
training texts and smoothed by absolute discounting. Each context of up to
four symbols is a state. A state has an arc for every symbol that followed it
and a failure arc, weighted with its backoff, to the state of the context
without its first symbol. One traversal from left to right carries the state
and adds up log-probabilities. The probability of a word is the sum over both ways.

The 30 most frequent characters have symbols of their own; all others share
one, within which they go by their frequency. So there are at most 32**5 n-grams
of letters however large the corpus is, and their automaton can be sent to every task.

Counts of token runs have no such bound and stay distributed. Texts are taken in
blocks of some megabytes. Each block asks once for every run that it holds, however often
it does. The questions are spread by hash over ranges of equal size, where the runs are added up,
and the counts go back to the blocks that asked. Hashes travel compressed, as differences
in sorted order. Those of words have 61 bits. Those of longer runs have 20 bits more than it takes to
number all runs, so about one in a million unseen runs is taken for a seen one, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.texts import LOWER_BYTES, chunks, documents, in_fold, lower_ascii, split_words, word_codes
from ratingkit.session import materialize, run_folder

ORDER = 5
BITS = 5
SYMBOLS = 1 << BITS
END, OTHER = 0, SYMBOLS - 1
END_POINT = ord("\n")
CODE_POINTS = 0x110000
DISCOUNT = 0.75
SEGMENT = 512
WORD_SHARE = 0.5  # of the probability that goes by whole words; the rest goes by letters
CONTEXT_WEIGHTS = (1000.0, 5.0)  # m of the smoothing, for contexts of one and of two tokens
LENGTHS = 1 + len(CONTEXT_WEIGHTS)
END_WORD = np.uint64(xxhash.xxh64_intdigest(b"\n"))  # no word holds a line feed
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BITS = np.uint64(7)  # of a run's hash: twice its length, and one more while it is marked as held out
HELD_OUT_BIT = np.uint64(1)
SPARE_BITS = 20
BLOCK_BYTES = 4 << 20
RANGE_BYTES = 4 << 20  # text per range of hashes
HELD_OUT = 10
CHUNK_BYTES = 1 << 19  # letters take up to fifty times their size while they are scored


def spelled(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, and the number of each: words with a space after each, and an end.

    The end is a line feed. It is written four times, so that every text
    starts with the same context; only the first counts.
    """
    plain = [b" ".join([*(t or "").encode().translate(LOWER_BYTES).split(), b""]).decode() for t in texts]
    ends = "\n" * (ORDER - 1)
    points = np.frombuffer((ends + ends.join(plain) + ends).encode("utf-32-le"), np.uint32)
    return points, np.fromiter(map(len, plain), np.int64, len(plain)) + 1


def event_places(sizes: np.ndarray) -> np.ndarray:
    """Places in ``spelled`` of the symbols that count, text after text."""
    starts = ORDER - 1 + np.cumsum(sizes + ORDER - 2) - (sizes + ORDER - 2)
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def count_letters(docs: DataFrame) -> DataFrame:
    """(letter, n) over all texts, by code point."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CODE_POINTS, np.int64)
        for chunk in chunks(batches, max_bytes=CHUNK_BYTES):
            counts = np.bincount(spelled(chunk["text"].to_pylist())[0])
            total[:len(counts)] += counts
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["letter", "n"])

    return docs.select("text").mapInArrow(run, "letter long, n long").groupBy("letter").agg(F.sum("n").alias("n"))


def symbol_table(letters: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each code point its symbol, and its log10-probability among those with that symbol."""
    counted = letters.filter(F.col("letter") != END_POINT).orderBy(F.desc("n"), "letter").toArrow()
    points, n = counted["letter"].to_numpy(), counted["n"].to_numpy()
    symbols, share = np.full(CODE_POINTS, OTHER, np.uint8), np.ones(CODE_POINTS)
    own = points[:SYMBOLS - 2]
    symbols[own], symbols[END_POINT] = np.arange(1, len(own) + 1), END
    share[points] += n
    share /= share[symbols == OTHER].sum()
    share[symbols != OTHER] = 1
    return symbols, np.log10(share).astype(np.float32)


def count_grams(docs: DataFrame, symbols: np.ndarray) -> DataFrame:
    """(gram, n): how often each run of five symbols occurs over all texts."""
    sent = docs.sparkSession.sparkContext.broadcast(symbols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, max_bytes=CHUNK_BYTES):
            points, sizes = spelled(chunk["text"].to_pylist())
            text = sent.value[points].astype(np.int32)
            grams = text.copy()
            for back in range(1, ORDER):
                grams[back:] |= text[:-back] << BITS * back
            found, n = np.unique(grams[event_places(sizes)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["gram", "n"])

    return docs.select("text").mapInArrow(run, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


@dataclass
class Automaton:
    """States with an outgoing weight and next state for every symbol, failure arcs followed."""

    weights: np.ndarray
    following: np.ndarray
    start: int

    @classmethod
    def build(cls, grams: np.ndarray, counts: np.ndarray) -> Automaton:
        """From the counts of the longest n-grams; those of shorter ones are sums over the first symbol."""
        weights = np.full((1, SYMBOLS), -np.log10(SYMBOLS))
        following = np.zeros((1, SYMBOLS), np.int32)
        state_of = [np.zeros(1, np.int32)]  # by length of the context: its state, or -1
        for length in range(ORDER):
            short, at = np.unique(grams & (SYMBOLS ** (length + 1) - 1), return_inverse=True)
            n = np.bincount(at, counts)
            contexts, owner = np.unique(short >> BITS, return_inverse=True)
            total, kinds = np.bincount(owner, n), np.bincount(owner)
            if length == 0:
                failure, new = np.zeros(1, np.int32), np.zeros(1, np.int32)
            else:
                failure = state_of[-1][contexts & (SYMBOLS ** (length - 1) - 1)]
                new = np.arange(len(weights), len(weights) + len(contexts), dtype=np.int32)
                states = np.full(SYMBOLS ** length, -1, np.int32)
                states[contexts] = new
                state_of.append(states)
            backoff = DISCOUNT * kinds / total
            lower = 10 ** weights[failure] * backoff[:, None]
            lower[owner, short & (SYMBOLS - 1)] += (n - DISCOUNT) / total[owner]
            rows, onward = np.log10(lower), following[failure]
            weights = rows if length == 0 else np.concatenate([weights, rows])
            following = onward if length == 0 else np.concatenate([following, onward])
        for length, states in enumerate(state_of):
            contexts = np.flatnonzero(states >= 0)
            reach = contexts[:, None] << BITS | np.arange(SYMBOLS)
            for known in range(1, min(length + 1, ORDER - 1) + 1):
                to = state_of[known][reach & (SYMBOLS ** known - 1)]
                following[states[contexts]] = np.where(to >= 0, to, following[states[contexts]])
        start = next(states[0] for states in reversed(state_of) if states[0] >= 0)
        return cls(weights.astype(np.float32), following, int(start))

    def traverse(self, text: np.ndarray) -> np.ndarray:
        """The log10-probability of each symbol, given the ones before it.

        The state depends on the last four symbols alone. So the text is
        laid out in segments, each of which starts four symbols early, and
        all segments are read side by side from left to right.
        """
        warm = ORDER - 1
        lines = -(-len(text) // SEGMENT)
        padded = np.zeros(warm + lines * SEGMENT, np.uint8)
        padded[warm:warm + len(text)] = text
        columns = np.lib.stride_tricks.sliding_window_view(padded, warm + SEGMENT)[::SEGMENT].T.astype(np.int32, order="C")
        weights, following = self.weights.ravel(), self.following.ravel()
        state = np.full(lines, self.start, np.int32)
        found = np.empty((SEGMENT, lines), np.float32)
        for place, symbols in enumerate(columns):
            arc = state * SYMBOLS + symbols
            if place >= warm:
                found[place - warm] = weights[arc]
            state = following[arc]
        return found.T.ravel()[:len(text)]


def train_automaton(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, Automaton]:
    """The symbol tables and the automaton of all texts of ``docs``."""
    symbols, share = symbol_table(count_letters(docs))
    counted = count_grams(docs, symbols).toArrow()
    grams, counts = counted["gram"].to_numpy(), counted["n"].to_numpy()
    if not len(grams):
        grams, counts = np.zeros(1, np.int32), np.ones(1, np.int64)
    return symbols, share, Automaton.build(grams.astype(np.int64), counts)


def text_blocks(docs: DataFrame) -> DataFrame:
    """(block, bytes, rows): all rows of ``docs``, some megabytes of whole texts to a block, as compressed Arrow streams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for chunk in chunks(batches, max_bytes=BLOCK_BYTES):
            rows = pa.BufferOutputStream()
            with pa.ipc.new_stream(rows, chunk.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(chunk)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([chunk["text"].nbytes]), pa.array([rows.getvalue().to_pybytes()])],
                names=["block", "bytes", "rows"])
            block += 1

    return docs.select("doc_id", "held_out", "text").mapInArrow(run, "block long, bytes long, rows binary")


def block_rows(rows: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_buffer()).read_next_batch()


def token_runs(texts: pa.Array, bits: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """The number of tokens of each text, and a hash for the run of each length that ends at each token.

    An end stands before each text as well, as often as needed. Hashes of
    runs of more than one token keep their highest ``bits``.
    """
    words, found = split_words(lower_ascii(texts))
    codes, hashes = word_codes(found)
    tokens = np.insert(hashes.view(np.uint64)[codes], np.cumsum(words), END_WORD)
    runs = np.empty((LENGTHS, len(tokens)), np.uint64)
    mixed, before = tokens.copy(), tokens
    for length in range(1, LENGTHS + 1):
        kept = np.uint64((1 << 64) - (1 << 64 - bits)) if length > 1 else ~np.uint64(0)
        runs[length - 1] = mixed & kept & ~LOW_BITS | np.uint64(2 * length)
        # Every text ends with an end, so the token before its first one is an end already.
        shifted = np.roll(before, 1)
        before = shifted if length == 1 else np.where(np.roll(tokens, 1) == END_WORD, END_WORD, shifted)
        mixed = (mixed ^ mixed >> np.uint64(29)) * MULTIPLIER + before
        mixed ^= mixed >> np.uint64(32)
        mixed *= MULTIPLIER
    return words + 1, runs


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed: first the lowest byte of each, then the next, since high ones are mostly zero."""
    return zstandard.compress(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: pa.BinaryScalar) -> np.ndarray:
    lines = np.frombuffer(zstandard.decompress(data.as_buffer()), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(lines.T).view(np.uint64).ravel()


def asked_runs(blocks: DataFrame, ranges: int, bits: int) -> DataFrame:
    """(range, block, runs, n): the distinct runs of each block, and how often its training texts hold them."""
    bounds = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch["block"], batch["rows"]):
                rows = block_rows(packed)
                sizes, runs = token_runs(rows["text"], bits)
                marks = np.repeat(rows["held_out"].to_numpy(zero_copy_only=False), sizes).astype(np.uint64)
                marked = np.sort((runs | marks).ravel())
                runs = marked & ~HELD_OUT_BIT
                first = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
                asked, n = runs[first], np.add.reduceat((marked == runs).astype(np.int64), first)
                places = np.searchsorted(bounds, asked, "right") - 1
                found, cuts = np.unique(places, return_index=True)
                parts = [np.diff(part, prepend=np.uint64(0)) for part in np.split(asked, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.full(len(found), block.as_py())),
                     pa.array([*map(pack, parts)], pa.binary()), pa.array([*map(pack, np.split(n, cuts[1:]))], pa.binary())],
                    names=["range", "block", "runs", "n"])

    return blocks.select("block", "rows").mapInArrow(run, "range long, block long, runs binary, n binary")


def counted_runs(asked: DataFrame) -> DataFrame:
    """(range, block, n, total, kinds): the counts over all blocks, in the order in which each block asked.

    One row of each range also has the number of all training tokens whose
    hash is in it, and of the distinct ones.
    """

    def add_up(rows: pa.Table) -> pa.Table:
        parts = [np.cumsum(unpack(r), dtype=np.uint64) for r in rows["runs"]]
        runs, at = np.unique(np.concatenate(parts), return_inverse=True)
        n = np.bincount(at, np.concatenate([unpack(r) for r in rows["n"]])).astype(np.uint64)
        single = n[runs & LOW_BITS == 2]
        rest = [0] * (len(parts) - 1)
        answers = np.split(n[at], np.cumsum([*map(len, parts)])[:-1])
        return pa.table({"range": rows["range"], "block": rows["block"], "n": pa.array([*map(pack, answers)], pa.binary()),
                         "total": [int(single.sum()), *rest], "kinds": [int(np.count_nonzero(single)), *rest]})

    return asked.groupBy("range").applyInArrow(add_up, "range long, block long, n binary, total long, kinds long")


def letter_scores(texts: pa.Array, symbols: np.ndarray, share: np.ndarray, automaton: Automaton) -> np.ndarray:
    """The log10-probability of each token by its letters."""
    found = []
    for chunk in chunks(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), max_bytes=CHUNK_BYTES):
        points, sizes = spelled(chunk["text"].to_pylist())
        places = event_places(sizes)
        events = (automaton.traverse(symbols[points]) + share[points])[places].astype(np.float64)
        points = points[places]
        last = np.flatnonzero((points == ord(" ")) | (points == END_POINT))
        found.append(np.add.reduceat(events, np.append(0, last[:-1] + 1)))
    return np.concatenate(found)


def token_scores(counts: np.ndarray, first: np.ndarray, letters: np.ndarray, total: int, n_texts: int) -> np.ndarray:
    """The log10-probability of each token after those before it.

    ``counts`` has a row per length of a run, ``first`` tells the first token
    of each text.
    """
    with np.errstate(divide="ignore"):
        scores = np.logaddexp2(np.log2(counts[0] * (WORD_SHARE / max(total, 1))),
                               letters / np.log10(2) + np.log2(1 - WORD_SHARE))
        for shorter, seen, weight in zip(counts, counts[1:], CONTEXT_WEIGHTS):
            context = np.roll(shorter, 1)
            context[first] = n_texts
            scores = np.logaddexp2(np.log2(seen), scores + np.log2(weight)) - np.log2(context + weight)
    return scores * np.log10(2)


def score(docs: DataFrame) -> DataFrame:
    """Scores of each row of ``docs`` (doc_id, held_out, text) by what the rows that are not held out teach.

    ``score`` is the log10-probability of the text, each token after the two before it, and
    ``base_score`` the sum over words and the end of their log10 relative
    frequencies, smoothed by 0.1. ``n_known`` counts those that occur in
    training. A null text is scored as an empty one, of which only the end
    is left. Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "language-model")
    training = docs.filter("not held_out")
    n_texts = training.count()
    blocks = materialize(text_blocks(docs), f"{folder}/blocks")
    size = blocks.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    bits = min(64, SPARE_BITS + int(size).bit_length())
    counted = materialize(counted_runs(asked_runs(blocks, 1 + size // RANGE_BYTES, bits)), f"{folder}/counts")
    total, kinds = counted.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "kinds")]).first()
    sent = spark.sparkContext.broadcast(train_automaton(training))
    scale = float(np.log10(total + 0.1 * (kinds + 1)))

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        rows = block_rows(block["rows"][0])
        sizes, runs = token_runs(rows["text"], bits)
        order = np.argsort(answers["range"].to_numpy())
        n = np.concatenate([unpack(answers["n"][int(i)]) for i in order]).astype(np.float64)
        counts = n[np.unique(runs, return_inverse=True)[1].reshape(runs.shape)]
        del runs
        starts = np.cumsum(sizes) - sizes
        scores = token_scores(counts, starts, letter_scores(rows["text"], *sent.value), total, n_texts)
        return pa.table({
            "doc_id": rows["doc_id"], "held_out": rows["held_out"], "n_tokens": sizes,
            "n_known": np.add.reduceat((counts[0] > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(sizes), total),
            "base_score": np.add.reduceat(np.log10(counts[0] + 0.1), starts) - sizes * scale,
            "score": np.add.reduceat(scores, starts)})

    return (blocks.drop("bytes").groupBy("block").cogroup(counted.select("block", "range", "n").groupBy("block"))
            .applyInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                               "base_score double, score double"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document; a tenth of them is held out from training."""
    return score(documents(spark, data_dir).select("doc_id", "text", in_fold(HELD_OUT).alias("held_out")))
