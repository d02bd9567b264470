"""Shared helpers for work on whole texts inside Arrow batches.

Spark hands a task its rows in Arrow batches. The operators cut a batch into
chunks of a few megabytes of text, so that the memory of a Python worker does
not depend on how many long texts meet in one batch. No text is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = ASCII_UPPER.lower()
LOWER_BYTES = bytes.maketrans(ASCII_UPPER.encode(), ASCII_LOWER.encode())


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder.

    Python workers on this machine are told where this package is, so that
    jobs also run from a source tree. On a cluster it must be installed.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of texts (doc_id, text, lang, source, n_chars)."""
    return table(spark, data_dir, "documents")


def row_key() -> Column:
    """A key for a row of texts that is never null; only rows equal in both columns share it."""
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def in_fold(modulus: int) -> Column:
    """True for the rows of the held-out fold: CRC-32 of the id in decimal, modulo ``modulus``, is 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == 0, F.lit(False))


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of the batches with about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The number of words of each text, and all words in order.

    Words are runs of anything but the ASCII white space U+0009 to U+000D
    and U+0020. A null text has none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    counts = np.bincount(row[filled.to_numpy(zero_copy_only=False)], minlength=len(texts))
    return counts, words.filter(filled)


def lower_ascii(texts: pa.Array) -> pa.Array:
    """The texts with A to Z in lower case and all else as it is."""
    return pc.ascii_lower(texts)


def word_codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each word a code, and for each code the 64-bit hash of its word."""
    coded = words.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.cast(pa.binary()).to_pylist()),
                         np.uint64, len(coded.dictionary))
    return coded.indices.to_numpy(), hashes.view(np.int64)
