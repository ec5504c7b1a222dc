"""Hash the words of whole Arrow text batches with numpy, without a Python step per word.

A word is a run of bytes outside a separator set. Working on UTF-8 bytes is exact for
ASCII separators, because every byte of a non-ASCII character is 0x80 or above. Hashes
are 64 bits wide and depend only on the word's bytes, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 2 << 20
BATCH_CONF, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters and digits.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_CODES = np.random.Generator(np.random.PCG64(20240611)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


class Words(NamedTuple):
    """Words of consecutive texts: text i has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    heads: dict[int, tuple[np.ndarray, np.ndarray]]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def map_texts(docs: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``docs.mapInArrow(run, schema)``, where Python gets a few MB at a time.

    By default a batch has up to 64 MB, which Spark and Python each hold more than once for every
    running task. A size that the session sets is kept.
    """
    spark = docs.sparkSession
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, BATCH_BYTES)
    return docs.mapInArrow(run, schema)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about ``limit`` bytes of text, or one longer row."""
    ends = text_bytes(batch.column(column))[1]
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column on end, and where each text starts; null is empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray, heads: tuple[int, ...] = (), lower: bool = True) -> Words:
    """Hash every word; ``heads`` also asks for hashes of each longer word's first bytes,
    as ``(index of the word, hash)`` by length."""
    inside = ~separator[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = inside[begins]  # a text never continues the word before it
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        none = np.zeros(0, np.uint64)
        return Words(none, bounds, {n: (np.zeros(0, np.int64), none) for n in heads})
    letters = data[inside]
    at = np.cumsum(inside)[starts] - 1
    lengths = np.diff(at, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    codes = _BYTE_CODES[LOWER[letters] if lower else letters] * np.multiply.accumulate(powers)[place]
    hashes = mix(np.add.reduceat(codes, at))
    found = {}
    for n in heads:
        longer = np.flatnonzero(lengths > n)
        total = np.zeros(len(longer), np.uint64)
        for k in range(n):
            total += codes[at[longer] + k]
        found[n] = (longer, mix(total + np.uint64(n)))
    return Words(hashes, bounds, found)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's begin. A text with fewer
    words, but not none, has one shingle of all its words."""
    h, bounds, n = words.hashes, words.bounds, words.counts
    count = np.where(n >= size, n - size + 1, (n > 0).astype(n.dtype))
    out = np.zeros(int(count.sum()), np.uint64)
    ends = np.concatenate([[0], np.cumsum(count)])
    full = np.repeat(n >= size, count)
    if full.any():
        runs = chain([h[j : len(h) - size + 1 + j] for j in range(size)])
        last = np.repeat(bounds[1:], n)[: len(runs)]
        out[full] = runs[np.arange(len(runs)) + size <= last]
    for text in np.flatnonzero((n > 0) & (n < size)):
        out[ends[text]] = chain([h[i : i + 1] for i in range(bounds[text], bounds[text + 1])])[0]
    return out, ends


def chain(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of words, given word by word; order and length count."""
    total = np.full(len(parts[0]), np.uint64(len(parts)))
    for part in parts:
        total = mix(total * _STEP + part)
    return total
