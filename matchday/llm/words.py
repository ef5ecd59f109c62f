"""Words of whole texts as arrays of 64-bit hashes, computed on Arrow buffers with numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return. Words never cross a document. Hashes depend on the word's bytes only, so
equal words have equal hashes in every task; with 64 mixed bits, two different words
among a billion share a hash with a probability of a few in a hundred.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multipliers of the polynomial hashes of bytes in a word and of words in a sequence.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95
SLICE_BYTES = 2_000_000
LOT_BYTES = 1 << 16

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


class Words(NamedTuple):
    """Words of consecutive documents; document i has words first[i] to first[i + 1]."""

    first: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of unsigned 64-bit numbers over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1) modulo 2**64."""
    steps = np.full(max(n, 1), base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of at most ``limit`` bytes of text, or one row if it is longer."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.binary_length(batch.column(column).fill_null("")).to_numpy(), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, none of them null, and where each begins, with the end at last."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]], at - at[0]


def hash_stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counted: np.ndarray | None = None) -> np.ndarray:
    """A hash of each of the adjoining stretches of bytes; bytes not ``counted`` may only end one."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        # Some stretches at a time, because each byte of them needs several numbers.
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + LOT_BYTES, "right")))
        low, high = starts[at], ends[stop - 1]
        lengths = ends[at:stop] - starts[at:stop]
        place = np.arange(low, high) - np.repeat(starts[at:stop], lengths)
        value = data[low:high].astype(np.uint64) + np.uint64(1)
        if counted is not None:
            value *= counted[low:high]
        value *= powers(BYTE_BASE, int(lengths.max()))[place]
        hashes[at:stop] = np.add.reduceat(value, starts[at:stop] - low)
        at = stop
    return mix(hashes)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hashes of the words of every text; a null text has none. ``lower`` folds A to Z."""
    data, at = text_bytes(texts.fill_null(""))
    if not len(data):
        return Words(np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint64))
    if lower:
        data = LOWER[data]
    inside = ~SEPARATOR[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[:-1][np.diff(at) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, at).astype(np.int64)
    if not len(starts):
        return Words(first, np.zeros(0, np.uint64))
    return Words(first, hash_stretches(data, starts, np.append(starts[1:], len(data)), inside))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, by position of its first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    if length <= 8:
        for k, factor in enumerate(powers(WORD_BASE, length)):
            total += words[k : k + n] * factor
        return mix(total)
    factors = powers(WORD_BASE, len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * factors, dtype=np.uint64)])
    inverse = powers(pow(WORD_BASE, -1, 2**64), n)
    return mix((sums[length:] - sums[:n]) * inverse)
