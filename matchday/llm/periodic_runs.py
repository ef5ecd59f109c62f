"""Stretches of a text that repeat with a period, such as looped sentences or pasted blocks.

A run is a stretch of words with a smallest period q (words q apart are equal), at least two
periods and LEAST words long, that no neighbouring word continues. Each run contains an aligned
block of words that occurs again one period further on. So the search goes through block lengths
1, 2, 4, ... times the smallest, each with its own range of distances: the sum of squared
differences between a block and every place of the window behind it is zero where the block
occurs again. Long blocks get these sums by convolution, with number-theoretic transforms that
are exact in whole numbers; for short ones, comparing words is the same and faster. Every block
found again gives a distance, and extending it to both sides gives the run.

Words are compared by 64-bit hashes. A null text counts as empty and has no runs. Repeated rows
give one row each. A text of any length is searched as a whole; one may have up to 2 ** 27 words,
which is more than fits into a column. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchday.llm.words import slices, split_words

LEAST = 12
#: Blocks of at least this many words are searched by transforms.
TRANSFORMED = 128
#: Whole numbers modulo this prime have roots of one of all orders up to 2 ** 27.
PRIME = 15 * 2**27 + 1
GENERATOR = 31
LOT = 1 << 16


def reduced(x: np.ndarray) -> np.ndarray:
    """x modulo PRIME; dividing by a fixed number is faster than taking the remainder."""
    whole = x // np.uint64(PRIME)
    whole *= np.uint64(PRIME)
    return np.subtract(x, whole, out=whole)


@lru_cache(maxsize=64)
def root_powers(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of one of order 2 * half."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    found = np.ones(1, np.uint64)
    while len(found) < half:
        found = np.concatenate([found, reduced(found * np.uint64(pow(root, len(found), PRIME)))])
    return found


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.empty_like(pairs)
        rows[:, :, 0] = reduced(a + b)
        rows[:, :, 1] = reduced((a + np.uint64(PRIME) - b) * root_powers(half, False))
        half //= 2
    return rows.reshape(len(rows), -1)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms, in bit-reversed order, are given."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], reduced(pairs[:, :, 1] * root_powers(half, True))
        rows = np.empty_like(pairs)
        rows[:, :, 0] = reduced(a + b)
        rows[:, :, 1] = reduced(a + np.uint64(PRIME) - b)
        half *= 2
    return reduced(rows.reshape(len(rows), -1) * np.uint64(pow(size, -1, PRIME)))


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each row and each place in its window, the sum of squared differences between the
    block and the window from there on, modulo PRIME. Numbers must be below 2 ** 31."""
    length, places = blocks.shape[1], windows.shape[1] - blocks.shape[1] + 1
    size = 1 << (windows.shape[1] - 1).bit_length()
    pad = lambda x: np.pad(x.astype(np.uint64), ((0, 0), (0, size - x.shape[1])))
    products = reduced(transform(pad(blocks[:, ::-1])) * transform(pad(windows)))
    products = transform_back(products)[:, length - 1 : length - 1 + places]
    squares = np.cumsum(np.pad(reduced(windows.astype(np.uint64) ** 2), ((0, 0), (1, 0))), 1)
    own = reduced(reduced(blocks.astype(np.uint64) ** 2).sum(1))
    both = reduced(squares[:, length:] - squares[:, :-length]) + own[:, None]
    return reduced(both + np.uint64(2 * PRIME) - np.uint64(2) * products)


class Runs:
    """Finds the runs of consecutive documents; ``first`` has the place of each one's first word."""

    def __init__(self, words: np.ndarray, first: np.ndarray):
        self.words = np.unique(words, return_inverse=True)[1]
        self.low = np.repeat(first[:-1], np.diff(first))
        self.high = np.repeat(first[1:], np.diff(first))
        self.found: dict[tuple[int, int], int] = {}
        # For each word, the end and period of the longest run from there on.
        self.known_end = np.zeros(len(words), np.int64)
        self.known_period = np.ones(len(words), np.int64)

    def search(self) -> list[tuple[int, int, int]]:
        """start, end and smallest period of all runs, in order."""
        longest = int((self.high - self.low).max(initial=0))
        block, near = 2, 1
        while 2 * near <= longest:
            far = 4 * block - 2
            if block < TRANSFORMED:
                for distance in range(near, min(far, longest // 2) + 1):
                    self.extend_all(block, *self.compared(block, distance))
            else:
                for at, distances in self.transformed(block, near):
                    self.extend_all(block, at, distances)
            block, near = 2 * block, far + 1
        return sorted((start, end, period) for (start, end), period in self.found.items())

    def compared(self, block: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Aligned blocks that occur again at a distance."""
        same = self.words[:-distance] == self.words[distance:]
        same = same[: len(same) // block * block].reshape(-1, block)
        at = np.flatnonzero(same.all(1)) * block
        return at, np.full(len(at), distance)

    def transformed(self, block: int, near: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Aligned blocks that occur again in the window from ``near`` to twice as far."""
        at = np.arange(0, len(self.words), block)
        at = at[at + near + block <= self.high[at]]
        padded = np.pad(self.words, (0, near + 3 * block))
        for lot in np.array_split(at, max(1, len(at) * 4 * block // LOT)):
            if len(lot):
                differences = squared_differences(padded[lot[:, None] + np.arange(block)],
                                                  padded[lot[:, None] + near + np.arange(3 * block - 1)])
                row, place = np.nonzero(differences == 0)
                yield lot[row], place + near

    def extend_all(self, block: int, at: np.ndarray, distances: np.ndarray) -> None:
        ends = at + block + distances
        # Inside a run, distances of several periods tell nothing new.
        new = (ends <= self.high[at]) & ~((ends <= self.known_end[at]) & (distances % self.known_period[at] == 0))
        at, distances = at[new], distances[new]
        order = np.lexsort((at, distances))
        reached, last = 0, 0
        for i, distance in zip(at[order].tolist(), distances[order].tolist()):
            if distance == last and i < reached:
                continue  # part of the stretch just seen
            start, reached = self.extended(i, i + block, distance)
            last, end = distance, reached + distance
            if end - start >= max(LEAST, 2 * distance) and (start, end) not in self.found:
                self.found[start, end] = distance
                better = self.known_end[start:end] < end
                self.known_end[start:end][better] = end
                self.known_period[start:end][better] = distance

    def extended(self, start: int, end: int, distance: int) -> tuple[int, int]:
        """The whole stretch of words, around the given one, that are equal a distance on."""
        low, high = int(self.low[start]), int(self.high[start]) - distance
        step = 8
        while end < high:
            stop = min(end + step, high)
            differ = self.words[end:stop] != self.words[end + distance : stop + distance]
            if differ.any():
                end += int(differ.argmax())
                break
            end, step = stop, 2 * step
        step = 8
        while start > low:
            stop = max(start - step, low)
            differ = self.words[stop:start] != self.words[stop + distance : start + distance]
            if differ.any():
                start -= int(differ[::-1].argmax())
                break
            start, step = stop, 2 * step
        return start, end


def with_runs(documents: DataFrame) -> DataFrame:
    """doc_id, runs in order of start, then period, and collapsed: the words, joined by blanks,
    without those that a run repeats after its first period. Runs start at a number of a word."""
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part["text"])
                found = np.array(Runs(words.hashes, words.first).search(), np.int64).reshape(-1, 3)
                start, end, period = found.T
                change = np.bincount(start + period, minlength=len(words.hashes) + 1) - np.bincount(end, minlength=len(words.hashes) + 1)
                repeated = np.cumsum(change) > 0
                bounds = np.searchsorted(start, words.first)
                texts = []
                for text, low, high, a, b in zip(part["text"].to_pylist(), words.first[:-1], words.first[1:], bounds[:-1], bounds[1:]):
                    own = (text or "").encode().split()
                    if a < b:
                        own = [word for word, again in zip(own, repeated[low:high].tolist()) if not again]
                    texts.append(b" ".join(own).decode())
                begin = start - np.repeat(words.first[:-1], np.diff(bounds))
                structs = pa.StructArray.from_arrays([pa.array(x) for x in (begin, end - start, period)], fields=list(run))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs), pa.array(texts, pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(rows, schema)
