"""Packing of tokenised documents into training sequences of equal length.

A document longer than a sequence gives full sequences first, so only remainders need
packing. Each window is filled by minimum bin slack: dynamic programming over a bitset of
the sums that subsets of the remaining lengths reach finds the one closest to the capacity,
and backtracking tells how many pieces of each length it takes. The longest piece is always
taken, so that none is left behind.

Tasks pack their own documents, a pool of bounded size at a time, and no rows are moved. What
is left of a pool that cannot fill a window goes on to the next pool. The last, partly filled
window of a task is cut into sequences whose lengths are powers of two, which need no padding.

A null text is empty and gives the end id only. Repeated rows of a doc_id are packed one by
one. Other columns are ignored. The input must give the same rows in the same partitions when
a task is repeated, as a scan of files does.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from matchday.llm.tokens import piece_tokenizer
from matchday.llm.words import slices
from matchday.sources.tables import read_table

CAPACITY = 1024
END = 0
POOL = 4096
COLUMNS = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
    "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(),
}


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take, so that their sum is as close to the capacity
    as can be without exceeding it. The longest piece is among them."""
    longest = max(counts)
    room = capacity - longest
    mask = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted(counts, reverse=True):
        left = counts[length] - (length == longest)
        size = 1
        # Counts split into powers of two, so a length with n pieces takes log n steps.
        while left and size * length <= room:
            take = min(size, left)
            steps.append((length, take, reached))
            reached |= reached << (take * length) & mask
            left -= take
            size *= 2
        if reached >> room:
            break
    total = reached.bit_length() - 1
    taken = defaultdict(int, {longest: 1})
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += take
            total -= take * length
    return dict(taken)


class Packer:
    """Packs pieces (doc_id, start, doc_tokens, ids) into numbered sequences."""

    def __init__(self, first_sequence: int, capacity: int):
        self.sequence, self.capacity = first_sequence, capacity
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.count = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Full sequences at once; the remainder waits for its pool."""
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self._write([(doc_id, start, len(ids), ids[start : start + self.capacity])])
        if whole < len(ids):
            self.waiting[len(ids) - whole].append((doc_id, whole, len(ids), ids[whole:].copy()))
            self.count += 1
        if self.count >= POOL:
            self._fill(POOL // 4)

    def finish(self) -> None:
        self._fill(0)

    def _fill(self, keep: int) -> None:
        while self.count > keep:
            taken = closest_fill({n: len(x) for n, x in self.waiting.items()}, self.capacity)
            pieces = [self.waiting[n].pop() for n, times in taken.items() for _ in range(times)]
            self.count -= len(pieces)
            for n in taken:
                if not self.waiting[n]:
                    del self.waiting[n]
            self._close(pieces)

    def _close(self, pieces: list[tuple]) -> None:
        """A full window is one sequence; another is cut where its length has a binary digit."""
        left = sum(len(p[3]) for p in pieces)
        while left:
            size = 1 << (left.bit_length() - 1)
            part, room = [], size if left < self.capacity else left
            left -= room
            while room:
                doc_id, start, total, ids = pieces.pop()
                part.append((doc_id, start, total, ids[:room]))
                if len(ids) > room:
                    pieces.append((doc_id, start + room, total, ids[room:]))
                room -= len(part[-1][3])
            self._write(part)

    def _write(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset. Sequence ids are unique, and consecutive within a task."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(tokenizer_path, True)
        packer = Packer(TaskContext.get().partitionId() << 40, capacity)
        end = np.array([END], "<u4")

        def packed() -> Iterator[pa.RecordBatch]:
            if packer.rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*packer.rows), COLUMNS.values())], list(COLUMNS))
                packer.rows = []

        for batch in batches:
            for part in slices(batch, "text"):
                for doc_id, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode(part["text"])):
                    packer.add(doc_id, np.concatenate([ids, end]))
                yield from packed()
            # Arrow would keep the room of this batch for itself.
            pa.default_memory_pool().release_unused()
        packer.finish()
        yield from packed()

    return documents.select("doc_id", "text").mapInArrow(rows, ", ".join(f"{c} long" for c in COLUMNS))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), path)
