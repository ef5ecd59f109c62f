"""Files of token ids in a canonical, length-limited Huffman code.

The code comes from the counts of all ids in the table. Documents lie in the order of their
doc_id, in blocks that decode on their own. A block holds whole documents; every so many ids
it notes the bit at which it is, so a reader decodes all these stretches side by side with
one table look-up for each id.

A data set has two folders. ``code`` has one row for each id in use with the length of its
code word; ids of equal length are numbered in ascending order, which fixes all code words.
``blocks`` has one row for each block:

* part and start: the task that wrote it, and how many ids that task wrote before it;
* doc_ids and n_tokens: its documents and how many ids each has, its end id included;
* marks: the bit offsets of ids 0, STRETCH, 2 * STRETCH and so on;
* payload: the code words, first bit highest, in 32-bit words.

A null text has the end id only. Repeated rows of a doc_id are written one after another.
Other columns are ignored.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchday.llm.tokens import piece_tokenizer
from matchday.llm.words import slices
from matchday.sources.tables import read_table
from matchday.storage import new_work_path

END = 2
LONGEST = 20
STRETCH = 128
BLOCK_IDS = 1 << 17


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """The length of each id's code word, at most ``longest`` bits; every count is positive.

    Huffman lengths over the limit are cut, and the shortest cost is paid by lengthening the
    rarest words below the limit until the code is a prefix code again.
    """
    if len(counts) > 1 << longest:
        raise ValueError(f"{len(counts)} ids do not fit into words of {longest} bits")
    heap = [(int(n), i) for i, n in enumerate(counts)]
    heapq.heapify(heap)
    parent = [0] * (2 * len(counts))
    for node in range(len(counts), 2 * len(counts) - 1):
        (a, i), (b, j) = heapq.heappop(heap), heapq.heappop(heap)
        parent[i] = parent[j] = node
        heapq.heappush(heap, (a + b, node))
    depth = [0] * (2 * len(counts))
    for node in range(2 * len(counts) - 3, -1, -1):
        depth[node] = depth[parent[node]] + 1
    lengths = np.clip(depth[: len(counts)], 1, longest)
    excess = int((1 << (longest - lengths)).sum()) - (1 << longest)
    for i in np.argsort(counts, kind="stable"):
        while excess > 0 and lengths[i] < longest:
            lengths[i] += 1
            excess -= 1 << (longest - int(lengths[i]))
    return lengths


def code_words(lengths: np.ndarray) -> np.ndarray:
    """Canonical code words: in order of length, then of id, each follows the one before."""
    order = np.argsort(lengths, kind="stable")
    steps = 1 << (LONGEST - lengths[order].astype(np.int64))
    words = np.empty(len(lengths), np.int64)
    words[order] = (np.cumsum(steps) - steps) >> (LONGEST - lengths[order])
    return words


class Codec:
    """Writes and reads runs of ids in the code given by ids and the lengths of their words."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.argsort(ids)
        ids, lengths = ids[order], lengths[order]
        self.words = np.zeros(int(ids.max()) + 1, np.uint64)
        self.lengths = np.zeros(int(ids.max()) + 1, np.int64)
        self.words[ids], self.lengths[ids] = code_words(lengths), lengths
        by_word = np.argsort(lengths, kind="stable")
        each = 1 << (LONGEST - lengths[by_word])
        # What each possible next LONGEST bits begin with; a code of one word fills half.
        fill = (1 << LONGEST) - int(each.sum())
        self.first_id = np.pad(np.repeat(ids[by_word], each), (0, fill)).astype(np.uint32)
        self.first_length = np.pad(np.repeat(lengths[by_word], each), (0, fill)).astype(np.uint8)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        # Each code word lies in one or two 32-bit words, and each of those has a start in it.
        shifted = self.words[ids] << (64 - (starts & 31) - lengths).astype(np.uint64)
        word = starts >> 5
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(int(word[-1]) + 2, np.uint64)
        out[:-1] += np.add.reduceat(shifted >> np.uint64(32), first)
        out[1:] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
        return out.astype(">u4").tobytes(), starts[::STRETCH]

    def decode(self, payload: bytes, marks: np.ndarray, count: int) -> np.ndarray:
        words = np.append(np.frombuffer(payload, ">u4").astype(np.uint64), np.uint64(0))
        at = marks.astype(np.int64)
        out = np.zeros((STRETCH, len(at)), np.uint32)
        for step in range(min(STRETCH, count)):
            if step == count - (len(at) - 1) * STRETCH:
                at = at[:-1]  # the last stretch is shorter
            word = at >> 5
            both = words[word] << np.uint64(32) | words[word + 1]
            code = both << (at & 31).astype(np.uint64) >> np.uint64(64 - LONGEST)
            out[step, : len(at)] = self.first_id[code]
            at = at + self.first_length[code]
        return out.T.ravel()[:count]


def with_ids(documents: DataFrame, tokenizer_path: str, end: int) -> DataFrame:
    """doc_id and the ids of each document, the end id at last, as 16-bit numbers where all ids
    of the vocabulary fit, and as 32-bit numbers otherwise."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(tokenizer_path, False)
        kind = kind_of(max(tokenizer.tokenizer.get_vocab_size(), end + 1))
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [np.append(own, np.uint32(end)).astype(kind).tobytes() for own in tokenizer.encode(part["text"])]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, ids binary")


def kind_of(size: int) -> str:
    """The number type of ids below ``size``."""
    return "<u2" if size <= 1 << 16 else "<u4"


def count_ids(documents: DataFrame, size: int) -> DataFrame:
    """id and count over the ids of all documents."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), kind_of(size)), minlength=size)
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "count"])

    return documents.select("ids").mapInArrow(rows, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


BLOCKS = "part int, start long, doc_ids array<long>, n_tokens array<long>, marks array<long>, payload binary"


def write_token_files(documents: DataFrame, tokenizer_path: str, path: str, end: int = END) -> None:
    """Write the data set of all documents to ``path``.

    Texts are tokenised once; their ids are kept in a table, from which the counts and then the
    blocks are made.
    """
    spark = documents.sparkSession
    home = new_work_path(spark, "token-ids")
    with_ids(documents, tokenizer_path, end).write.parquet(home)
    tokenised = spark.read.parquet(home)
    size = max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end + 1)
    # At most one row for each id of the vocabulary.
    counts = count_ids(tokenised, size).orderBy("id").toPandas()
    ids = counts["id"].to_numpy()
    lengths = code_lengths(counts["count"].to_numpy()) if len(ids) else ids
    code = list(zip(ids.tolist(), lengths.tolist()))
    spark.createDataFrame(code, "id long, length int").coalesce(1).write.parquet(f"{path}/code")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        part, start, doc_ids, waiting, count = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            payload, marks = codec.encode(np.concatenate(waiting))
            row = [part, start, doc_ids, [len(x) for x in waiting], marks.tolist(), payload]
            kinds = [pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds)],
                                              ["part", "start", "doc_ids", "n_tokens", "marks", "payload"])

        for batch in batches:
            codec = codec or Codec(ids, lengths)
            for doc_id, own in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                doc_ids.append(doc_id)
                waiting.append(np.frombuffer(own, kind_of(size)))
                count += len(waiting[-1])
                if count >= BLOCK_IDS:
                    yield block()
                    start, doc_ids, waiting, count = start + count, [], [], 0
        if waiting:
            yield block()

    ordered = tokenised.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(rows, BLOCKS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 and, if asked for, the ids of every document."""
    code = spark.read.parquet(f"{path}/code").toPandas()
    ids, lengths = code["id"].to_numpy(), code["length"].to_numpy()
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row for each task that wrote: tasks lie in the order of their doc_ids.
    written = blocks.groupBy("part").agg(F.sum(F.expr("aggregate(n_tokens, 0L, (a, b) -> a + b)"))).orderBy("part").collect()
    before, total = {}, 0
    for part, count in written:
        before[part] = total
        total += count

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or Codec(ids, lengths)
            for row in range(len(batch)):
                block = {name: batch[name][row] for name in batch.schema.names}
                sizes = block["n_tokens"].values.to_numpy()
                ends = np.cumsum(sizes)
                decoded = codec.decode(block["payload"].as_py(), block["marks"].values.to_numpy(), int(ends[-1])).astype("<u4")
                first = before[block["part"].as_py()] + block["start"].as_py()
                own = np.split(decoded, ends[:-1])
                columns = [block["doc_ids"].values, pa.array(first + ends - sizes), pa.array(sizes),
                           pa.array([zlib.crc32(x.tobytes()) for x in own], pa.int64())]
                if with_ids:
                    columns.append(pa.array([x.astype(np.int32) for x in own], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]
    return blocks.mapInArrow(
        rows, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files, and what the files say of each."""
    path = new_work_path(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, tables_dir, "documents"), tokenizer, path)
    return read_token_files(spark, path, with_ids=False)
