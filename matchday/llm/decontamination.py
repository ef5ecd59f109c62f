"""Passages of a benchmark in documents, also slightly changed ones.

A test item with an error budget of k edits is cut into k + 1 pieces. Whoever copies it with
at most k edits leaves one piece intact, so an exact search for all pieces finds every
candidate, and a bit-parallel edit distance around each hit confirms it or not.

Letters are compared in lower case and all white space as blanks; positions are those of the
original text. Items shorter than ``SHORTEST`` characters count only without edits and as whole
words, as chance finds them anywhere else. Null and blank items are left out. Equal rows of the benchmark count once. Null and empty documents
have no passages. Repeated rows of a document are reported one by one.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.words import slices
from matchday.sources.tables import read_table
from matchday.storage import new_work_path

#: Edits allowed for each hundred characters of an item.
EDITS = 5
SHORTEST = 30
#: Characters of items searched for at a time; a larger benchmark takes several passes.
BLOCK_CHARACTERS = 4_000_000

_BLANKS = str.maketrans("\t\n\v\f\r", "     ")


def fold(text: str) -> str:
    """Lower case, with blanks for white space, and as long as before."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(x if len(x := c.lower()) == 1 else c for c in text)
    return lower.translate(_BLANKS)


def nearest(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance of the pattern to any part of the text, and the first end of
    such a part (Myers' bit-parallel algorithm on integers as long as the pattern)."""
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        places[c] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance = full, 0, len(pattern)
    best, end = distance, 0
    for i, c in enumerate(text, 1):
        same = places.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        more, less = down | (full & ~(across | up)), up & across
        distance += bool(more & top) - bool(less & top)
        if distance < best:
            best, end = distance, i
        more, less = more << 1 & full, less << 1 & full
        straight = same | down
        up, down = less | (full & ~(straight | more)), more & straight
    return best, end


class PassageFinder:
    """Searches texts for all items at once."""

    def __init__(self, items: list[tuple[int, str]], edits: int = EDITS):
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for item_id, text in items:
            text = fold(text).strip()
            if not text:
                continue
            budget = len(text) * edits // 100 if len(text) >= SHORTEST else 0
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((len(self.items), b))
            self.items.append((item_id, text, budget))
        self.search = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.search.add_word(piece, places)
        if pieces:
            self.search.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """item_id, start, end and edits of every passage, in order of their ends for each
        item; a passage that begins within one already found is part of it."""
        if not text or not self.items:
            return []
        text = fold(text)
        done: dict[int, int] = defaultdict(int)
        failed: dict[tuple[int, int], bool] = {}
        found = []
        for last, places in self.search.iter(text):
            for number, offset in places:
                item_id, item, budget = self.items[number]
                start = last + 1 - offset
                if start + budget < done[number] or (number, start) in failed:
                    continue
                if start >= 0 and text.startswith(item, start):
                    edits, begin, end = 0, start, start + len(item)
                    if len(item) < SHORTEST and (text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum()):
                        continue
                else:
                    low = max(start - budget, done[number], 0)
                    edits, end = nearest(item, text[low : start + len(item) + budget])
                    if edits > budget:
                        failed[number, start] = True
                        continue
                    _, length = nearest(item[::-1], text[low : low + end][::-1])
                    begin, end = low + end - length, low + end
                found.append((item_id, begin, end, edits))
                done[number] = end
        return found


def find_passages(documents: DataFrame, benchmark: DataFrame, edits: int = EDITS) -> DataFrame:
    """doc_id, item_id, start, end and edits of every passage of the benchmark.

    The benchmark is a query set: each block of it, of bounded size, meets all documents in
    one pass without a shuffle.
    """
    benchmark = benchmark.select("item_id", "text").where("text is not null").distinct()
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_CHARACTERS) or 1
    found = None
    for number in range(blocks):
        block = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number)
        part = passages_of(documents, [tuple(r) for r in block.orderBy("item_id", "text").collect()], edits)
        found = part if found is None else found.unionByName(part)
    return found


def passages_of(documents: DataFrame, items: list[tuple[int, str]], edits: int) -> DataFrame:
    names = ["doc_id", "item_id", "start", "end", "edits"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(items, edits)
        for batch in batches:
            for part in slices(batch, "text"):
                found = [(d, *x) for d, t in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()) for x in finder.find(t)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names)

    return documents.select("doc_id", "text").mapInArrow(rows, ", ".join(f"`{c}` long" for c in names))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages of the benchmark in the documents."""
    return find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def keep_clean(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any passage of the benchmark, with all their columns."""
    spark = documents.sparkSession
    path = new_work_path(spark, "passages")
    # Written first, so that Spark knows how small the list is before it joins.
    find_passages(documents, benchmark).select("doc_id").distinct().write.parquet(path)
    return documents.join(spark.read.parquet(path), "doc_id", "left_anti").select(documents.columns)
