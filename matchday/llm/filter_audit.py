"""How text filters overlap: what each removes in every order, and what only it would remove.

Five filters judge whole texts: too few words, too few distinct words, too many capitals, marks
that prose lacks, and texts that an earlier document has. The first four are column expressions.

Equal texts are found with compressed tries. Each task first inserts its own texts and passes on
each distinct one with its least doc_id, so that a text with very many copies is sent once a task.
Texts are then dealt out in ranges of their prefixes. A prefix with which too much text begins is
replaced by longer ones, so tries stay small wherever the texts crowd. Terminals of these tries
hold the least doc_id of a text in the whole table.

After that only the failures of each document matter. They are counted for each combination, at
most 32 a part, and these counts give the figures of all 120 orders of the filters.

A null text counts as empty, a null lang as an empty one. Of a doc_id with several labels, one of
quality or toxic is enough. A null doc_id comes after all others. Repeated rows count one by one,
and none is a copy of a row with the same doc_id. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.words import slices
from matchday.sources.tables import read_table

#: Short, repetitive, capitals, marks and earlier copy: a letter for each filter.
FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT = 80
MOST_CAPITALS = 10
MARKS = "[#$%&*|]"

#: Characters of text that a trie holds, and with which more than one prefix must begin.
TRIE_CHARACTERS = 1 << 26
FIRST_PREFIX = 16
LAST_ID = (1 << 63) - 1


class Trie:
    """Texts by their beginnings; an edge is as long as all texts below it agree.

    A node is a list of its edges by their first character and the least value inserted for the
    text that ends there, or None.
    """

    def __init__(self):
        self.root = [{}, None]
        self.size = 0

    def insert(self, text: str, value: tuple) -> None:
        node, at = self.root, 0
        while at < len(text):
            edges = node[0]
            if text[at] not in edges:
                node = [{}, None]
                edges[text[at]] = (text[at:], node)
                self.size += len(text) - at
                break
            edge, below = edges[text[at]]
            if not text.startswith(edge, at):
                same = agreeing(edge, text, at)
                middle = [{edge[same]: (edge[same:], below)}, None]
                edges[text[at]] = (edge[:same], middle)
                edge, below = edge[:same], middle
            node = below
            at += len(edge)
        node[1] = value if node[1] is None else min(node[1], value)

    def __iter__(self) -> Iterator[tuple[str, tuple]]:
        """Every distinct text with its least value."""
        waiting = [("", self.root)]
        while waiting:
            text, (edges, value) = waiting.pop()
            if value is not None:
                yield text, value
            waiting += [(text + edge, below) for edge, below in edges.values()]


def agreeing(edge: str, text: str, at: int) -> int:
    """How many characters of the edge the text has from ``at`` on; they differ somewhere."""
    low, high = 0, min(len(edge), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(edge[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def crowded_prefixes(texts: DataFrame, limit: int) -> list[tuple[int, list[int]]]:
    """Lengths of prefixes with the hashes of those that begin more than ``limit`` characters of
    distinct texts. There is at most one of each length for every ``limit`` characters."""
    found, length = [], FIRST_PREFIX
    left = texts.select("text", F.xxhash64("text").alias("whole"))
    while True:
        left = left.where(F.length("text") > length).withColumn("prefix", F.xxhash64(F.substring("text", 1, length)))
        distinct = left.select("prefix", "whole", F.length("text").alias("n")).distinct()
        crowded = distinct.groupBy("prefix").agg(F.sum("n").alias("n")).where(F.col("n") > limit).select("prefix")
        hashes = [r.prefix for r in crowded.collect()]
        if not hashes:
            return found
        found.append((length, hashes))
        left = left.join(texts.sparkSession.createDataFrame([(h,) for h in hashes], "prefix long"), "prefix", "left_semi")
        length *= 4


def range_key(crowded: list[tuple[int, list[int]]]) -> Column:
    """The hash of a text's shortest prefix that is not crowded."""
    key = F.substring("text", 1, FIRST_PREFIX * 4 ** len(crowded))
    for length, hashes in reversed(crowded):
        prefix = F.substring("text", 1, length)
        key = F.when(F.xxhash64(prefix).isin(hashes), key).otherwise(prefix)
    return F.xxhash64(key)


def first_copies(documents: DataFrame, limit: int = TRIE_CHARACTERS) -> DataFrame:
    """first and whole, the least doc_id of each distinct text and the text's hash."""

    def entries(trie: Trie, with_text: bool) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for text, value in trie:
            rows.append((*value, text) if with_text else value)
            size += len(text)
            if size > 1 << 22:
                yield batch_of(rows)
                rows, size = [], 0
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string()]
        names = ["first", "whole", "text"]
        columns = [pa.array(x, t) for x, t in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Distinct texts of a task; a full trie is passed on, and copies meet again later."""
        trie = Trie()
        for batch in batches:
            for part in slices(batch, "text"):
                for first, whole, text in zip(*(part[c].to_pylist() for c in ("first", "whole", "text"))):
                    trie.insert(text, (first, whole))
                if trie.size > limit // 4:
                    yield from entries(trie, with_text=True)
                    trie = Trie()
        yield from entries(trie, with_text=True)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Distinct texts of a range of prefixes. A trie ends where a prefix does."""
        trie, last = Trie(), None
        for batch in batches:
            for part in slices(batch, "text"):
                for first, whole, text, key in zip(*(part[c].to_pylist() for c in ("first", "whole", "text", "key"))):
                    if key != last and trie.size > limit // 4:
                        yield from entries(trie, with_text=False)
                        trie = Trie()
                    trie.insert(text, (first, whole))
                    last = key
        yield from entries(trie, with_text=False)

    texts = documents.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("first"), F.coalesce("text", F.lit("")).alias("text"))
    key = range_key(crowded_prefixes(texts, limit))
    distinct = texts.select("first", F.xxhash64("text").alias("whole"), "text").mapInArrow(own, "first long, whole long, text string")
    order = [F.substring("text", 1, FIRST_PREFIX), F.col("key")]
    dealt = distinct.withColumn("key", key).repartitionByRange(*order).sortWithinPartitions(*order)
    return dealt.mapInArrow(merged, "first long, whole long")


def text_failures(text: Column) -> Column:
    """The letters of the filters that a text fails by itself."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    failed = {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
        "C": 100 * capitals > MOST_CAPITALS * F.length(text),
        "D": text.rlike(MARKS),
    }
    return F.concat(*(F.when(f, letter).otherwise("") for letter, f in failed.items()))


def document_failures(documents: DataFrame) -> DataFrame:
    """doc_id, part (the language) and failed, the letters of all filters that a document fails."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("doc_id", F.lit(LAST_ID)).alias("first"),
        F.xxhash64(text).alias("whole"), text_failures(text).alias("failed"))
    firsts = first_copies(documents).withColumn("is_first", F.lit(True))
    copy = F.when(F.col("is_first").isNull(), "E").otherwise("")
    return rows.join(firsts, ["first", "whole"], "left").select("doc_id", "part", F.concat("failed", copy).alias("failed"))


def interactions(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step in it: how many documents the
    step's filter removes there, and how its removals overlap with those of the others."""
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).alias(c)
    counts = failures.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), total("good"), total("toxic"))
    orders = F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    # What a document fails beside the filters before this step, and beside this one too.
    steps = steps.selectExpr(
        "*", "instr(failed, substring(filter_order, step, 1)) > 0 as fails",
        "length(translate(failed, substring(filter_order, 1, step - 1), '')) = length(failed) as reached",
        "length(translate(failed, substring(filter_order, 1, step), '')) = length(failed) as passed",
        f"{len(list(permutations(FILTERS)))} div greatest(length(failed), 1) as times_first")
    removed = F.col("fails") & F.col("reached")
    count = lambda condition, c="n": F.sum(F.when(condition, F.col(c)).otherwise(0)).cast("long")
    # Each of the filters that a document fails is the first of them in an equal share of orders.
    share = F.sum(F.when(F.col("fails"), F.col("n") * F.col("times_first")).otherwise(0)).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        count(F.col("passed")).alias("kept"), count(removed).alias("removed"),
        count(F.col("fails") & ~F.col("reached")).alias("redundant"),
        count(F.col("fails") & (F.length("failed") == 1)).alias("unique_fails"),
        count(removed, "good").alias("good_lost"), count(removed, "toxic").alias("toxic_lost"), share.alias("shapley"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filters' interactions over all documents, by language."""
    failures = document_failures(read_table(spark, tables_dir, "documents"))
    return interactions(failures, read_table(spark, tables_dir, "labels"))
