"""Removal of long passages that an earlier document already has.

A window is ``length`` consecutive words of one document. A word goes if a window over it
also starts in a document with a smaller doc_id. To hash every window of a corpus would
cost one row a word. Instead:

1. Anchors are shorter runs of words, hashed only where their position modulo the period is
   in a difference cover. Any two equal windows, wherever they start, then share an anchor
   at the same distance from their starts.
2. Only around anchors that two different texts share are full windows hashed, and the
   smallest doc_id of each is found.
3. Every document is cut by the windows for which a smaller doc_id is known. One whose whole
   text an earlier document has needs no windows: all its words go, if they fill one.

All steps aggregate before the shuffle or join on a key whose rows Spark can split, so one
passage may occur in any share of the documents. A null text has no words. Repeated rows of
a doc_id give one row each. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.words import sequence_hashes, slices, split_words
from matchday.sources.tables import read_table
from matchday.storage import new_work_path

PERIOD = 31
#: Every distance modulo the period is the difference of two of these.
COVER = [0, 1, 3, 8, 12, 18]
EVERYWHERE = -1


def anchor_rows(documents: DataFrame, length: int) -> DataFrame:
    """doc_id, copy (a hash of the whole text), position of the first word, and hash of every
    anchor."""
    short = length - PERIOD + 1
    covered = np.isin(np.arange(PERIOD), COVER)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part["text"])
                hashes = sequence_hashes(words.hashes, short)
                sizes = np.diff(words.first)
                place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], sizes)
                left = np.repeat(sizes, sizes) - place
                # Documents that are too short for a window need no anchors.
                at = np.flatnonzero(covered[place % PERIOD] & (left >= short) & (np.repeat(sizes, sizes) >= length))
                own = (np.repeat(part[c].to_numpy(), sizes)[at] for c in ("doc_id", "copy"))
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, own), pa.array(place[at].astype(np.int32)), pa.array(hashes[at].view(np.int64))],
                    ["doc_id", "copy", "place", "anchor"])

    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("copy"))
    return texts.mapInArrow(rows, "doc_id long, copy long, place int, anchor long")


def window_rows(marked: DataFrame, length: int) -> DataFrame:
    """doc_id, position and hash of every full window over one of the anchors at ``places``."""
    reach = PERIOD - 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part["text"])
                for i, (doc_id, places) in enumerate(zip(part["doc_id"].to_pylist(), part["places"])):
                    own = words.hashes[words.first[i] : words.first[i + 1]]
                    hashes = sequence_hashes(own, length)
                    near = np.zeros(len(own) + 1, np.int64)
                    places = places.values.to_numpy()
                    np.add.at(near, np.maximum(places - reach, 0), 1)
                    np.add.at(near, places + 1, -1)
                    at = np.flatnonzero(np.cumsum(near)[: len(hashes)] > 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), doc_id, np.int64)), pa.array(at.astype(np.int32)),
                         pa.array(hashes[at].view(np.int64))], ["doc_id", "place", "window"])

    return marked.select("doc_id", "text", "places").mapInArrow(rows, "doc_id long, place int, window long")


def cut_rows(marked: DataFrame, length: int, with_text: bool) -> DataFrame:
    """Each document without the words of the windows that start at ``places``; the place
    ``EVERYWHERE`` stands for all windows."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, places in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "places"))):
                words = (text or "").encode().split()
                kept = words
                if places and EVERYWHERE in places:
                    kept = words if len(words) < length else []
                elif places:
                    cover = np.zeros(len(words) + 1, np.int64)
                    np.add.at(cover, places, 1)
                    np.add.at(cover, np.add(places, length), -1)
                    kept = [w for w, c in zip(words, np.cumsum(cover)) if not c]
                joined = b" ".join(kept)
                out.append((doc_id, len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest(),
                            *[joined.decode()] * with_text))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names)

    names = ["doc_id", "n_words", "n_removed", "kept_sha256", *["kept_text"] * with_text]
    return marked.mapInArrow(
        rows, "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text)


def without_repeated_passages(documents: DataFrame, length: int = 50, with_text: bool = True) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 and, if asked for, kept_text.

    Kept words are joined by one blank. ``length`` is at least the period of the cover.
    """
    if length < PERIOD:
        raise ValueError(f"a window needs {PERIOD} words or more")
    spark = documents.sparkSession
    home = new_work_path(spark, "repeated-passages")
    documents = documents.select(F.col("doc_id").cast("long"), "text")

    anchors = anchor_rows(documents, length)
    repeated = anchors.groupBy("anchor").agg(F.min("copy").alias("one"), F.max("copy").alias("other"))
    # Spread anew, so that the join exchanges both sides and can split a hot anchor.
    repeated = spread(repeated.where("one < other").select("anchor"))
    marks = anchors.select("doc_id", "place", "anchor").join(repeated, "anchor")
    marks = marks.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    marks.write.parquet(f"{home}/marks")

    windows = window_rows(documents.join(spark.read.parquet(f"{home}/marks"), "doc_id"), length)
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    first = spread(first.where("first < last").select("window", "first"))
    starts = windows.join(first, "window").where("doc_id > first").select("doc_id", "place")

    texts = documents.where("text is not null").select("doc_id", F.md5(F.col("text").cast("binary")).alias("same"))
    eldest = texts.groupBy("same").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    eldest = spread(eldest.where("first < last").select("same", "first"))
    copies = texts.join(eldest, "same").where("doc_id > first")
    starts = starts.unionByName(copies.select("doc_id", F.lit(EVERYWHERE).alias("place")))
    starts = starts.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    return cut_rows(documents.join(starts, "doc_id", "left"), length, with_text)


def spread(rows: DataFrame) -> DataFrame:
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its words and those removed as part of 50 words from an earlier one."""
    return without_repeated_passages(read_table(spark, tables_dir, "documents"), with_text=False)
