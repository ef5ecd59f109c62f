"""Groups of documents whose sets of word shingles link, directly or by way of others.

An index gives each set a few keys, such that two similar sets share at least one. This module
finds the groups from those keys, with exact comparisons only where they can change a group:

1. Documents with the same set are one class; only its smallest doc_id goes on.
2. Each set is compared with one leader: of the smallest sets of its keys, the one that it
   shares most keys with. In a group of near copies nearly all sets link to their leader, so the
   work grows with the group, not with its square.
3. A key whose members are now linked needs nothing more. The others are compared across the
   groups found so far, in blocks of bounded size, each pair of blocks as a task of its own.

Before texts are sent to be compared, each set is known by how many shingles fall into each of a
few cells. Where two sets differ by more in these counts than similar ones do, they cannot link.
Only documents that still have a possible partner are compared in full.

A null text, or one without words, has no shingles and links with nothing. With fewer words
than a shingle has, the whole sequence is the only one. Every input row gives one row, also
if a doc_id repeats. A null doc_id is left out. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.words import mix, sequence_hashes, slices, split_words
from matchday.operators.graph import connected_groups
from matchday.storage import new_work_path

BLOCK_SHINGLES = 400_000
BLOCK_DOCUMENTS = 512
#: Cells are named by the first eight bits of a shingle's hash.
CELLS = 256

#: From the sets of some documents to the index keys of each. The lowest SCOPE_BITS of a key tell
#: its scope: only sets with a common key of the same scope need to be compared, so chance keys do
#: not chain documents of all sizes together.
SCOPE_BITS = 7
KeysOf = Callable[[list[np.ndarray]], list[np.ndarray]]


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = split_words(texts, lower=True)
    for a, b in zip(words.first[:-1], words.first[1:]):
        own = words.hashes[a:b]
        yield np.unique(sequence_hashes(own, min(length, max(len(own), 1))))


def cell_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles each cell has, up to 255."""
    return np.minimum(np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=CELLS), 255).astype(np.uint8)


def set_rows(documents: DataFrame, length: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit hash of the set (set_a, set_b) and its cell counts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(shingle_sets(part["text"], length))
                totals = [(len(s), int(np.bitwise_xor.reduce(mix(s))), int(s.sum())) if len(s) else (0, 0, 0) for s in sets]
                columns = (pa.array(np.array(x, np.uint64).view(np.int64)) for x in zip(*totals))
                cells = pa.array([cell_counts(s).tobytes() for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns, cells], ["doc_id", "n_shingles", "set_a", "set_b", "cells"])

    return documents.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_shingles long, set_a long, set_b long, cells binary")


def key_rows(documents: DataFrame, length: int, keys_of: KeysOf) -> DataFrame:
    """doc_id and all keys of its set."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                keys = keys_of(list(shingle_sets(part["text"], length)))
                ends = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
                flat = pa.array(np.concatenate(keys).astype(np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(ends, flat)], ["doc_id", "keys"])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, keys array<long>")


def may_link(sizes: np.ndarray, cells: np.ndarray, side: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be similar to one of the other side, or to another one if there is one side.

    Sets differ in at least as many shingles as their cell counts do.
    """
    a, b = np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())
    others, possible = cells[b], np.zeros(len(side), bool)
    for i in a:
        apart = np.abs(others - cells[i]).sum(axis=1)
        near = (apart * (100 + percent) <= (100 - percent) * (sizes[b] + sizes[i])) & (b != i)
        possible[i] |= near.any()
        possible[b[near]] = True
    return possible


def possible_tasks(tasks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``tasks`` whose documents may link with another one of their task."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (t, u), task in groupby(each, key=lambda row: row[:2]):
            _, _, side, ids, sizes, cells = zip(*task)
            counts = np.frombuffer(b"".join(cells), np.uint8).reshape(-1, CELLS).astype(np.int16)
            possible = may_link(np.array(sizes), counts, np.array(side), percent)
            # A repeated doc_id is named once; all its texts are compared.
            kept = sorted({(side[i], ids[i]) for i in np.flatnonzero(possible)})
            if kept:
                side, ids = zip(*kept)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in ([t] * len(ids), [u] * len(ids), ids, side)], ["t", "u", "doc_id", "side"])

    placed = tasks.join(sets, "doc_id").repartition("t", "u").sortWithinPartitions("t", "u")
    return placed.select("t", "u", "side", "doc_id", "n_shingles", "cells").mapInArrow(rows, "t long, u long, doc_id long, side long")


def similar_to(leader: np.ndarray, sets: list[np.ndarray], percent: int) -> list[bool]:
    """Which sets are similar to the leader."""
    sizes = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    at = np.minimum(np.searchsorted(leader, every), len(leader) - 1)
    shared = np.add.reduceat((leader[at] == every).astype(np.int64), np.cumsum(sizes) - sizes)
    return (100 * shared >= percent * (len(leader) + sizes - shared)).tolist()


def links_between(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links of a spanning forest among similar pairs, between two blocks or within one.

    ``side`` is 0 or 1 by block; if both occur, only pairs across them are compared.
    """
    sizes = np.array([len(s) for s in sets])
    universe, place = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    a = np.flatnonzero(side == side.min())
    b = np.flatnonzero(side == side.max())
    shared = np.zeros((len(a), len(b)), np.float32)
    order = np.argsort(place, kind="stable")
    place, row = place[order], row[order]
    step = 4096
    for low in range(0, len(universe), step):
        i, j = np.searchsorted(place, [low, low + step])
        part = np.zeros((len(sets), min(step, len(universe) - low)), np.float32)
        part[row[i:j], place[i:j] - low] = 1
        shared += part[a] @ part[b].T
    both = sizes[a][:, None] + sizes[b][None, :] - shared
    root = list(range(len(sets)))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []
    for i, j in np.argwhere(100 * shared >= percent * both):
        x, y = top(int(a[i])), top(int(b[j]))
        if x != y:
            root[max(x, y)] = min(x, y)
            links.append((int(ids[a[i]]), int(ids[b[j]])))
    return links


def compared(tasks: DataFrame, documents: DataFrame, length: int, percent: int, with_leader: bool) -> DataFrame:
    """Links (a, b) found by each comparison task.

    ``tasks`` has a row for each document of a task: t and u, which name the task, doc_id and
    side. With a leader, that is the one document of side 0, and the others pass by in turn;
    otherwise a task's documents are held together.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for batch in batches:
                for part in slices(batch, "text"):
                    names = zip(part["t"].to_pylist(), part["u"].to_pylist())
                    yield from zip(names, part["side"].to_pylist(), part["doc_id"].to_pylist(),
                                   shingle_sets(part["text"], length))

        def lot(task: Iterator[tuple]) -> Iterator[list[tuple]]:
            held, size = [], 0
            for row in task:
                held.append(row)
                size += len(row[3])
                if size > BLOCK_SHINGLES:
                    yield held
                    held, size = [], 0
            if held:
                yield held

        for _, task in groupby(each(), key=lambda row: row[0]):
            links = []
            if with_leader:
                _, _, first, leader = next(task)
                for some in lot(task):
                    similar = similar_to(leader, [row[3] for row in some], percent)
                    links += [(row[2], first) for row, yes in zip(some, similar) if yes]
            else:
                _, side, ids, sets = zip(*task)
                links = links_between(np.array(ids), list(sets), np.array(side), percent)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

    placed = tasks.join(documents, "doc_id").repartition("t", "u").sortWithinPartitions("t", "u", "side")
    return placed.select("t", "u", "side", "doc_id", "text").mapInArrow(rows, "a long, b long")


def parts_of(count: str, shingles: str) -> F.Column:
    """Into how many blocks so many documents and shingles are cut."""
    return F.greatest(F.ceil(F.col(count) / BLOCK_DOCUMENTS), F.ceil(F.col(shingles) / BLOCK_SHINGLES))


def leader_tasks(leaders: DataFrame, shares: DataFrame) -> DataFrame:
    """Tasks of bounded size that compare each document with its leader b. ``shares`` has the
    number of tasks of each leader."""
    others = leaders.join(shares, "b").select(
        F.col("b").alias("t"), F.pmod(F.xxhash64("doc_id"), "parts").alias("u"), "doc_id", F.lit(1).alias("side"))
    first = shares.select(
        F.col("b").alias("t"), F.explode(F.expr("sequence(0L, parts - 1)")).alias("u"),
        F.col("b").alias("doc_id"), F.lit(0).alias("side"))
    return others.unionByName(first)


def block_tasks(members: DataFrame, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Tasks that compare the documents of a cluster across their groups.

    ``members``: doc_id, n_shingles, label (the group so far) and cluster. A large group has
    blocks of its own, which are not compared with each other; small groups share blocks.
    """
    size = [F.count("*").alias("n"), F.sum("n_shingles").alias("s")]
    groups = members.groupBy("cluster", "label").agg(*size).withColumn("parts", parts_of("n", "s"))
    small = groups.where("parts = 1").groupBy("cluster").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    groups = groups.join(small.select("cluster", parts_of("n", "s").alias("shared")), "cluster", "left")
    own = F.col("parts") > 1
    groups = stored(groups.select(
        "label", "parts", "cluster", F.when(own, F.col("label")).alias("owner"),
        F.when(~own, F.pmod(F.xxhash64("label"), "shared")).alias("shelf")), "groups")
    part = F.coalesce("shelf", F.pmod(F.xxhash64("doc_id"), "parts"))
    placed = stored(members.join(groups.drop("cluster"), "label").select(
        "doc_id", "cluster", "owner", F.xxhash64("cluster", "owner", part).alias("block")), "placed")
    blocks = placed.groupBy("cluster", "block").agg(F.max("owner").alias("owner"))
    other = blocks.select("cluster", F.col("block").alias("u"), F.col("owner").alias("other"))
    pairs = blocks.withColumnRenamed("block", "t").join(other, "cluster").where(
        "t <= u and not (owner <=> other and owner is not null)").select("t", "u")
    pairs = stored(pairs, "pairs")
    rows = placed.select("doc_id", "block")
    left = pairs.join(rows, pairs["t"] == rows["block"]).select("t", "u", "doc_id", F.lit(0).alias("side"))
    right = pairs.where("t < u").join(rows, F.col("u") == rows["block"]).select("t", "u", "doc_id", F.lit(1).alias("side"))
    return left.unionByName(right)


def linked_groups(documents: DataFrame, length: int, percent: int, keys_of: KeysOf) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links reach.

    Documents link when ``100 * shared >= percent * united`` for their sets of shingles of
    ``length`` words, provided that ``keys_of`` gives the two sets a common key.
    """
    spark = documents.sparkSession
    home = new_work_path(spark, "linked-sets")
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{home}/{name}")
        return spark.read.parquet(f"{home}/{name}")

    # Tables of one row per key are written before they are joined: Spark can then split a
    # hot key of the other side, or broadcast the table if its size on disk is small.
    sets = stored(set_rows(documents, length), "sets")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = stored(sets.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("first")), "classes")
    firsts = classes.select(F.col("first").alias("doc_id"), "n_shingles")

    def linked(tasks: DataFrame, name: str, with_leader: bool) -> DataFrame:
        tasks = stored(possible_tasks(tasks, sets.select("doc_id", "n_shingles", "cells"), percent), f"{name}-tasks")
        texts = documents.join(stored(tasks.select("doc_id").distinct(), f"{name}-documents"), "doc_id", "left_semi")
        return stored(compared(tasks, texts, length, percent, with_leader), f"{name}-links")

    # Keys take more room than texts. They are worked out anew instead of being stored, and pass
    # one shuffle, after which only those of several documents are left.
    copies = stored(sets.where("n_shingles > 0").join(firsts, "doc_id", "left_anti").select("doc_id"), "copies")
    keys = key_rows(documents, length, keys_of).join(copies, "doc_id", "left_anti").select("doc_id", F.explode("keys").alias("key"))
    of_key = Window.partitionBy("key")
    keys = keys.select("key", "doc_id", F.min("doc_id").over(of_key).alias("b"), F.max("doc_id").over(of_key).alias("last"))
    found = stored(keys.where("b < last").drop("last"), "found")

    leaders = found.where("doc_id > b").groupBy("doc_id", "b").count().groupBy("doc_id").agg(
        F.max_by("b", F.struct("count", -F.col("b"))).alias("b"))
    leaders = stored(leaders, "leaders")
    shares = leaders.groupBy("b").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("parts"))
    tasks = leader_tasks(leaders, stored(shares, "shares"))
    links = linked(tasks, "leader", with_leader=True)

    above = links.select(F.col("a").alias("b"), F.col("b").alias("top"))
    labels = links.join(above, "b", "left").select(F.col("a").alias("doc_id"), F.coalesce("top", "b").alias("label"))
    labels = found.select("key", "doc_id").join(stored(labels, "labels"), "doc_id", "left")
    labels = labels.withColumn("label", F.coalesce("label", "doc_id"))
    open_keys = labels.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    scope = F.col("key").bitwiseAND(F.lit(2**SCOPE_BITS - 1)).alias("scope")
    left = labels.join(stored(open_keys.select("key", "low"), "open-keys"), "key")
    left = stored(left.select("doc_id", F.struct(scope, "label").alias("label"), F.struct(scope, F.col("low").alias("label")).alias("low")).distinct(), "left")
    clusters = connected_groups(left.where("label != low").select(F.col("low").alias("a"), F.col("label").alias("b")).distinct())
    clusters = stored(clusters.select(F.col("team").alias("label"), F.col("group").alias("cluster")), "clusters")
    members = left.select("doc_id", "label").distinct().join(clusters, "label").join(firsts, "doc_id")
    more = linked(block_tasks(stored(members, "members"), stored), "block", with_leader=False)

    groups = connected_groups(links.unionByName(more).distinct()).select(F.col("team").alias("first"), "group")
    reached = classes.join(groups, "first", "left").select(
        *same_set, F.coalesce("group", "first").alias("component_id"))
    return sets.join(stored(reached, "reached"), same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
