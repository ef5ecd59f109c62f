"""Near duplicates by MinHash signatures that come from two permutations.

The first permutation shuffles the universe of shingles. The second, shifted in a circle by one
more place for each coordinate, gives all coordinates of a signature: each is the least value
among the set's shingles. Coordinates are cut into bands, and sets that agree on a whole band
are compared on their full sets. Two sets of similarity s miss each other in all bands with a
probability of (1 - s ** ROWS) ** BANDS: below one in a hundred million at 0.85, and three in a
million at 0.8.

How shared bands become groups, and what null and short texts give, is told in ``linked_sets``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.linked_sets import SCOPE_BITS, linked_groups
from matchday.llm.words import mix
from matchday.sources.tables import read_table

BANDS = 32
ROWS = 5
#: Sets pass through the permutation this many shingles at a time, to stay in a core's cache.
LOT = 1 << 16


def permuted(places: np.ndarray, out: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """A permutation of all unsigned 32-bit numbers: each step can be undone."""
    np.multiply(places, np.uint32(0x9E3779B1), out=out)
    np.right_shift(out, np.uint32(15), out=spare)
    np.bitwise_xor(out, spare, out=out)
    np.multiply(out, np.uint32(0x85EBCA77), out=out)
    np.right_shift(out, np.uint32(13), out=spare)
    np.bitwise_xor(out, spare, out=out)
    return np.multiply(out, np.uint32(0xC2B2AE3D), out=out)


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each set; no set may be empty."""
    lengths = np.array([len(s) for s in sets])
    # The universe has 2 ** 32 places; the upper half of a mixed hash is a shuffled place.
    places = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    out, spare = np.empty_like(places), np.empty_like(places)
    starts = np.cumsum(lengths) - lengths
    found = np.empty((size, len(sets)), np.uint32)
    for k in range(size):
        found[k] = np.minimum.reduceat(permuted(places, out, spare), starts)
        places += np.uint32(1)
    return found.T


def band_keys(sets: list[np.ndarray], bands: int = BANDS, rows: int = ROWS) -> list[np.ndarray]:
    """The keys of each set, one for each band; an empty set has none."""
    keys = [np.zeros(0, np.uint64)] * len(sets)
    at = 0
    while at < len(sets):
        some, size = [], 0
        while at < len(sets) and size < LOT:
            if len(sets[at]):
                some.append(at)
                size += len(sets[at])
            at += 1
        if some:
            found = signatures([sets[i] for i in some], bands * rows).reshape(len(some), bands, rows)
            total = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(some), bands))
            for row in range(rows):
                total = mix((total << np.uint64(1)) + total + found[:, :, row])
            for i, own in zip(some, total):
                keys[i] = own >> np.uint64(SCOPE_BITS) << np.uint64(SCOPE_BITS)  # one scope for all
    return keys


def near_duplicates(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept: whether the document has the smallest doc_id
    of its group.

    Documents link when ``100 * shared >= percent * united`` for their sets of shingles of
    ``length`` words.
    """
    groups = linked_groups(documents, length, percent, band_keys)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document at a similarity of 0.85 on shingles of five words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)
