"""Groups of documents whose sets of word shingles have a high Jaccard similarity.

Two sets with similarity t or more differ in at most H elements, where H follows from
their sizes. The join hashes the universe of shingles into more than H segments, so a
similar pair agrees on a whole segment, and looks for documents that agree on one:

1. Documents with the same set are one class; only its smallest doc_id goes on.
2. Sets fall into size bands. A band has its own number of segments. A set near the lower
   end of its band is also indexed in the band below, where its smaller partners are.
3. Each non-empty segment of a set gives one key. Empty segments agree with half the table
   and give none. Instead, each band has as many spare segments as cost least, and a set
   with more empty ones than that also gives the keys of its segments with one shingle
   deleted. The rare set that even these cannot cover also gives its first H + 1 shingles
   in hash order, of which a similar pair shares one.

How keys become groups, and what null and short texts give, is told in ``linked_sets``.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.linked_sets import SCOPE_BITS, linked_groups
from matchday.llm.words import mix
from matchday.sources.tables import read_table
from matchday.storage import stored

BAND = 1.25


def most_different(larger: int, percent: int) -> int:
    """The largest symmetric difference of two sets of at least ``percent`` similarity
    whose smaller one has at most ``larger`` elements."""
    both = larger + larger * 100 // percent
    return both * (100 - percent) // (100 + percent)


@lru_cache(maxsize=None)
def band_plan(band: int, percent: int) -> tuple[int, int, int, int]:
    """Smallest and largest size of a band, its segments, and how many of them are spare.

    The number of spare segments is the one with the fewest expected keys: one for each
    segment, and one for each shingle of the sets with more empty segments than spare ones.
    """
    low, high = math.ceil(BAND**band), math.ceil(BAND ** (band + 1)) - 1
    least = most_different(high, percent) + 1

    def keys(spare: int) -> float:
        n = least + spare
        mean = n * math.exp(-low / n)
        term = total = math.exp(-mean)
        for k in range(1, spare + 1):
            term *= mean / k
            total += term
        return n + max(0.0, 1 - total) * low

    spare = min(range(0, 4 + least // 2), key=keys)
    return low, high, least + spare, spare


def band_of(size: int) -> int:
    band = int(math.log(size, BAND))
    while size >= math.ceil(BAND ** (band + 1)):
        band += 1
    while size < math.ceil(BAND**band):
        band -= 1
    return band


def set_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """All keys under which a set is indexed."""
    size, found = len(shingles), [np.zeros(0, np.uint64)]
    scope = np.uint64(SCOPE_BITS)
    for band in range(band_of(size) if size else -1, -1, -1):
        low, high, segments, spare = band_plan(band, percent)
        if size * percent > high * 100:
            break  # no partner is as small as this
        if low > high:
            continue  # no whole number lies in this band
        first = len(found)
        salt = np.uint64(band + 1)
        # Sums of two halves stay exact in floating point and need no sorting.
        spread = mix(shingles + salt)
        segment = (spread >> np.uint64(32)).astype(np.int64) * segments >> 32
        value = mix(spread)
        high_half = (value >> np.uint64(32)).astype(np.float64)
        low_half = (value & np.uint64(0xFFFFFFFF)).astype(np.float64)
        count = np.bincount(segment, minlength=segments)
        sums = [np.bincount(segment, half, segments).astype(np.uint64) for half in (high_half, low_half)]
        name = mix(np.arange(segments, dtype=np.uint64) + salt * np.uint64(1 << 32))
        full = count > 0
        found.append(mix(mix(sums[0] + name) + sums[1])[full])
        empty = segments - int(full.sum())
        if empty > spare:
            left = count[segment] > 1
            at = segment[left]
            found.append(mix(mix(sums[0][at] - high_half[left].astype(np.uint64) + name[at])
                             + sums[1][at] - low_half[left].astype(np.uint64)))
        if empty >= spare + 2:
            found.append(mix(shingles[: segments - spare] ^ (salt << np.uint64(40))))
        found[first:] = [own >> scope << scope | np.uint64(band) for own in found[first:]]
    return np.unique(np.concatenate(found))


def similar_groups(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links reach.

    Documents link when ``100 * shared >= percent * united`` for their sets of shingles of
    ``length`` words.
    """
    return linked_groups(documents, length, percent, lambda sets: [set_keys(s, percent) for s in sets])


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document at a similarity of 0.9 on shingles of three words."""
    return similar_groups(read_table(spark, tables_dir, "documents"), length=3, percent=90)


def keep_one_of_each(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group, the smallest doc_id stays.

    Rows without a doc_id stay, and so do all rows of a doc_id that stays.
    """
    groups = similar_groups(documents, length, percent).where("component_id != doc_id").select("doc_id")
    # Stored, so that Spark knows how few they are and need not shuffle the texts.
    return documents.join(stored(groups, "near-copies"), "doc_id", "left_anti").select(documents.columns)
