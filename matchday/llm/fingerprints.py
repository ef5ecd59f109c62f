"""Document fingerprints from the terms that say most about a text.

A term's inverse document frequency tells how common it is. Very common terms occur in
unrelated documents and very rare ones are often misspelt, so only those in a band between
count. Their hashes are sorted and hashed once for each of several random subsets of the
lexicon: a small change to a text leaves the hash of most small subsets as it was.

Subsets come in levels, each with terms a quarter as dense as the one before, so that short
and long texts alike have some levels with a few terms in each subset. The coarsest level
covers the whole lexicon, so every term counts. The likeness of two fingerprints is the share
of equal hashes at the finest level that has enough terms, or else at the coarsest.

Everything is built from column expressions. The lexicon is a bitmap of fixed size over
hashes of terms, so a few terms outside the band pass too, the same ones in every text. A
text without terms in the band uses all its terms. A null text is empty; all texts without
terms have the same fingerprint. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms in more than the first and fewer than the second share of documents are kept.
BAND = (0.001, 0.05)
LEXICON_BITS = 19
LEVELS = [4, 6, 8, 10, 12]
SUBSETS = 16
#: A level counts if this many subsets have a term in either text.
LEAST_SUBSETS = 8


def term_hashes(text: Column) -> Column:
    """The distinct lower-case runs of letters and digits of a text, as sorted hashes."""
    terms = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    return F.array_sort(F.transform(F.array_remove(terms, ""), lambda t: F.xxhash64(t)))


def lexicon(documents: DataFrame) -> Column:
    """A bitmap of the terms in the band, as a constant.

    At most ``average number of terms / BAND[0]`` terms are in the band, at any size of the
    table, so the bitmap does not fill up.
    """
    total = documents.count()
    terms = documents.select(F.explode(term_hashes(F.col("text"))).alias("term")).groupBy("term").count()
    low, high = (total * share for share in BAND)
    kept = terms.where((F.col("count") > low) & (F.col("count") < max(high, 2)))
    bit = F.col("term").bitwiseAND(F.lit(2**LEXICON_BITS - 1))
    words = kept.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(term & 63 as int))")).alias("bits"))
    bits = dict(map(tuple, words.collect()))
    told = ",".join(str(bits.get(i, 0)) for i in range(2 ** (LEXICON_BITS - 6)))
    return F.split(F.lit(told), ",").cast("array<bigint>")


def with_fingerprint(rows: DataFrame, text: str, name: str, bitmap: Column) -> DataFrame:
    """The rows with one hash for each subset of the lexicon, 0 where the text has no term of
    it. Each step is a column of its own, so that Spark plans and computes it once."""
    word = lambda t: F.shiftright(t.bitwiseAND(F.lit(2**LEXICON_BITS - 1)), 6).cast("int") + 1
    known = lambda t: F.getbit(F.element_at(bitmap, word(t)), t.bitwiseAND(F.lit(63)).cast("int")) == 1
    kept = rows.columns
    rows = rows.withColumn("_terms", term_hashes(F.col(text)))
    rows = rows.withColumn("_inside", F.filter("_terms", known))
    rows = rows.withColumn("_chosen", F.when(F.size("_inside") > 0, F.col("_inside")).otherwise(F.col("_terms")))
    left, hashes = "_chosen", []
    for level in LEVELS:
        some, order, back = (f"_{kind}{level}" for kind in ("some", "order", "back"))
        # The first subsets of a level lie within those of the level before.
        rows = rows.withColumn(some, F.filter(left, lambda t: subset(t, level) < SUBSETS))
        rows = rows.withColumn(order, F.transform(some, lambda t: subset(t, level)))
        rows = rows.withColumn(back, F.reverse(order))
        hashes.append(subset_hashes(F.col(some), F.col(order), F.col(back)))
        left = some
    return rows.withColumn(name, F.concat(*hashes)).select(*kept, name)


def subset(term: Column, level: int) -> Column:
    """The number of a term's subset at a level, which cuts the lexicon into 2**level subsets."""
    # The upper bits of a hash are independent of those that place it in the bitmap.
    return F.shiftrightunsigned(term, 64 - level)


def subset_hashes(terms: Column, order: Column, back: Column) -> Column:
    """A hash of the terms in each of the first subsets, 0 for none. ``order`` has the subset of
    each term and ``back`` the same from the end: terms are sorted, so those of a subset stand
    together, between its first and its last place."""

    def hashed(s: Column) -> Column:
        first = F.array_position(order, s).cast("int")
        n = F.size(terms) + 2 - first - F.array_position(back, s).cast("int")
        return F.when(first == 0, 0).otherwise(F.hash(F.slice(terms, first, n)))

    return F.transform(F.array(*(F.lit(s).cast("long") for s in range(SUBSETS))), hashed)


def likeness(a: Column, b: Column) -> Column:
    """From 0 for fingerprints without a common hash to 1 for equal ones."""
    shares = []
    for k in reversed(range(len(LEVELS))):
        pairs = F.arrays_zip(F.slice(a, k * SUBSETS + 1, SUBSETS).alias("a"), F.slice(b, k * SUBSETS + 1, SUBSETS).alias("b"))
        either = F.size(F.filter(pairs, lambda p: (p["a"] != 0) | (p["b"] != 0)))
        same = F.size(F.filter(pairs, lambda p: (p["a"] != 0) & (p["a"] == p["b"])))
        shares.append(F.when(either >= (LEAST_SUBSETS if k else 1), same / either))
    return F.when(a == b, 1.0).otherwise(F.coalesce(*shares))


def as_text(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(2**32 - 1))), 8, "0")), "")
