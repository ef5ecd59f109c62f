"""Secrets in texts, by fixed patterns and by character statistics.

Patterns find values assigned to names like ``password``, access keys and long hexadecimal
numbers. Secrets without such a mark look random: two first-order Markov models of
characters, one of random strings and one of ordinary identifiers, give every long token a
log-likelihood ratio, and tokens that are much more likely random count as well.

Everything is a column expression; only the table of the ratios of all pairs of characters,
whose size is fixed, passes the driver. Positions count code points. A null text counts as
empty. Repeated rows give one row each. Other columns are kept by ``redact`` and ignored by
``find_secrets``.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.sources.tables import read_table

#: Kind, pattern, the group whose length counts, and its least length, in order of report.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
MARKS = "+/=_-"
ALPHABET = string.ascii_letters + string.digits + MARKS
LONG_TOKEN = r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{20,}"
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"

#: The model learns from this many documents, those with the smallest hashes of their keys.
TRAINING_DOCUMENTS = 500
#: Least mean log-likelihood ratio for a character of a random token, in nats.
LEAST_RATIO = 0.7
BACKOFF = 20
#: Words that names in code and paths are made of; texts in prose may lack their letter pairs.
CODE_WORDS = (
    "abstract action adapter address after application array attribute base before begin block boolean bridge buffer build button "
    "byte cache call channel check child class client close code collection color column command common component config "
    "connection constant container content context controller convert copy count create current data database date debug "
    "default delete description device dialog directory document double element empty engine entity error event example "
    "exception execute export extension factory field file filter first float folder format frame function generator get global "
    "group handler hash header height helper home image import index input insert instance integer interface internal invalid "
    "item iterator job json key label language last layer layout length level library line link list listener load local lock "
    "logger long manager map match max memory message metadata method min model module mouse name network next node number "
    "object observer offset operation option order output package page parent parser password path pattern plugin point "
    "policy pool position prefix previous process profile project property protocol provider proxy public query queue random "
    "range read record reference registry remove render report request resource response result return role root row schema "
    "scroll search section select sequence server service session set shape singleton size socket sort source stack start "
    "state static status stop storage strategy stream string style subject suffix switch sync system table tag target task "
    "template test text thread time token tools total trace transaction transform tree trigger type unique update upload url "
    "user users util valid value variable vector version video view visible width window worker wrapper write xml zone"
)


def labelled_tokens(documents: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """token and random: digests of some documents written in the alphabets that secrets use,
    and ordinary tokens: the documents' words and decimal numbers joined as in identifiers, also
    in mixed case, paths, dates and queries, long numbers, and runs of one character as in rules and borders.

    Blanks part the tokens of one row.
    """
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = documents.select("doc_id", "text").join(chosen, "doc_id", "left_semi").where("text is not null")
    digest = F.sha2(F.concat_ws("-", F.col("doc_id").cast("string"), "text"), 512)
    words = F.concat_ws(" ", F.regexp_replace("text", "[^A-Za-z]*[0-9][^ ]*|[^A-Za-z]+", " "), F.lit(CODE_WORDS))
    joined = lambda mark: F.concat_ws(
        " ", F.translate(words, " ", mark), F.regexp_replace(digest, "[a-f]+", mark), F.repeat(F.lit(mark), F.size(F.split(words, " "))))
    doubled = " ".join(12 * c for c in string.ascii_letters)
    capitals = F.initcap(words)
    ordinary = [*map(joined, MARKS), F.translate(capitals, " ", ""), F.translate(capitals, " ", "/"), F.translate(F.upper(words), " ", "_"), F.regexp_replace(digest, "[a-f]+", ""), F.lit(doubled)]
    # Padding is not random.
    base64 = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    return texts.select(
        F.explode(
            F.array(
                *(F.struct(token.alias("token"), F.lit(False).alias("random")) for token in ordinary),
                F.struct(digest.alias("token"), F.lit(True).alias("random")),
                F.struct(base64.alias("token"), F.lit(True).alias("random")),
                F.struct(F.reverse(base64).alias("token"), F.lit(True).alias("random")),
                F.struct(F.upper(F.regexp_replace(base64, "[^A-Za-z0-9]", "")).alias("token"), F.lit(True).alias("random")),
            )
        ).alias("sample")
    ).select("sample.*")


def pair_ratios(samples: DataFrame) -> list[float]:
    """For each pair of characters of the alphabet, how much likelier random strings have
    the second after the first than identifiers, as a logarithm.

    Rare first characters lean on the overall share of the second, which counts as
    ``BACKOFF`` further pairs.
    """
    size = len(ALPHABET)
    letters = samples.where(F.length("token") > 1).select("random", F.split("token", "").alias("c"))
    pairs = F.zip_with(F.expr("slice(c, 1, size(c) - 1)"), F.expr("slice(c, 2, size(c) - 1)"), lambda a, b: F.concat(a, b))
    counts = letters.select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count()
    seen = {True: np.zeros((size, size)), False: np.zeros((size, size))}
    for random, pair, n in counts.where(F.col("pair").rlike("^[A-Za-z0-9+/=_-]{2}$")).collect():
        seen[random][ALPHABET.index(pair[0]), ALPHABET.index(pair[1])] = n

    def chance(table: np.ndarray) -> np.ndarray:
        overall = (table.sum(axis=0) + 1) / (table.sum() + size)
        return (table + BACKOFF * overall) / (table.sum(axis=1, keepdims=True) + BACKOFF)

    return np.log(chance(seen[True]) / chance(seen[False])).ravel().tolist()


def spans_of(text: Column, pattern: str, kind: str, rank: int, keep) -> Column:
    """The leftmost non-overlapping matches that ``keep`` accepts, with their positions.

    The text between matches and the matches themselves alternate, so their lengths add up
    to the positions.
    """
    rest = F.transform(F.split(text, pattern, -1), F.length)
    found = F.arrays_zip(rest.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        end = begin + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        kept = F.when(x["hit"].isNotNull() & keep(x["hit"]), F.array(span)).otherwise(F.array().cast(SPAN))
        return F.struct(end.alias("at"), F.concat(done["spans"], kept).cast(SPAN).alias("spans"))

    spans = F.aggregate(found, start, step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def mean_ratio(token: Column, ratios: list[float]) -> Column:
    """The mean of the ratios of a token's pairs of neighbouring characters."""
    table = F.expr(f"array({','.join(f'{x:.4f}D' for x in ratios)})")
    code = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    first, second = F.slice(code, 1, F.length(token) - 1), F.slice(code, 2, F.length(token) - 1)
    each = F.zip_with(first, second, lambda a, b: F.element_at(table, (a - 1) * len(ALPHABET) + b))
    return F.aggregate(each, F.lit(0.0), lambda a, b: a + b) / (F.length(token) - 1)


def with_spans(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """The documents with ``_base``, the spans of the patterns, and ``_all``, both sorted by
    start; a random token that overlaps a pattern's span is part of it already."""
    text = F.coalesce("text", F.lit(""))
    base = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        # Called before the loop goes on, so the current pattern applies.
        counted = lambda hit: F.length(F.regexp_extract(hit, pattern, group)) >= least
        base.append(spans_of(text, pattern, kind, rank, counted))
    tokens = spans_of(text, LONG_TOKEN, "random", len(PATTERNS), lambda hit: mean_ratio(hit, ratios) >= LEAST_RATIO)
    return (
        documents.withColumn("_base", F.array_sort(F.concat(*base)))
        .withColumn("_tokens", tokens)
        .withColumn("_all", F.array_sort(F.concat("_base", F.filter("_tokens", lambda t: ~F.exists(
            "_base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))))))
        .drop("_tokens")
    )


def find_secrets(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base_sha256, spans and n_random."""
    told = lambda c: F.concat_ws(",", F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter("_all", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return with_spans(documents.select("doc_id", "text"), ratios).select(
        "doc_id", *(count(kind) for kind, *_ in PATTERNS), F.sha2(told("_base"), 256).alias("base_sha256"),
        told("_all").alias("spans"), count("random"),
    )


def redact(documents: DataFrame, ratios: list[float], mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark`` and n_chars set to match."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        new = F.when(s["start"] >= done["at"], F.concat(done["text"], gap, F.lit(mark))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), new.alias("text"))

    rest = lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    text = F.when(F.size("_all") > 0, F.aggregate("_all", start, step, rest)).otherwise(F.col("text"))
    found = with_spans(documents, ratios).withColumn("text", text)
    if "n_chars" in documents.columns:
        found = found.withColumn("n_chars", F.when(F.size("_all") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return found.select(documents.columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All secrets of every document."""
    documents = read_table(spark, tables_dir, "documents")
    return find_secrets(documents, pair_ratios(labelled_tokens(documents)))
