"""Language of texts by cross-parsing with labelled text.

For every language, a suffix automaton holds all substrings of a stretch of its running text. A
new text is parsed from left to right into phrases, each the longest run of characters that the
automaton knows, across the borders of words. Few phrases mean that the text is made of what the
language is made of. Their number, times the bits that it takes to name a place in the
language's text, is the text's length in that language, and the shortest wins; ties go to the
first name.

Only letters, in lower case, are read, with one blank between words. A text without letters, or
a null one, is undetermined, and so is every text if nothing was learned. Copies of a text teach
no more than one. Repeated rows are predicted alike, and each is returned.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.memory import kept
from matchday.sources.tables import read_table

UNDETERMINED = "und"
#: Different texts expected in the training sample of each language, and the characters of
#: running text kept of them, shared out among the texts.
TRAINING_DOCUMENTS = 150
TRAINING_CHARACTERS = 40_000
#: A text with more bits for each letter than this is in none of the languages.
MOST_BITS = 12.0
#: Shorter texts count as this long, since a few letters prove nothing.
LEAST_LETTERS = 20

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case. Other characters that count as parts of words, such as
    fractions, are left out."""
    found = _WORD.findall(text.lower())
    if text.isascii() or all(map(str.isalpha, found)):
        return found
    return "".join(c if c.isalpha() else " " for c in text.lower()).split()


def running_words(text: str | None) -> tuple[str, int]:
    """The words with one blank around each, and the number of their letters."""
    words = words_of(text or "")
    running = f" {' '.join(words)} "
    return running, len(running) - len(words) - 1 if words else 0


Model = tuple[tuple[str, str], ...]


class SuffixAutomaton:
    """The smallest automaton that accepts exactly the substrings of a text."""

    def __init__(self, text: str):
        after: list[dict[str, int]] = [{}]
        self.bits = math.log2(len(text) + 1)
        link, length, last = [-1], [0], 0
        for c in text:
            state = len(length)
            length.append(length[last] + 1)
            after.append({})
            link.append(0)
            p = last
            while p >= 0 and c not in after[p]:
                after[p][c] = state
                p = link[p]
            if p >= 0:
                q = after[p][c]
                if length[q] == length[p] + 1:
                    link[state] = q
                else:
                    copy = len(length)
                    length.append(length[p] + 1)
                    after.append(dict(after[q]))
                    link.append(link[q])
                    while p >= 0 and after[p].get(c) == q:
                        after[p][c] = copy
                        p = link[p]
                    link[q] = link[state] = copy
            last = state
        # States lead straight to each other, which saves a look-up for each character.
        states: list[dict[str, dict]] = [{} for _ in after]
        for state, steps in zip(states, after):
            state.update((c, states[i]) for c, i in steps.items())
        self.start = states[0]

    def phrases(self, text: str) -> int:
        """Into how many longest matches the text falls; an unknown character is one."""
        start = self.start
        count, state = 1, start
        for c in text:
            after = state.get(c)
            if after is None:
                count += state is not start
                after = start.get(c)
                if after is None:
                    count += 1
                    after = start
            state = after
        return count - (state is start)


class Parser:
    """Predicts the languages of texts."""

    def __init__(self, model: Model):
        self.names = [name for name, _ in model]
        self.automata = [SuffixAutomaton(text) for _, text in model]

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """The language, by how much it is shorter than the next one (0 to 1), and its bits
        for each letter."""
        running, letters = running_words(text)
        if not letters or not self.names:
            return UNDETERMINED, 0.0, 0.0
        bits = [a.phrases(running) * a.bits for a in self.automata]
        order = sorted(range(len(bits)), key=lambda i: (bits[i], self.names[i]))
        lead = 1 - bits[order[0]] / bits[order[1]] if len(order) > 1 else 1.0
        return self.names[order[0]], lead, bits[order[0]] / max(letters, LEAST_LETTERS)

    def knows(self, text: str | None, most_bits: float) -> bool:
        """Whether the predicted language has at most so many bits for each letter. It has the
        fewest, so any language that keeps to them answers for it, and the rest need no parsing."""
        running, letters = running_words(text)
        return letters > 0 and any(
            a.phrases(running) * a.bits / max(letters, LEAST_LETTERS) <= most_bits for a in self.automata)


def parser(model: Model) -> Parser:
    """The worker process's parser, built once for many tasks."""
    return kept(Parser, model)


def stretch(text: str, size: int) -> str:
    """About ``size`` characters of running words, from a place that the text decides and round
    to its beginning; all words if there are fewer."""
    words = words_of(text)
    at = zlib.crc32(text.encode()) % max(len(words), 1)
    chosen: list[str] = []
    for word in words[at:] + words[:at]:
        if size <= 0:
            break
        chosen.append(word)
        size -= len(word) + 1
    return " ".join(chosen)


def learn_languages(labelled: DataFrame) -> Model:
    """Each language's name and running text from a sample of its documents.

    ``labelled`` has text and lang. The sample is drawn by a hash of the text, with a rate for
    each language that makes its expected number of different texts ``TRAINING_DOCUMENTS``.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("key"))
    counts = {lang: n for lang, n in labelled.select("lang", "key").distinct().groupBy("lang").count().collect()}
    if not counts:
        return ()
    rate = F.lit(0.0)
    for lang, n in counts.items():
        rate = F.when(F.col("lang") == lang, TRAINING_DOCUMENTS / n).otherwise(rate)
    drawn = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    found: dict[str, list[str]] = {lang: [] for lang in counts}
    for lang, text in labelled.where(drawn < rate).dropDuplicates(["lang", "key"]).select("lang", "text").toLocalIterator():
        found[lang].append(stretch(text, math.ceil(TRAINING_CHARACTERS / min(counts[lang], TRAINING_DOCUMENTS))))
    running = {lang: " ".join(filter(None, sorted(parts))) for lang, parts in found.items()}
    return tuple((lang, f" {running[lang]} ") for lang in sorted(running) if running[lang])


def predict_languages(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred, score and bits of every document; only its text is read."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*map(parser(model).predict, batch["text"].to_pylist()))) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found[0], pa.string()), *(pa.array(x, pa.float64()) for x in found[1:])],
                ["doc_id", "lang_pred", "score", "bits"])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, lang_pred string, score double, bits double")


def keep_known_languages(documents: DataFrame, model: Model, most_bits: float = MOST_BITS) -> DataFrame:
    """The documents in one of the languages, with all their columns; all documents if no
    language was learned."""
    if not model:
        return documents

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = parser(model).knows
            yield batch.filter(pa.array([known(text, most_bits) for text in batch["text"].to_pylist()], pa.bool_()))

    return documents.mapInArrow(rows, documents.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from the training, by the checksum of its key."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labels."""
    documents = read_table(spark, tables_dir, "documents")
    model = learn_languages(documents.where(~held_out()))
    found = predict_languages(documents, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits")
