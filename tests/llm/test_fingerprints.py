"""Fingerprints of short texts, of copies and of texts that differ in few terms."""

import random

from pyspark.sql import functions as F

from matchday.llm import fingerprints


def test_copies_agree_and_changed_texts_stay_close(spark):
    pick = random.Random(1)
    made = lambda: [f"term{int(pick.paretovariate(0.4)) % 5000}" for _ in range(pick.choice([60, 100, 400]))]
    rows = []
    for _ in range(150):
        words = made()
        rows.append((" ".join(words), " ".join(words), " ".join(words[: -len(words) // 10]), " ".join(made())))
    frame = spark.createDataFrame([*rows, ("", "", "!?", None)], "text string, copy string, changed string, other string")
    bitmap = fingerprints.lexicon(frame)
    for name in frame.columns:
        frame = frame.withColumn(name, F.coalesce(name, F.lit("")))
        frame = fingerprints.with_fingerprint(frame, name, f"{name}_print", bitmap)
    near = lambda c: fingerprints.likeness(F.col("text_print"), F.col(f"{c}_print")).alias(c)
    found = frame.select(near("copy"), near("changed"), near("other")).collect()
    assert all(r.copy == 1 for r in found)
    mean = lambda c: sum(r[c] for r in found[:-1]) / len(rows)
    assert mean("changed") > 0.2 > 0.05 > mean("other")


def test_short_texts_keep_their_terms(spark):
    words = [f"word{i}" for i in range(60)]
    rows = [(w, f"{w} {words[i - 1]} {words[i - 2]} {words[i - 3]}", f"{w} {words[i - 1]} {words[i - 2]} other") for i, w in enumerate(words)]
    frame = spark.createDataFrame(rows, "word string, text string, changed string")
    bitmap = fingerprints.lexicon(frame)
    for name in frame.columns:
        frame = fingerprints.with_fingerprint(frame, name, f"{name}_print", bitmap)
    found = frame.select("word_print", fingerprints.likeness(F.col("text_print"), F.col("changed_print")).alias("near")).collect()
    assert len({tuple(r.word_print) for r in found}) == len(words)
    assert sum(r.near > 0 for r in found) >= 55
