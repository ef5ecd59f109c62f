"""Runs against a search for every period at every place."""

import random
import re

import numpy as np
import pytest

from matchday.llm import periodic_runs


def brute_force(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                end = i + period
                if end - start >= max(12, 2 * period):
                    found.setdefault((start, end), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def invented_texts():
    pick = random.Random(8)
    texts = [None, "", " \n", "a", "a " * 11, "a " * 12, "a\tb " * 300, "x" + " a b a" * 40]
    for words in [2, 3, 50, 5000]:
        for _ in range(6):
            made = [f"w{pick.randrange(words)}" for _ in range(pick.randrange(700))]
            for _ in range(pick.randrange(4)):
                at = pick.randrange(len(made) + 1)
                piece = made[at : at + pick.choice([1, 5, 6, 7, 30, 140])]
                times = pick.choice([1, 2, 3, 5])
                made[at:at] = piece * times + piece[: pick.randrange(len(piece) + 1)]
            texts.append(pick.choice([" ", "\n", "  "]).join(made))
    return texts


@pytest.mark.parametrize("transformed", [2, 16, 64])
def test_runs_equal_a_search_for_every_period(spark, monkeypatch, transformed):
    monkeypatch.setattr(periodic_runs, "TRANSFORMED", transformed)
    texts = invented_texts()
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in periodic_runs.with_runs(frame).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_force(words)
        again = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in again)


def test_squared_differences_are_exact():
    pick = np.random.default_rng(9)
    blocks, windows = pick.integers(0, 5000, (3, 100)), pick.integers(0, 5000, (3, 299))
    expected = [[((b - w[i : i + 100]) ** 2).sum() % periodic_runs.PRIME for i in range(200)] for b, w in zip(blocks, windows)]
    assert (periodic_runs.squared_differences(blocks, windows) == np.array(expected, np.uint64)).all()


def test_long_texts_of_one_word_or_one_long_period():
    words = np.tile(np.arange(30_000, dtype=np.uint64), 3)
    assert periodic_runs.Runs(words, np.array([0, len(words)])).search() == [(0, len(words), 30_000)]
    assert periodic_runs.Runs(words * np.uint64(0), np.array([0, len(words)])).search() == [(0, len(words), 1)]


def test_empty_table(spark):
    assert periodic_runs.with_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
