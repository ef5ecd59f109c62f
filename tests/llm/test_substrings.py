"""Removal of repeated passages against a search of all windows."""

import hashlib
import random

import pytest

from matchday.llm import substrings


def expected(rows, length):
    first, out = {}, {}
    words = {d: (t or "").encode().split() for d, t in rows}
    for d in sorted(words):
        own = words[d]
        gone = set()
        for i in range(len(own) - length + 1):
            if first.setdefault(tuple(own[i : i + length]), d) < d:
                gone.update(range(i, i + length))
        kept = b" ".join(w for i, w in enumerate(own) if i not in gone)
        out[d] = (len(own), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode())
    return out


def test_equals_search_of_all_windows(spark):
    pick = random.Random(4)
    word = lambda: f"w{pick.randrange(3000)}"
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 80, 200)]
    rows = []
    for _ in range(60):
        text = []
        for _ in range(pick.randrange(4)):
            text += [word() for _ in range(pick.randrange(40))]
            passage = pick.choice(passages)
            cut = pick.randrange(3)
            text += passage[cut:]
        rows.append(" ".join(text))
    rows += [None, "", "  ", "again " * 300, "again " * 120, rows[5], "\n".join(passages[4])]
    pick.shuffle(rows)
    rows = list(enumerate(rows))
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, anchor string").repartition(5)
    found = {r[0]: tuple(r[1:]) for r in substrings.without_repeated_passages(frame).collect()}
    assert found == expected(rows, 50)
    assert sum(r[1] for r in found.values()) > 1000


def test_cover_has_every_distance():
    assert {(a - b) % substrings.PERIOD for a in substrings.COVER for b in substrings.COVER} == set(range(substrings.PERIOD))


def test_empty_table_and_short_windows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert substrings.without_repeated_passages(empty).count() == 0
    with pytest.raises(ValueError):
        substrings.without_repeated_passages(empty, length=20)
