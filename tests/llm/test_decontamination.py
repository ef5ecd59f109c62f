"""Benchmark passages: edit distances against the plain recurrence, and planted passages."""

import random

import pytest

from matchday.llm import decontamination as d


def plain_distance(pattern, text):
    row = list(range(len(pattern) + 1))
    best = (row[-1], 0)
    for end, c in enumerate(text, 1):
        new = [0]
        for i, p in enumerate(pattern):
            new.append(min(row[i] + (p != c), row[i + 1] + 1, new[i] + 1))
        row = new
        best = min(best, (row[-1], end))
    return best


def test_distance_equals_plain_recurrence():
    pick = random.Random(7)
    word = lambda n: "".join(pick.choice("abc") for _ in range(n))
    for _ in range(300):
        pattern, text = word(pick.randrange(1, 12)), word(pick.randrange(20))
        assert d.nearest(pattern, text) == plain_distance(pattern, text)


@pytest.fixture(scope="module")
def items():
    pick = random.Random(8)
    return [(i, " ".join(f"{pick.choice('aeiou')}{pick.randrange(10**4)}" for _ in range(30))) for i in range(30)]


def test_passages_with_edits_within_the_budget_are_found(spark, items):
    pick = random.Random(9)
    rows, expected = [], set()
    for doc_id in range(200):
        item_id, text = pick.choice(items)
        budget = len(text) * d.EDITS // 100
        edits = pick.choice([0, 1, budget, 4 * budget])
        letters = list(text)
        for i in pick.sample(range(len(letters)), edits):
            letters[i] = pick.choice(["", "#", letters[i] + "#"])
        before = "İ start " * pick.randrange(3)
        passage = "".join(letters).upper().replace(" ", "\n")
        rows.append((doc_id, before + passage + " end"))
        if edits <= budget:
            expected.add((doc_id, item_id))
    rows += [(900, None), (901, ""), (902, items[0][1] + " and " + items[0][1]), (903, "cleaning " * 5000),
             (904, "Now: Extra\nminute!")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items, items[3], (77, None), (78, "clean"), (79, ""), (80, "extra minute")], "item_id long, text string")
    found = d.find_passages(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.doc_id < 900} == expected
    assert sorted((r.start, r.end, r.edits) for r in found if r.doc_id > 899) == [
        (0, len(items[0][1]), 0), (5, 17, 0), (len(items[0][1]) + 5, 2 * len(items[0][1]) + 5, 0)]
    kept = {r.doc_id for r in d.keep_clean(documents, benchmark).collect()}
    assert kept == {r[0] for r in rows} - {x for x, _ in expected} - {902, 904}


def test_blocks_of_a_large_benchmark_find_the_same(spark, items, monkeypatch):
    documents = spark.createDataFrame(items, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(d, "BLOCK_CHARACTERS", 1500)
    assert d.find_passages(documents, benchmark).where("doc_id = item_id and edits = 0").count() == len(items)
    assert d.find_passages(documents, benchmark.where("1 = 0")).count() == 0
