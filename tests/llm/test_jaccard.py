"""The similarity join against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from matchday.llm import jaccard, linked_sets
from matchday.llm.words import sequence_hashes, split_words


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    length = min(length, len(words))
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)} if words else set()


def expected(rows, length, percent):
    sets = {d: shingles(t, length) for d, t in rows}
    root = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                x, y = sets[a], sets[b]
                if x and y and root[b] < root[a] and 100 * len(x & y) >= percent * len(x | y):
                    root[a], changed = root[b], True
    return {d: (len(s), root[d]) for d, s in sets.items()}


def edited_copies(seed):
    """Invented documents of 1 to 90 words with copies that differ in a few words."""
    pick = random.Random(seed)
    rows = []
    for _ in range(25):
        words = [f"w{pick.randrange(400)}" for _ in range(pick.choice([1, 2, 3, 5, 8, 13, 20, 40, 90]))]
        for _ in range(pick.choice([1, 2, 6])):
            copy = list(words)
            for _ in range(pick.choice([0, 0, 1, 1, 2, 3])):
                copy[pick.randrange(len(copy))] = f"w{pick.randrange(400)}"
            rows.append(" ".join(copy))
    pick.shuffle(rows)
    return list(enumerate([*rows, None, "", " \n", rows[0].upper(), rows[0]]))


@pytest.mark.parametrize("length, percent", [(3, 90), (5, 80)])
def test_groups_equal_comparison_of_all_pairs(spark, length, percent, monkeypatch):
    monkeypatch.setattr(linked_sets, "BLOCK_DOCUMENTS", 3)
    rows = edited_copies(percent)
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(frame, length, percent).collect()}
    assert found == expected(rows, length, percent)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_always_share_a_key(percent):
    pick = np.random.default_rng(percent)
    for _ in range(3000):
        size = int(pick.choice([1, 2, 4, 5, 9, 10, 19, 30, 75, 300]))
        x = np.unique(pick.integers(0, 2**63, size).astype(np.uint64))
        most = size * (100 - percent) // percent
        added = int(pick.integers(0, most + 1))
        gone = int(pick.integers(0, max(1, (100 * size - percent * (size + added)) // 100 + 1)))
        y = np.unique(np.concatenate([pick.permutation(x)[gone:], pick.integers(0, 2**63, added).astype(np.uint64)]))
        same = len(np.intersect1d(x, y))
        if len(y) and 100 * same >= percent * (len(x) + len(y) - same):
            assert len(np.intersect1d(jaccard.set_keys(x, percent), jaccard.set_keys(y, percent)))


@pytest.mark.parametrize("percent", [80, 90])
def test_cell_counts_never_part_similar_sets(percent):
    pick = np.random.default_rng(percent)
    for size in [1, 3, 9, 40, 300, 2000] * 10:
        hashes = lambda n: pick.integers(0, 2**64, n, dtype=np.uint64)
        x = np.unique(hashes(size))
        gone = size * (100 - percent) // 100
        sets = [x, np.unique(x[gone:]), np.unique(np.concatenate([x[gone // 2 :], hashes(gone // 2)])), hashes(size + 50)]
        cells = np.array([linked_sets.cell_counts(s) for s in sets]).astype(np.int16)
        sizes = np.array([len(s) for s in sets])
        for i in (1, 2, 3):
            same = len(np.intersect1d(x, sets[i]))
            possible = linked_sets.may_link(sizes[[0, i]], cells[[0, i]], np.array([0, 1]), percent)
            if 100 * same >= percent * (sizes[0] + sizes[i] - same):
                assert possible.all()
            elif i == 3:
                assert not possible.any()


def test_texts_without_a_possible_partner_are_not_compared(spark, monkeypatch):
    pick, compared, sent = random.Random(3), linked_sets.compared, []
    shared = " ".join(f"s{i}" for i in range(60))
    other = lambda i: " ".join(f"d{i}x{pick.randrange(10**6)}" for _ in range(60))
    rows = [(i, f"{shared} {other(i)}") for i in range(40)]
    rows.append((40, rows[0][1] + " end"))

    def counted(tasks, *rest):
        sent.extend(r.doc_id for r in tasks.collect())
        return compared(tasks, *rest)

    monkeypatch.setattr(linked_sets, "compared", counted)
    groups = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in groups.collect()} == {**{i: i for i in range(40)}, 40: 0}
    assert set(sent) == {0, 40}


def test_empty_table(spark):
    assert jaccard.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_of_each_group_stays_with_all_columns(spark):
    text = " ".join(f"w{i}" for i in range(60))
    frame = spark.createDataFrame([(1, text, "a"), (2, text + " end", "b"), (3, None, "c"), (4, "other", "d")],
                                  "doc_id long, text string, key string")
    assert sorted(jaccard.keep_one_of_each(frame).collect()) == [(1, text, "a"), (3, None, "c"), (4, "other", "d")]


def test_words_and_runs_of_words_have_equal_hashes_where_they_are_equal():
    texts = ["a bb\tccc é\x85x", None, "", "ccc é\x85x  A bb\r\n", "bb"]
    words = split_words(pa.array(texts), lower=True)
    assert list(np.diff(words.first)) == [4, 0, 0, 4, 1]
    a, b = words.hashes[:4], words.hashes[4:8]
    assert list(a) == [b[2], b[3], b[0], b[1]] and len(set(a)) == 4
    long = np.tile(a, 40)
    assert len(set(sequence_hashes(long, 50))) == 4 == len(set(sequence_hashes(long, 3)))
    assert sequence_hashes(long, 50)[0] == sequence_hashes(long[4:], 50)[0]
