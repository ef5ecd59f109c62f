"""MinHash groups against a comparison of all pairs."""

import numpy as np
import pytest

from matchday.llm import linked_sets, minhash
from tests.llm.test_jaccard import edited_copies, expected


@pytest.mark.parametrize("percent, block", [(85, 3), (80, 512)])
def test_groups_equal_comparison_of_all_pairs(spark, percent, block, monkeypatch):
    monkeypatch.setattr(linked_sets, "BLOCK_DOCUMENTS", block)
    rows = edited_copies(percent + 1)
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int")
    found = minhash.near_duplicates(frame, 5, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows, 5, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_a_large_group_costs_about_one_comparison_a_document(spark):
    """Copies of one invented text, each with a word of its own."""
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*words[: i % 190], f"x{i}", *words[i % 190 :]])) for i in range(1500)]
    frame = spark.createDataFrame([*rows, (-1, None), (-2, "")], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in minhash.near_duplicates(frame).collect()}
    assert found == {i: 0 for i, _ in rows} | {-1: -1, -2: -2}


def test_the_second_permutation_gives_each_place_once():
    places = np.arange(1 << 20, dtype=np.uint32) * np.uint32(4096)
    found = minhash.permuted(places, np.empty_like(places), np.empty_like(places))
    assert len(np.unique(found)) == len(places)


def test_coordinates_agree_as_often_as_the_sets_do():
    pick = np.random.default_rng(3)
    both = pick.integers(0, 2**63, 800).astype(np.uint64)
    x = np.concatenate([both, pick.integers(0, 2**63, 100).astype(np.uint64)])
    y = np.concatenate([both, pick.integers(0, 2**63, 100).astype(np.uint64)])
    found = minhash.signatures([x, y], 4000)
    assert abs((found[0] == found[1]).mean() - 0.8) < 0.03


def test_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
