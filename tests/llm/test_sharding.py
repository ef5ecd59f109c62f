"""Rendezvous sharding: shares, slots and the moves when a shard is added."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchday.llm import sharding


def test_slots_sizes_and_moves(spark):
    rows = [(i, None if i % 50 == 0 else "é" * (i % 7), 1) for i in range(4000)] + [(7, "é" * 7, 2)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    found = sharding.assign_shards(frame, "doc_id", [1.0] * 9 + [3.0]).collect()
    assert len(found) == len(rows)
    text = {i: (t or "").encode() for i, t, _ in rows}
    assert all(r["size"] == len(text[r["doc_id"]]) + 16 for r in found if r["doc_id"] != 7)
    assert all(r["text_crc32"] == zlib.crc32(text[r["doc_id"]]) for r in found if r["doc_id"] != 7)
    slots = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(r["grown_shard"] in (r["shard"], 10) for r in found)
    share = Counter(r["shard"] for r in found)
    assert all(200 < share[i] < 470 for i in range(9)) and 800 < share[9] < 1200
    assert len({r["shard"] for r in found if r["doc_id"] == 7}) == 1


def test_empty_table_null_key_and_bad_weights(spark):
    frame = spark.createDataFrame([(None, "a"), (None, None)], "doc_id long, text string")
    assert sharding.assign_shards(frame.where("1 = 0"), "doc_id", [1.0, 1.0]).count() == 0
    assert sharding.assign_shards(frame, "doc_id", [1.0]).agg(F.sum("slot")).first()[0] == 1
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("doc_id"), [1.0, 0.0])
