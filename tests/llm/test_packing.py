"""Packing: every id in one piece, no padding, and fills as close as a search of all sums."""

import os
import random
import tracemalloc
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from matchday.llm import packing
from matchday.llm.tokens import PieceTokenizer

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "a  b", "\n\n x\t\ty \n", "don't WE'LL 12345 x=3;", "é\x85ñ \xa0\xa0z  a　b", "\x1c a\x1fb\x1d c",
       "<|endoftext|>a", "<|ENDOFTEXT|> <|startoftext|>a", "Well,we. x.y .5,a", "é ́x İI ǅ", "emoji 👩‍👩‍👧 ok", "x" * 3000, "  trailing  "]


@pytest.mark.parametrize("remembered", [50, 10**6])
@pytest.mark.parametrize("name, keeps_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_ids_equal_those_of_the_whole_text(name, keeps_space, remembered, monkeypatch):
    monkeypatch.setattr("matchday.llm.tokens.REMEMBERED", remembered)
    pick = random.Random(2)
    texts = ODD + ["".join(pick.choice("aB1 .\n\té'ß中 \x1c") for _ in range(60)) for _ in range(300)]
    own = PieceTokenizer(os.path.join(TOKENIZERS, name), keeps_space)
    plain = Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    for some in (texts[:200], texts[200:], texts):
        for text, ids in zip(some, own.encode(pa.array(some)), strict=True):
            assert list(ids) == plain.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_many_texts_need_little_more_memory_than_few():
    own = PieceTokenizer(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), True)
    texts = pa.array(["one two three four " * 100] * 2000)
    own.encode(texts[:1])
    tracemalloc.start()
    own.encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30_000_000


def test_closest_fill_equals_search_of_all_counts():
    pick = random.Random(3)
    for _ in range(200):
        counts = {pick.randrange(1, 20): pick.randrange(1, 4) for _ in range(4)}
        taken = packing.closest_fill(counts, 30)
        assert taken[max(counts)] >= 1 and all(taken[n] <= counts[n] for n in taken)
        sums = (sum(n * k for n, k in zip(counts, c)) for c in product(*(range(n + 1) for n in counts.values())) if c[list(counts).index(max(counts))])
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= 30)


def test_pieces_hold_every_id_once_without_padding(spark, monkeypatch):
    pick = random.Random(5)
    texts = ODD + [" ".join(pick.choice(["goal", "derby", "Été", "7"]) for _ in range(pick.choice([3, 300, 3000]))) for _ in range(80)]
    rows = list(enumerate(texts))
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int").repartition(3)
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(frame, path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    own = PieceTokenizer(path, True)
    for (doc_id, _), ids in zip(rows, own.encode(pa.array(texts))):
        ids = np.append(ids, np.uint32(0)).astype("<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024 and at & (at - 1) == 0
    assert packing.pack_documents(frame.where("1 = 0"), path).count() == 0
