"""Token files: exact round trips of ids, and the properties of the code."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from matchday.llm import token_files
from matchday.llm.tokens import PieceTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("kinds", [1, 2, 3, 500, 30_000])
def test_codes_are_short_prefix_codes_and_ids_return(kinds):
    random = np.random.default_rng(kinds)
    counts = np.maximum(1, (1e12 * 0.5 ** np.arange(kinds)).astype(np.int64)) if kinds < 1000 else random.integers(1, 10**6, kinds)
    lengths = token_files.code_lengths(counts)
    assert lengths.max() <= token_files.LONGEST and sum(0.5 ** lengths.astype(float)) <= 1
    ids = np.sort(random.permutation(49_408)[:kinds])
    codec = token_files.Codec(ids, lengths)
    for size in (1, 127, 128, 129, 5000):
        run = ids[random.integers(0, kinds, size)]
        payload, marks = codec.encode(run)
        assert np.array_equal(codec.decode(payload, marks, size), run)


def test_files_return_every_document_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    texts = [None, "", "Goal! " * 900, *(f"Été {i} won {i * i}:0 at home" for i in range(400)), " \n "]
    rows = [((i * 37) % 1009 - 500, t, "x") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(4)
    token_files.write_token_files(frame, PATH, f"{scratch}/files")
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/files").collect()}
    start = 0
    rows.sort(key=lambda r: r[0])
    for (doc_id, _, _), ids in zip(rows, PieceTokenizer(PATH, False).encode(pa.array([t for _, t, _ in rows]))):
        ids = np.append(ids, 2).astype("<u4")
        row = found.pop(doc_id)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        assert row.ids == ids.tolist()
        start += len(ids)
    assert not found


def test_empty_table(spark, scratch):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), PATH, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_new_words_are_encoded_together():
    own = PieceTokenizer(PATH, False)
    plain, texts = own.tokenizer, []

    class Counted:
        def encode_batch_fast(self, batch, **options):
            texts.extend(batch)
            return plain.encode_batch_fast(batch, **options)

    own.tokenizer = Counted()
    # Made-up words, some with control characters, combining marks and endings of their own.
    words = [f"W{chr(97 + i % 26)}{i}" for i in range(2000)] + ["\x01", "a\x01b", "\x1c", "́e", "It's", "'S", "ΟΔΟΣ", "$$$", "x.y,z."]
    text = "  " + " ".join(words) + "\n \x01"
    (found,) = own.encode(pa.array([text]))
    assert found.tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(texts) < 50
