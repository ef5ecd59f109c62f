"""Token ids of whole texts by a public tokenizer, which sees each piece of text only once.

The vocabularies in use cut a text at white space, and before a full stop or comma that follows
a letter, before they merge characters. So the ids of a text are those of its pieces in order.
Each worker process keeps the ids of the pieces that it has met as arrays, up to a fixed number,
and then begins anew. Pieces are told apart by 64-bit hashes.

Texts with marks that may be special tokens, or with white space beyond ASCII, are rare and go
to the tokenizer as a whole.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchday.llm.memory import kept
from matchday.llm.words import LOWER, SEPARATOR, hash_stretches, slices, text_bytes

#: A piece and its ids take about 40 bytes.
REMEMBERED = 500_000
#: New pieces encoded as one text; more of them take longer each.
MARKED = 200
#: Texts encoded at a time; each byte of them needs about thirty bytes of memory.
ENCODED_BYTES = 250_000
WHOLE = r"<\||[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


class PieceTokenizer:
    """Ids of texts. ``keeps_space`` tells whether the vocabulary's tokens hold white space; then
    one blank goes with the word after it."""

    def __init__(self, path: str, keeps_space: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.keeps_space = keeps_space
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.at, self.count = np.zeros((2, 0), np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        parts = slices(pa.record_batch([texts], ["text"]), "text", ENCODED_BYTES)
        return [ids for part in parts for ids in self.encode_part(part["text"])]

    def encode_part(self, texts: pa.Array) -> list[np.ndarray]:
        texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
        whole = pc.match_substring_regex(texts, WHOLE)
        data, at = text_bytes(pc.if_else(whole, "", texts))
        starts, first = self.pieces(data, at)
        ids, ends = self.ids_of(data, starts)
        found = np.split(ids, np.append(0, ends)[first][1:-1])
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist():
            found[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4")
        return found

    def pieces(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces start in the bytes of all texts, and the number of each text's first one."""
        space = SEPARATOR[data]
        before, after = np.roll(space, 1), np.roll(space, -1)
        ends = at[1:][np.diff(at) > 0] - 1
        after[ends] = True
        begins = space & ~before
        if self.keeps_space:
            # The last space before a word is a piece of its own, or part of the word if blank.
            begins |= space & ~after
            begins |= ~space & before & (np.roll(data, 1) != ord(" "))
        else:
            begins = ~space & before
        begins |= ((data == ord(".")) | (data == ord(","))) & np.roll(_LETTER[data], 1)
        begins[at[:-1][np.diff(at) > 0]] = True
        starts = np.flatnonzero(begins)
        return starts, np.searchsorted(starts, at)

    def ids_of(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in order, and the number of ids up to the end of each piece."""
        if not len(starts):
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(data))
        folded = data if self.keeps_space else LOWER[data]
        counted = None if self.keeps_space else ~SEPARATOR[data]
        hashes, place, piece = np.unique(hash_stretches(folded, starts, ends, counted), return_index=True, return_inverse=True)
        new = self.unknown(hashes)
        self.learn(hashes[new], folded, starts[place[new]], ends[place[new]])
        known = np.searchsorted(self.hashes, hashes)[piece]
        count = self.count[known]
        ends = np.cumsum(count)
        source = np.repeat(self.at[known] - ends + count, count) + np.arange(ends[-1])
        return self.ids[source].astype("<u4", copy=False), ends

    def unknown(self, hashes: np.ndarray) -> np.ndarray:
        if len(self.hashes) + len(hashes) > REMEMBERED:
            self.forget()
        if not len(self.hashes):
            return np.ones(len(hashes), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] != hashes

    def learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Add the ids of new pieces of the bytes, whose hashes are in ascending order."""
        if not len(hashes):
            return
        ids, at, count = self.look_up(data, starts, ends)
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.at = np.insert(self.at, place, len(self.ids) + at)
        self.count = np.insert(self.count, place, count)
        self.ids = np.concatenate([self.ids, ids])

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of new pieces, and where those of each begin and how many they are. Many
        pieces are encoded as one text with a mark after each, which is faster than one by one.
        The mark is a token of its own: a line break or, where white space has no tokens, a
        control character between blanks."""
        mark = b"\n" if self.keeps_space else b" \x01 "
        (mark_id,) = self.encoded(mark.strip(b" "))

        def holds(wanted: np.ndarray) -> np.ndarray:
            so_far = np.append(0, np.cumsum(wanted))
            return so_far[ends] > so_far[starts]

        alone = holds(data == mark.strip(b" ")[0]) | ~holds(~SEPARATOR[data])
        marked, others = np.flatnonzero(~alone), np.flatnonzero(alone)
        ids, counts = [], []
        for low in range(0, len(marked), MARKED):
            lot = marked[low : low + MARKED]
            found = self.encoded(joined(data, starts[lot], ends[lot], mark))
            ids.append(found[found != mark_id])
            counts.append(np.diff(np.flatnonzero(found == mark_id), prepend=-1) - 1)
        for i in others.tolist():
            ids.append(self.encoded(data[starts[i] : ends[i]].tobytes()))
            counts.append([len(ids[-1])])
        count, at = np.zeros((2, len(starts)), np.int64)
        order = np.concatenate([marked, others])
        count[order] = np.concatenate(counts)
        at[order] = np.cumsum(count[order]) - count[order]
        return np.concatenate(ids), at, count

    def encoded(self, text: bytes) -> np.ndarray:
        (found,) = self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
        return np.array(found.ids, np.uint32)


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, mark: bytes) -> bytes:
    """The stretches of bytes one after another, with ``mark`` after each."""
    sizes = ends - starts + len(mark)
    stops = np.cumsum(sizes)
    source = np.arange(stops[-1]) + np.repeat(starts - stops + sizes, sizes)
    text = data[np.minimum(source, len(data) - 1)]
    for i, byte in enumerate(mark):
        text[stops - len(mark) + i] = byte
    return text.tobytes()


def piece_tokenizer(path: str, keeps_space: bool) -> PieceTokenizer:
    """The worker process's tokenizer, which keeps its memory from task to task."""
    return kept(PieceTokenizer, path, keeps_space)
