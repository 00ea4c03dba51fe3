"""Byte-level BPE for whole columns of texts: each distinct piece is encoded once."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Bytes of text encoded at a time; a longer text is taken alone.
CHUNK = 1 << 23
# Pieces met lately whose ids a process remembers; as many older ones are kept until they are met again or replaced.
REMEMBERED = 500_000

OTHER, SPACE, LETTER, DIGIT, MARK, HIGH = range(6)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, OTHER, np.uint8)
    kinds[0x21:0x7F] = MARK
    kinds[0x80:] = HIGH
    for first, last, kind in (("0", "9", DIGIT), ("A", "Z", LETTER), ("a", "z", LETTER), ("\t", "\r", SPACE), (" ", " ", SPACE)):
        kinds[ord(first):ord(last) + 1] = kind
    return kinds


def _certain_cuts() -> np.ndarray:
    """``cuts[kind of the byte before, kind of the byte]``: where such a tokenizer always starts a new word.

    A mark before a letter or digit is left out, as an apostrophe can join them.
    """
    cuts = np.zeros((6, 6), bool)
    for before, at in ((LETTER, SPACE), (DIGIT, SPACE), (MARK, SPACE), (HIGH, SPACE), (LETTER, MARK), (LETTER, DIGIT), (DIGIT, LETTER), (DIGIT, MARK)):
        cuts[before, at] = True
    return cuts


KINDS, CUTS = _byte_kinds(), _certain_cuts()
# White space beyond ASCII; texts that hold any are encoded whole.
RARE_SPACE = "[\u0085   -     　]"


class PieceEncoder:
    """Encodes with a byte-level BPE tokenizer of the ``tokenizers`` library.

    Texts are cut where the tokenizer would start a new word in any case. Equal pieces are found
    by hashing all pieces of a chunk at once, so only distinct ones are looked
    up, and only those not remembered are encoded. The ids are those of the library,
    without added special tokens; one written out in a text gets its id.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            special = [t["content"] for t in json.load(f)["added_tokens"]]
        self.whole = "|".join([RARE_SPACE, *[r"\Q" + s + r"\E" for s in special]])
        self.newline = self.library.encode("\n", add_special_tokens=False).ids[0]
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def text_ids(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces in one call, parted by line feeds, which are words of their own there."""
        plain = [p for p in pieces if len(p) > 1 and not p.endswith((b"\n", b" ", b"\t", b"\r", b"\v", b"\f")) and p[:1] not in b"\n\t\r\v\f"]
        ids = np.array(self.library.encode(b"\n".join(plain).decode(), add_special_tokens=False).ids, "<u4")
        cuts = np.flatnonzero(ids == self.newline)
        if plain and len(cuts) == len(plain) - 1:
            data, cuts = ids.tobytes(), (cuts * 4).tolist()
            self.recent.update(zip(plain, map(data.__getitem__, map(slice, [0, *[c + 4 for c in cuts]], [*cuts, len(data)]))))
        for p in pieces:
            if p not in self.recent:
                self.recent[p] = self.text_ids(p.decode())

    def look_up(self, pieces: list[bytes]) -> list[bytes]:
        if len(self.recent) > REMEMBERED:
            self.older, self.recent = self.recent, {}
        recent, older = self.recent, self.older
        missing = [p for p in pieces if p not in recent]
        if missing:
            recent.update((p, older[p]) for p in missing if p in older)
            new = [p for p in missing if p not in recent]
            if new:
                self.learn(new)
        return list(map(recent.__getitem__, pieces))

    def _chunk(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        start, end = int(offsets[0]), int(offsets[-1])
        if start == end:
            return np.zeros(0, "<u4"), np.zeros(len(texts), np.int64)
        data = texts.buffers()[2].slice(start, end - start)
        offsets = offsets - start
        kinds = KINDS[np.frombuffer(data, np.uint8)]
        cut = np.zeros(len(kinds) + 1, bool)
        cut[1:-1] = CUTS[kinds[:-1], kinds[1:]]
        # Of several white-space characters, the last starts a new word; what follows one that is no single space does too.
        space = kinds == SPACE
        run = space[:-2] & space[1:-1] & ~space[2:]
        cut[1:-2] |= run
        cut[np.maximum(offsets[1:], 1) - 1] &= ~space[np.maximum(offsets[1:], 1) - 1]
        breaks = space & (np.frombuffer(data, np.uint8) != 32)
        cut[1:-1] |= breaks[:-1] & ~space[1:]
        whole = pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(whole):
            cut[offsets[i]:offsets[i + 1]] = False
        cut[offsets] = True
        bounds = np.flatnonzero(cut).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), data]).dictionary_encode()
        found = self.look_up(pieces.dictionary.to_pylist())
        flat = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        firsts = np.cumsum(sizes) - sizes
        which = pieces.indices.to_numpy()
        size = sizes[which]
        ends = np.cumsum(size)
        ids = flat[np.repeat(firsts[which] - (ends - size), size) + np.arange(ends[-1])]
        upto = np.concatenate(([0], ends))[np.searchsorted(bounds, offsets)]
        return ids, np.diff(upto)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of all ``texts`` end to end and their number by text, for one chunk of texts after another; a missing text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        ends, at = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)), 0
        while at < len(texts):
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK, side="right")))
            yield self._chunk(texts.slice(at, upto - at))
            at = upto


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)
