"""BPE encoding and decoding of texts cut where no vocabulary token can reach across."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from stationflow.llm.frames import map_texts

# Distinct white-space separated pieces met lately whose ids a process remembers, besides as many older ones.
REMEMBERED = 250_000


class CutEncoder:
    """Encodes and decodes with the BPE tokenizer of a ``tokenizers`` file that has a mark for word ends.

    The library normalises a text and splits it into words. A pair of
    neighbouring bytes that lies inside no token of the vocabulary is a certain
    cut: no merge can join its two sides. So the fragments between cuts are
    merged on their own, the last of a word with the end mark, and their ids are
    concatenated. Spaces and line feeds are in no token either, so pieces
    between them are encoded once and remembered.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        model = stored["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ", 1)) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.normalizer, self.splitter = self.whole.normalizer, self.whole.pre_tokenizer
        self.last = models.BPE(model["vocab"], merges, end_of_word_suffix=model["end_of_word_suffix"])
        self.inner = models.BPE(model["vocab"], merges)
        self.special = [t["content"] for t in stored["added_tokens"]]
        size = 1 + max(*model["vocab"].values(), *(t["id"] for t in stored["added_tokens"]))
        self.tokens = [(self.whole.id_to_token(i) or "").encode() for i in range(size)]
        self.joined = {t[i:i + 2] for t in (v.removesuffix(self.suffix) for v in model["vocab"]) for i in range(len(t) - 1)}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def fragments(self, word: str) -> list[str]:
        """``word``, in the vocabulary's alphabet of bytes, cut at every pair that no token holds."""
        cuts = [i + 1 for i in range(len(word) - 1) if word[i:i + 2] not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def piece(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            ids = self.whole.encode(text, add_special_tokens=False).ids
        else:
            normal = self.normalizer.normalize_str(text) if self.normalizer else text
            ids = []
            for word, _ in self.splitter.pre_tokenize_str(normal):
                *inner, last = self.fragments(word)
                for part in inner:
                    ids += [t.id for t in self.inner.tokenize(part)]
                ids += [t.id for t in self.last.tokenize(last)]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        pieces = text.replace("\n", " ").split(" ")
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        for p in set(pieces):
            if p not in known:
                known[p] = older[p] if p in older else self.piece(p)
        return b"".join(map(known.__getitem__, pieces))

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``: their tokens, parted by spaces as the library does without a decoder."""
        return b" ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode()


@lru_cache(maxsize=1)
def encoder(path: str) -> CutEncoder:
    return CutEncoder(path)


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text", decoded: bool = False, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids``, each whole text's token ids as little-endian 32-bit integers, and their ``decoded`` text if wanted.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can
    read. The ids are those of the library, without added special tokens; a
    special token written out in a text gets its id. A missing or empty text
    has no ids. Columns of ``docs`` named like a result are replaced.
    """
    fields = {"ids": "binary"} | ({"decoded": "string"} if decoded else {})

    def build():
        own = encoder(tokenizer)

        def compute(texts):
            ids = [own.encode(t) for t in texts]
            return {"ids": ids} | ({"decoded": [own.decode(i) for i in ids]} if decoded else {})
        return compute

    return map_texts(docs, text_col, fields, build, keep)
