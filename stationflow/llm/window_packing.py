"""Packing tokenised documents into training sequences of one length."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.frames import without
from stationflow.llm.piece_encoder import piece_encoder

RESULTS = ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")
# Windows a task keeps open at most; they are then joined like those left at its end.
MOST_OPEN = 4096

# The columns kept of a document, its ids before the piece, the piece's ids.
Piece = tuple[tuple, int, np.ndarray]


class WindowPacker:
    """Packs documents online into windows of ``size`` tokens.

    What is left of a document after its full windows is put whole into an open
    window, or a new one, so that the sum of the squared counts of windows at each fill level
    becomes smallest. Levels thus stay evenly used, and a later document
    likely finds one that it fills up. A window at one of ``free`` levels needs no padding
    and doesn't count. ``counts`` holds the number of windows at each level.
    """

    def __init__(self, size: int, free: Sequence[int]):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.counted = np.ones(size + 1, bool)
        self.counted[[0, size, *free]] = False
        self.free = sorted({size, *free}, reverse=True)
        self.levels: list[list[list[Piece]]] = [[] for _ in range(size + 1)]
        self.open = 0

    def level_for(self, length: int) -> int:
        """The fill level to which a piece of ``length`` is best added; 0 is a new window. Of equals, the fullest."""
        last = self.size - length
        # Leaving a level with n windows takes 2n - 1 from the sum, reaching one with n adds 2n + 1.
        left = np.where(self.counted[:last + 1], 1 - 2 * self.counts[:last + 1], 0)
        reached = np.where(self.counted[length:], 1 + 2 * self.counts[length:], 0)
        change = np.where(self.counts[:last + 1] > 0, left + reached, np.iinfo(np.int64).max)
        change[0] = reached[0]
        return last - int(change[::-1].argmin())

    def add(self, row: tuple, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place one document; yields the windows that are full."""
        whole = len(ids) // self.size * self.size
        for at in range(0, whole, self.size):
            yield [(row, at, ids[at:at + self.size])]
        if whole == len(ids):
            return
        level = self.level_for(len(ids) - whole)
        window = self.levels[level].pop() if level else []
        window.append((row, whole, ids[whole:].copy() if whole else ids))
        reached = level + len(ids) - whole
        if level:
            self.counts[level] -= 1
            self.open -= 1
        if reached == self.size:
            yield window
            return
        self.levels[reached].append(window)
        self.counts[reached] += 1
        self.open += 1
        if self.open > MOST_OPEN:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """The open windows: those at free levels as they are, the others joined and cut into windows of full or free size.

        Without a free level that fits, the last one stays shorter.
        """
        pieces = []
        for level, windows in enumerate(self.levels):
            if self.counted[level]:
                pieces += [p for w in windows for p in w]
            else:
                yield from windows
        left = sum(len(p[2]) for p in pieces)
        pieces.reverse()
        while left:
            room = next((f for f in self.free if f <= left), left)
            left -= room
            window = []
            while room:
                row, start, ids = pieces.pop()
                if len(ids) > room:
                    pieces.append((row, start + room, ids[room:]))
                    ids = ids[:room]
                window.append((row, start, ids))
                room -= len(ids)
            yield window
        self.levels = [[] for _ in range(self.size + 1)]
        self.counts[:] = 0
        self.open = 0


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, free: Sequence[int] = (), end_id: int = 0, text_col: str = "text",
         keep: Sequence[str] | None = None) -> DataFrame:
    """All tokens of ``docs`` in sequences of at most ``size``: one row for each piece of a document.

    A document's ids are those of the byte-level BPE ``tokenizer`` file and
    ``end_id`` behind them. ``start`` counts its ids before the piece, ``length`` those in it, ``doc_tokens`` all; ``ids`` are
    little-endian 32-bit integers. The piece lies at ``offset`` in the sequence
    ``sequence_id``. A document stays whole unless it is longer than a
    sequence or comes into one of the last windows of its task, which are cut to fit. Sequences of a ``free`` length need no
    padding. See ``WindowPacker``.

    Each task packs the documents it reads, so nothing is shuffled and at most
    the last sequence of a task needs padding. Missing and empty texts are only an end
    id; rows that repeat are packed as often as they occur. The columns ``keep`` go along
    with each piece, all but the text by default; those named like a result are replaced. No rows
    give no rows.
    """
    rows = without(docs, RESULTS)
    names = [c for c in rows.columns if (c != text_col if keep is None else c in keep)]
    source = rows.select(*[F.col(f"`{c}`") for c in names], F.col(f"`{text_col}`").cast("string").alias("__text"))
    kept = source.drop("__text")
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema],
                        "doc_tokens long, start long, length long, ids binary, `__window` long, offset long"])
    end = np.array([end_id], "<u4")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, np.ndarray]]:
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            values = zip(*[c.to_pylist() for c in batch.columns[:-1]]) if names else iter([()] * batch.num_rows)
            for ids, counts in encoder.encode(batch.column(batch.num_columns - 1)):
                for last, n in zip(np.cumsum(counts).tolist(), counts.tolist()):
                    yield (*next(values), n + 1), np.concatenate((ids[last - n:last], end))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        packer = WindowPacker(size, free)
        for row, ids in documents(batches):
            yield from packer.add(row, ids)
        yield from packer.close()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = [c.type for c in first.columns[:-1]] + [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 2
        out = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                              names=[*names, "doc_tokens", "start", "length", "ids", "__window", "offset"])

        for number, window in enumerate(windows(chain([first], batches))):
            offset = 0
            for row, start, ids in window:
                out.append((*row, start, len(ids), ids.tobytes(), number, offset))
                offset += len(ids)
            if len(out) >= 4096:
                yield batch()
                out.clear()
        if out:
            yield batch()

    packed = source.mapInArrow(run, schema)
    return packed.withColumn("sequence_id", F.shiftleft(F.spark_partition_id().cast("long"), 33) + F.col("__window")).drop("__window")
