"""Token ids of a corpus in compact binary blocks, written in order and read back by position."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.llm.piece_encoder import piece_encoder

BLOCK = 256
PERCENTILE = 98
SEGMENT_TOKENS = 1 << 20


def pack(ids: np.ndarray) -> bytes:
    """``ids`` as patched frame-of-reference blocks.

    Each block of 256 ids is stored as differences from its minimum, in the
    number of bits that most (98%) of them need. Of larger ones the low bits
    stay in the block; position and high bits go to the exceptions. Layout, all
    little-endian: number of ids, number of exceptions; for each block its
    start among the packed bytes, its minimum and its width; then exception
    counts by block, positions and high bits; then the packed bytes.
    """
    n = len(ids)
    blocks = -(-n // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.uint32)
    padded[:n] = ids
    padded[n:] = ids[-1] if n else 0
    table = padded.reshape(blocks, BLOCK)
    low = table.min(axis=1, initial=0xFFFFFFFF) if blocks else np.zeros(0, np.uint32)
    table = table - low[:, None]
    bits = np.searchsorted(np.uint64(1) << np.arange(33, dtype=np.uint64), np.partition(table, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100], side="right") if blocks else np.zeros(0, np.int64)
    over = (table.astype(np.uint64) >> bits.astype(np.uint64)[:, None]).astype(np.uint32)
    row, position = np.nonzero(over)
    starts = np.concatenate(([0], np.cumsum(bits * (BLOCK // 8))))
    packed = np.zeros(starts[-1], np.uint8)
    for width in np.unique(bits[bits > 0]):
        at = np.flatnonzero(bits == width)
        split = np.unpackbits(table[at].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=int(width), bitorder="little")
        packed[starts[at][:, None] + np.arange(width * (BLOCK // 8))] = np.packbits(split.reshape(len(at), -1), axis=1, bitorder="little")
    parts = [np.array([n, len(row)], "<u8"), starts[:-1].astype("<u8"), low.astype("<u4"), bits.astype(np.uint8),
             np.bincount(row, minlength=blocks).astype("<u2"), position.astype(np.uint8), over[row, position].astype("<u4"), packed]
    return b"".join(p.tobytes() for p in parts)


def unpack(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids that ``pack`` stored, or those from position ``first`` up to ``last``, reading only their blocks."""
    n, exceptions = np.frombuffer(data, "<u8", 2).tolist()
    blocks, at = -(-n // BLOCK), 16

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, count, at)
        at += found.nbytes
        return found

    starts, low, bits, counts = take("<u8", blocks), take("<u4", blocks), take("u1", blocks), take("<u2", blocks)
    position, high = take("u1", exceptions), take("<u4", exceptions)
    last = n if last is None else min(last, n)
    a, b = first // BLOCK, max(first // BLOCK, -(-last // BLOCK))
    packed = np.frombuffer(data, np.uint8, offset=at)
    table = np.zeros((b - a, BLOCK), np.uint32)
    for width in np.unique(bits[a:b][bits[a:b] > 0]):
        rows = np.flatnonzero(bits[a:b] == width)
        taken = packed[starts[a:b][rows].astype(np.int64)[:, None] + np.arange(int(width) * (BLOCK // 8))]
        split = np.unpackbits(taken, axis=1, bitorder="little").reshape(-1, int(width))
        whole = np.zeros((len(split), 32), np.uint8)
        whole[:, :width] = split
        table[rows] = np.packbits(whole, axis=1, bitorder="little").view("<u4").reshape(len(rows), BLOCK)
    row = np.repeat(np.arange(blocks), counts)
    mine = (row >= a) & (row < b)
    row, place = row[mine], position[mine]
    table[row - a, place] |= (high[mine].astype(np.uint64) << bits[row].astype(np.uint64)).astype(np.uint32)
    return (table + low[a:b, None]).ravel()[first - a * BLOCK:last - a * BLOCK]


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of every whole text to ``path``, in ascending order of id, each followed by ``end_id``.

    ``path`` becomes a folder of Parquet files, which Spark commits as a whole
    on any storage. A row is a segment: consecutive documents of about a
    million ids together, their ``doc_ids`` and ``lengths``, and the ids as
    packed blocks. ``part`` and ``segment`` give the order of the segments.
    Missing and empty texts are only an end id. Documents without an id come
    first; rows that repeat are written as often as they occur.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        ids, texts, size, segment = [], [], 0, 0

        def batch() -> pa.RecordBatch:
            data = np.frombuffer(b"".join(texts), "<u4")
            columns = [[segment], [ids], [[len(t) // 4 for t in texts]], [len(data)], [pack(data)]]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              names=["segment", "doc_ids", "lengths", "n_tokens", "packed"])

        for rows_in in batches:
            docs = iter(rows_in.column(0).to_pylist())
            for found, counts in encoder.encode(rows_in.column(1)):
                for last, n in zip(np.cumsum(counts).tolist(), counts.tolist()):
                    ids.append(next(docs))
                    texts.append(found[last - n:last].tobytes() + end)
                    size += n + 1
                    if size >= SEGMENT_TOKENS:
                        yield batch()
                        ids, texts, size, segment = [], [], 0, segment + 1
        if ids:
            yield batch()

    packed = rows.mapInArrow(run, "segment long, doc_ids array<long>, lengths array<long>, n_tokens long, packed binary")
    packed.withColumn("part", F.spark_partition_id().cast("long")).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of ``write_tokens``: ``doc_id``, ``start`` (ids of all before it), ``n_tokens`` and ``ids``.

    Starts come from the counts of the parts and then of a part's segments, so
    nothing but one number for each part is summed in one place.
    """
    files = spark.read.parquet(path)
    earlier = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier("part")), F.lit(0)).alias("before_part"))
    starts = files.select("part", "segment", F.coalesce(F.sum("n_tokens").over(earlier("part", "segment")), F.lit(0)).alias("before"))
    starts = starts.join(parts, "part").select("part", "segment", (F.col("before") + F.col("before_part")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in range(rows.num_rows):
                docs, lengths, packed, start = (rows.column(i)[row].as_py() for i in range(4))
                ends = np.cumsum(lengths)
                data = unpack(packed).astype("<u4").tobytes()
                ids = [data[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(start + ends - lengths, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    rows = files.join(F.broadcast(starts), ["part", "segment"]).select("doc_ids", "lengths", "packed", "start")
    return rows.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
