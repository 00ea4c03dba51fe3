"""Drawing documents by how much they resemble a target text collection."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.frames import ranked, saved, without
from stationflow.llm.span_hashing import crc32_spans

RESULTS = ("n_words", "n_features", "weight", "score", "rank")
# Bytes of text turned into features at a time; a longer text is taken alone.
CHUNK = 1 << 21


def _folded() -> np.ndarray:
    """Each byte as features see it: A-Z in lower case, digits, a-z and bytes of longer characters as they are, the rest a space."""
    table = np.full(256, 32, np.uint8)
    for kept in (range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100)):
        table[kept.start:kept.stop] = kept
    table[0x41:0x5B] = range(0x61, 0x7B)
    return table


FOLDED = _folded()


def chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``CHUNK`` bytes; missing ones become empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        upto = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK, side="right"))
        yield texts.slice(at, max(upto, at + 1) - at)
        at = max(upto, at + 1)


def feature_hashes(texts: pa.Array, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The CRC-32 of every run of ``shortest`` to ``longest`` words, with the text it lies in, and the words of each text."""
    spaced = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    offsets = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
    data = FOLDED[np.frombuffer(spaced.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    # A word is a run of other bytes than spaces; one space is left after each.
    inside = data != 32
    after = np.zeros_like(inside)
    after[1:] = inside[:-1] & ~inside[1:]
    text_starts = np.searchsorted(np.flatnonzero(after), offsets - offsets[0])
    data = data[inside | after]
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
    words = np.diff(text_starts)
    text = np.repeat(np.arange(len(texts)), words)
    found, places = [], []
    for n in range(shortest, longest + 1):
        whole = text[:len(text) - n + 1] == text[n - 1:]
        found.append(crc32_spans(data, starts[:len(whole)][whole], ends[n - 1:][whole]))
        places.append(text[:len(whole)][whole])
    return np.concatenate(found), np.concatenate(places), words


def count_buckets(docs: DataFrame, buckets: int, shortest: int, longest: int, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each hash bucket; each task adds up its own before any shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in chunks(batch.column(0)):
                hashes, _, _ = feature_hashes(texts, shortest, longest)
                total += np.bincount(hashes % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["bucket", "n"])

    counted = docs.select(F.col(f"`{text_col}`").cast("string")).mapInArrow(run, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # one row for each bucket at most
        total[bucket] = n
    return total


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm of each bucket's share in the target over its share in the corpus, rounded down.

    One is added to every count, so that no share is zero.
    """
    own_total, target_total = float(own.sum() + len(own)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * own_total / ((s + 1.0) * target_total)))
                     for s, t in zip(own.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, shortest: int = 1, longest: int = 1,
             buckets: int = 10_000, seed: str = "0", id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
             keep: Sequence[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with its importance for the ``target`` texts and, if it is drawn, its ``rank``.

    Features are all runs of ``shortest`` to ``longest`` words, repeats counted,
    hashed into ``buckets``. A document's ``weight`` is the mean gain of its
    ``n_features`` features (see ``bucket_gains``), rounded down. Its ``score`` adds noise of
    an extreme-value distribution, which makes taking the highest scores a draw
    without replacement in proportion to the weights. The noise comes from
    ``seed`` and id alone, so reruns agree. Of the documents with at least
    ``least_words`` words, ``percent`` of a hundred are drawn, and ``rank``
    counts them from 1; it is null for all others.

    Texts are read twice and never shuffled; only the columns ``keep`` (all by
    default) and the numbers are sorted. Missing and empty texts have no features and weight
    0; a missing id counts as empty text in the noise. Equal scores go by id, missing ids last, and rows that share both
    take adjacent ranks. Without target texts every target count is 0. Columns
    named like a result are replaced. No rows give no rows.
    """
    gains = bucket_gains(count_buckets(docs, buckets, shortest, longest, text_col),
                         count_buckets(target, buckets, shortest, longest, target_text_col))
    rows = without(docs, RESULTS)
    names = [F.col(f"`{c}`") for c in rows.columns if keep is None or c in keep]
    source = rows.select(*names, F.col(f"`{id_col}`").alias("__id"), F.col(f"`{text_col}`").cast("string").alias("__text"))
    kept = source.drop("__text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + ", n_words long, n_features long, weight long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.zeros((0, 3), np.int64)]
            for texts in chunks(batch.column(batch.num_columns - 1)):
                hashes, text, words = feature_hashes(texts, shortest, longest)
                features = np.bincount(text, minlength=len(texts))
                # Sums of whole numbers below 2**53 are exact in doubles.
                total = np.bincount(text, weights=gains[hashes % buckets], minlength=len(texts)).astype(np.int64)
                counts.append(np.stack([words, features, total // np.maximum(features, 1)], axis=1))
            columns = np.concatenate(counts).T
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *[pa.array(c) for c in columns]],
                                             names=[*batch.schema.names[:-1], "n_words", "n_features", "weight"])

    drawn_by = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("__id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(drawn_by, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = source.mapInArrow(run, schema).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    scored = saved(scored, "scores")
    able = F.col("n_words") >= least_words
    size = scored.filter(able).count() * percent // 100
    lined = ranked(scored.filter(able), [], [F.col("score").desc(), F.col("__id").asc_nulls_last()], "rank")
    lined = lined.withColumn("rank", F.when(F.col("rank") < size, F.col("rank") + 1))
    return lined.unionByName(scored.filter(~able).withColumn("rank", F.lit(None).cast("long"))).drop("__id")
