"""Vectors compressed to one byte for each of their parts, with codebooks learnt from all of them."""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from stationflow.llm.ball_trees import BallTree, build, nearest, totals
from stationflow.llm.frames import saved, without
from stationflow.plans.sizing import bounded_broadcast

RESULTS = ("code", "error")
# Components are kept in steps of one over this.
STEPS = 1024
# Vectors of one tree.
BLOCK_ROWS = 10_000


def is_finite(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def whole_steps(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors as whole steps, cut into ``parts`` of ``width`` components: an array by part, vector and component.

    Shorter vectors are filled up with zeros. Components too large for exact
    squared distances in doubles (thousands, for parts of 16) stop at that size.
    """
    table = np.zeros((len(vectors), parts * width))
    lengths = np.diff(vectors.offsets.to_numpy())
    table[np.arange(parts * width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    most = 2.0 ** int((50 - np.log2(width)) / 2)
    return np.clip(np.floor(table * STEPS), -most, most).reshape(len(vectors), parts, width).transpose(1, 0, 2)


def dump(tree: BallTree) -> bytes:
    data = io.BytesIO()
    np.savez(data, **{f.name: getattr(tree, f.name) for f in fields(tree)} | {"points": tree.points.astype(np.int32)})
    return data.getvalue()


def load(data: bytes) -> BallTree:
    with np.load(io.BytesIO(data)) as stored:
        arrays = {name: stored[name] for name in stored.files}
    return BallTree(**arrays | {"points": arrays["points"].astype(np.float64)})


def grow_trees(rows: DataFrame, vector: str, parts: int, width: int) -> DataFrame:
    """``rows`` in blocks: the columns beside ``vector`` as a list, and a tree for each part of the block's vectors."""
    others = rows.drop(vector)
    schema = StructType([StructField("rows", ArrayType(others.schema)), StructField("trees", ArrayType(BinaryType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                *columns, vectors = batch.slice(at, BLOCK_ROWS).columns
                listed = pa.StructArray.from_arrays(columns, names=batch.schema.names[:-1])
                trees = [dump(build(points)) for points in whole_steps(vectors, parts, width)]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(listed)], pa.int32()), listed),
                                                  pa.array([trees], pa.list_(pa.binary()))], names=schema.names)

    return rows.select(*[F.col(f"`{c}`") for c in others.columns], F.col(vector)).mapInArrow(run, schema)


def part_totals(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """For each part and entry, the number of parts nearest to it and their sum by component.

    Each task adds up its own trees first, so what is shuffled and collected
    depends on the size of the codebooks, not on the number of vectors.
    """
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, 1 + width), np.int64)
        for batch in batches:
            for trees in batch.column(0):
                for part, tree in enumerate(trees):
                    total[part] += totals(load(tree.as_py()), codebooks[part])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total.ravel()[used])], names=["place", "n"])

    total = np.zeros(parts * entries * (1 + width), np.int64)
    for place, n in blocks.select("trees").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        total[place] = n
    return total.reshape(parts, entries, 1 + width)


def encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The rows of all blocks with the ``code`` of their vector, two hexadecimal digits for each part, and its ``error``."""
    kept = blocks.schema["rows"].dataType.elementType
    schema = StructType([*kept.fields, StructField("code", StringType()), StructField("error", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(batch.num_rows):
                rows = batch.column(0).slice(block, 1).flatten()
                codes, errors = np.zeros((len(rows), len(codebooks)), np.uint8), np.zeros(len(rows), np.int64)
                for part, data in enumerate(batch.column(1)[block]):
                    tree = load(data.as_py())
                    found, _ = nearest(tree, codebooks[part])
                    codes[tree.order, part] = found
                    errors[tree.order] += ((tree.points - codebooks[part][found]) ** 2).sum(axis=1).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*rows.flatten(), pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)], names=schema.names)

    return blocks.mapInArrow(run, schema)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, id_col: str = "vec_id", vector_col: str = "embedding",
             keep: Sequence[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """The rows of ``vectors`` with ``code`` and ``error``, and the codebooks by part, entry and component.

    Vectors are taken in steps of 1/1024, rounded down, and cut into ``parts``
    equal parts. Each part's codebook starts as that part of the ``entries``
    (256 at most) rows of smallest id. In each round every part goes to its nearest entry
    and each entry moves to the mean of its parts, rounded down; entries without parts stay. ``error`` is the
    squared distance, in steps, between a vector and the entries its code names.

    The vectors are put into metric trees once, in blocks written to the shared
    folder, and every round reads those: balls that lie wholly with one entry
    count as a whole. See ``ball_trees``.

    Rows without a vector, or with a missing or infinite component, are left out. Vectors
    of different length are filled up with zeros to the longest. Of equally near entries the first counts; rows of equal id
    start in order of their vectors, those without id last. Only the columns
    ``keep`` go along, all but the vector by default; those named like a result are replaced. No rows
    give no rows and codebooks without entries.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be between 1 and 256")
    rows = without(vectors, RESULTS)
    names = [c for c in rows.columns if (c != vector_col if keep is None else c in keep)]
    vector = F.col(f"`{vector_col}`")
    usable = rows.filter(is_finite(vector))
    longest = usable.agg(F.max(F.size(vector))).first()[0] or 1
    width = -(-longest // parts)
    start = usable.orderBy(F.col(f"`{id_col}`").asc_nulls_last(), vector).limit(entries).select(vector.cast("array<double>")).collect()
    codebooks = whole_steps(pa.array([r[0] for r in start], pa.list_(pa.float64())), parts, width)
    blocks = grow_trees(usable.select(*[F.col(f"`{c}`") for c in names], vector.cast("array<double>").alias("__vector")), "__vector", parts, width)
    blocks = saved(blocks, "trees")
    for _ in range(rounds if len(start) else 0):
        found = part_totals(blocks, codebooks)
        n = found[:, :, :1]
        codebooks = np.where(n > 0, found[:, :, 1:] // np.maximum(n, 1), codebooks).astype(np.float64)
    return encode(blocks, codebooks), codebooks.astype(np.int64)


def with_group_error(coded: DataFrame, group: str, name: str) -> DataFrame:
    """``coded`` with the sum of ``error`` over all rows of equal ``group``; rows without one are a group."""
    coded = saved(coded, "coded")
    sums = coded.groupBy(F.col(f"`{group}`").alias("__group")).agg(F.sum("error").alias(name))
    return coded.join(bounded_broadcast(sums), F.col(f"`{group}`").eqNullSafe(F.col("__group"))).drop("__group")
