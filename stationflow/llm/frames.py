"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.session import written

ARROW_TYPES = {
    "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()),
}
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back: lineage ends there, whoever is lost."""
    return written(df, name, name)


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` less the columns whose names an operator is about to use for its results."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def map_texts(df: DataFrame, text: str, fields: dict[str, str],
              build: Callable[[], Callable[[list[str]], dict[str, list]]], keep: Sequence[str] | None = None) -> DataFrame:
    """Columns computed from each whole text, beside the ``keep`` columns (all by default).

    ``build`` runs once in each task and returns the function that turns a list
    of texts into lists of equal length, one for each of ``fields`` (name to SQL
    type). A null text is passed as an empty one. Kept columns that bear the
    name of a result are replaced by it.
    """
    names = [c for c in (df.columns if keep is None else keep) if c.lower() not in {f.lower() for f in fields}]
    source = df.select(*[F.col(f"`{c}`") for c in names], F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("__text"))
    kept = source.drop("__text")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + [f"`{n}` {t}" for n, t in fields.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = build()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                got = compute(part.column(part.num_columns - 1).to_pylist())
                columns = part.columns[:-1] + [pa.array(got[n], ARROW_TYPES[t]) for n, t in fields.items()]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *fields])

    return source.mapInArrow(run, schema)


def ranked(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with ``name``: each row's position, from 0, within its group in ``order``.

    Rows are range-partitioned and sorted by group and order, so a large group
    spans many tasks; each task numbers its own rows, and only the counts by
    task and group are summed up to give the tasks their starts. Rows that tie
    on group and order take adjacent positions.
    """
    keys = [F.col(f"`{g}`").asc_nulls_last() for g in groups] + list(order)
    lined = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    lined = saved(lined.withColumn("__at", F.monotonically_increasing_id()), "ranked")
    lined = lined.withColumn("__task", F.shiftright("__at", 33))
    runs = lined.groupBy("__task", *groups).agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*groups).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("__task").alias("__run"), *[F.col(f"`{g}`").alias(f"__g{i}") for i, g in enumerate(groups)],
                       (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first")).alias("__start"))
    same = F.col("__task") == F.col("__run")
    for i, g in enumerate(groups):
        same = same & F.col(f"`{g}`").eqNullSafe(F.col(f"__g{i}"))
    return lined.join(runs, same).select(*[F.col(f"`{c}`") for c in df.columns], (F.col("__at") + F.col("__start")).alias(name))
