"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.frames import WORD, ranked, saved, without

RESULTS = ("size", "source_size", "target", "copies")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, cap: float) -> DataFrame:
    """``sizes`` (one row per source: ``source``, ``source_size``) with ``target``, the words to take of each.

    Sources in code point order, a missing one last, take the ``weights`` in
    turn. ``share`` times all words is dealt by weight; a target stops at
    ``cap`` times its source's words, and what is over is dealt again by weight
    until no target is above. Each dealing is one sum over the sources.
    """
    lined = ranked(sizes, [], [F.col("source").asc_nulls_last()], "__rank")
    turn = F.array(*[F.lit(int(w)) for w in weights])
    lined = saved(lined.withColumn("__weight", F.element_at(turn, (F.col("__rank") % len(weights) + 1).cast("int"))), "sources")
    room = F.col("source_size") * F.lit(float(cap))
    total = (lined.agg(F.sum("source_size")).first()[0] or 0) * min(float(share), float(cap))
    level, before = 0.0, -1.0
    while level > before:
        before = level
        full = F.lit(level) * F.col("__weight") >= room
        filled, open_weight = lined.agg(F.sum(F.when(full, room)), F.sum(F.when(~full, F.col("__weight")))).first()
        if open_weight:
            level = (total - (filled or 0.0)) / open_weight
    return lined.select("source", "source_size", F.least(F.lit(level) * F.col("__weight"), room).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1,), share: float = 1.0, cap: float = 2.0, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                keep: Sequence[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with its words ``size``, its source's ``source_size`` and ``target``, and its ``copies``.

    Within a source each document is expected ``target / source_size`` times.
    The running sum of these expectations, plus one random offset for the
    source, crosses an integer boundary as often as the document is taken. The
    documents of a source stand in order of size, so every stretch of sizes
    gives its part and the words taken come near the target. The running sum is
    kept over all tasks that hold the source; none gathers it.

    The same rows, weights and ``seed`` give the same copies. Missing and empty
    texts have size 0 and a missing source is a source. Rows that are equal in
    source, size and id share their copies in some order. Only the columns
    ``keep`` go along, all by default; those named like a result are replaced.
    No rows give no rows.
    """
    rows = without(docs, RESULTS)
    names = [F.col(f"`{c}`") for c in rows.columns if keep is None or c in keep]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    sized = rows.select(*names, F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), F.col(f"`{source_col}`").alias("__source"),
                        F.col(f"`{id_col}`").alias("__id"))
    order = [F.col("size").asc(), F.col("__id").asc_nulls_last()]
    lined = ranked(sized, ["__source"], order, "__rank")
    sizes = lined.groupBy(F.col("__source").alias("source")).agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, cap).select(F.col("source").alias("__of"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.coalesce(F.col("__of"), F.lit("\0")), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    crossed = F.floor((F.col("__rank") + 1) * rate + offset) - F.floor(F.col("__rank") * rate + offset)
    return lined.join(targets, F.col("__source").eqNullSafe(F.col("__of"))).select(
        *names, "size", "source_size", "target", crossed.cast("long").alias("copies"))


def take(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of ``mix_sources`` as many times as its ``copies`` say, without the added columns."""
    times = F.array_repeat(F.lit(1), F.col("copies").cast("int"))
    return without(mixed.filter("copies > 0").withColumn("__copy", F.explode(times)), [*RESULTS, "__copy"])
