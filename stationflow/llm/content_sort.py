"""Exact deduplication by sorting documents on their content."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.frames import without

RESULTS = ("keep_id", "group_size", "kept", "text_sha256")
# Copies of one text that a task may always be given, however few rows its even share is.
SMALL_GROUP = 1000


def mark_copies(docs: DataFrame, normalise: Callable[[Column], Column] | None = None, keep: str = "smallest",
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of its group of equal texts.

    Sampled splitters range-partition the rows by the beginning and hash of
    their normalised text, an external sort brings equal texts together, and
    neighbours are compared in full. Of a group, the row with the smallest (or
    ``keep="largest"``) id stays.

    A text with more copies than a task's even share of the rows would fill one
    task, so its rows stay where they are: their group is summed up before any
    shuffle, and its totals (at most one such text for each task) go to the rows.

    A null text equals an empty one. Rows without an id are kept only if no row
    of their group has one; of rows that share both text and id one is kept.
    Columns of ``docs`` named like a result are replaced. No rows give no rows.
    """
    largest = keep == "largest"
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    content = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    content = normalise(content) if normalise else content
    ident = F.col(f"`{id_col}`")
    rows = without(docs, RESULTS)
    columns = [F.col(f"`{c}`") for c in rows.columns]
    keyed = rows.withColumn("__hash", F.xxhash64(content))

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(SMALL_GROUP, docs.count() // tasks)
    frequent = keyed.groupBy("__hash").count().filter(F.col("count") > share).select("__hash")
    frequent = [r[0] for r in frequent.collect()]  # fewer than there are tasks
    is_frequent = F.col("__hash").isin(frequent) if frequent else F.lit(False)

    lined = keyed.filter(~is_frequent).withColumn("__head", F.substring(content, 1, 24))
    lined = lined.repartitionByRange("__head", "__hash").withColumn("__content", content)
    order = ident.desc_nulls_last() if largest else ident.asc_nulls_last()
    group = Window.partitionBy("__head", "__hash", "__content").orderBy(order)
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = lined.select(
        *columns, F.first(ident).over(whole).alias("keep_id"), F.count(F.lit(1)).over(whole).alias("group_size"),
        (F.row_number().over(group) == 1).alias("kept"), F.sha2(F.col("__content"), 256).alias("text_sha256"))
    if not frequent:
        return found

    many = keyed.filter(is_frequent).withColumn("__content", content)
    totals = many.groupBy("__content").agg((F.max if largest else F.min)(ident).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    totals = totals.select("keep_id", "group_size", F.sha2("__content", 256).alias("text_sha256"))
    many = many.withColumn("text_sha256", F.sha2("__content", 256)).drop("__content", "__hash")
    same_id = F.row_number().over(Window.partitionBy("text_sha256", ident).orderBy(ident))
    many = many.withColumn("__nth", same_id).join(F.broadcast(totals), "text_sha256")
    many = many.select(*columns, "keep_id", "group_size",
                       (ident.eqNullSafe(F.col("keep_id")) & (F.col("__nth") == 1)).alias("kept"), "text_sha256")
    return found.unionByName(many)
