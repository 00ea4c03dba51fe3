"""Typing, time filters, latest-day selection, ordering and paging of raw observations."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.functions import timefmt as tf


def typed(raw: DataFrame, keep_parts: bool = True) -> DataFrame:
    """Raw rows with ``timestamp`` parsed from its ISO text to an instant.

    Other fields keep their stored values; year, month, day are kept as
    stored when present and ``keep_parts`` is set.
    """
    cols = [tf.parse_instant("timestamp").alias("timestamp")] + [F.col(c) for c in schemas.MEASURE_COLUMNS]
    if keep_parts and "year" in raw.columns:
        cols += [F.col(c) for c in schemas.PARTITION_COLUMNS]
    return raw.select(*cols)


def with_own_date_parts(obs: DataFrame) -> DataFrame:
    """Typed observations with year, month, day taken from their own timestamp."""
    return obs.select(*[F.col(c) for c in schemas.OBSERVATION_COLUMNS], *tf.date_parts("timestamp"))


def lookback(raw: DataFrame, as_of: datetime | str, window: timedelta = timedelta(days=1),
             prune_partitions: bool = False, partition_slack_days: int = 0,
             until: datetime | str | None = None) -> DataFrame:
    """Rows whose own timestamp is at or after ``as_of - window``.

    There is no upper bound unless ``until`` is given (rows before it only),
    so rows stamped after ``as_of`` are kept by default.

    The text test in front of the exact one lets Parquet skip row groups by
    their min/max timestamp text without changing the result. With
    ``prune_partitions`` the stored date must also be on or after the cutoff's
    date (less ``partition_slack_days``), so a partitioned table reads only
    recent folders; rows filed under an older day are then left out.
    """
    cutoff = tf.lookback_cutoff(as_of, window)
    text = F.col("timestamp")
    keep = (text >= F.lit(tf.iso_text_lower_bound(cutoff))) & (tf.parse_instant(text) >= tf.instant_lit(cutoff))
    if until is not None:
        keep = keep & (tf.parse_instant(text) < tf.instant_lit(until))
    if prune_partitions:
        first = cutoff.date() - timedelta(days=partition_slack_days)
        keep = tf.date_on_or_after(F.col("year"), F.col("month"), F.col("day"), first) & keep
    return typed(raw.filter(keep))


def latest_day(raw: DataFrame) -> DataFrame:
    """Rows filed under the newest stored (year, month, day).

    The newest date is a one-row aggregate, so broadcasting it is bounded;
    the semi join then filters the scan without shuffling it.
    """
    newest = raw.agg(F.max(F.struct("year", "month", "day")).alias("d")).select("d.year", "d.month", "d.day")
    return raw.join(F.broadcast(newest), ["year", "month", "day"], "left_semi")


def on_day(raw: DataFrame, year: int, month: int, day: int) -> DataFrame:
    """Rows filed under one stored day; literal values prune folders and Parquet row groups."""
    return raw.filter((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day))


def newest_first_order(df: DataFrame) -> list[Column]:
    """Instant descending, then city and every other field ascending, nulls last."""
    rest = [c for c in schemas.OBSERVATION_COLUMNS if c not in ("timestamp",) and c in df.columns]
    return [F.col("timestamp").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]


def recent(obs: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest typed observations (a bounded top-k, no global sort)."""
    return obs.orderBy(*newest_first_order(obs)).limit(n).select(*schemas.OBSERVATION_COLUMNS)


def preview(obs: DataFrame, n: int = 20) -> DataFrame:
    return recent(obs, n).select("city", "temperature", "humidity", "timestamp")


# Pages up to this many rows deep are cut from a bounded top-k; deeper pages
# number every row with a distributed sort instead.
TOP_K_PAGE_DEPTH = 100_000


def page(obs: DataFrame, page_number: int = 1, limit: int = 100) -> DataFrame:
    """Rows at positions (page-1)*limit+1 .. page*limit, newest first, with their position."""
    if page_number < 1 or limit < 1:
        raise ValueError("page and limit start at 1")
    first = (page_number - 1) * limit
    order = newest_first_order(obs)
    cols = schemas.OBSERVATION_COLUMNS
    if first + limit <= TOP_K_PAGE_DEPTH:
        top = obs.orderBy(*order).limit(first + limit)
        numbered = top.withColumn("position", F.row_number().over(_whole(order)))
        return numbered.filter(F.col("position") > first).select(F.col("position").cast("bigint"), *cols)
    return _positions(obs, order).filter(
        (F.col("position") > first) & (F.col("position") <= first + limit)
    ).select("position", *cols).orderBy("position")


def _whole(order):
    """One window over a bounded top-k result (at most TOP_K_PAGE_DEPTH rows)."""
    return Window.orderBy(*order)


def _positions(obs: DataFrame, order: list[Column]) -> DataFrame:
    """Number every row in the given order without funnelling the table through one task.

    A range-partitioned sort leaves partition i holding the i-th slice of the
    order; ``monotonically_increasing_id`` carries the partition in its upper
    bits and the row's place in it in the lower 33. Per-partition counts (one
    row per partition, so broadcasting them is bounded) give each slice its
    starting position. The numbered rows are checkpointed (an action) so the
    counts and the rows they number come from the same materialised sort.
    """
    low_bits = (1 << 33) - 1
    # The random last key only orders identical rows, so that many copies of
    # one row can still be split between range partitions.
    sorted_rows = obs.orderBy(*order, F.rand(17)).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    sorted_rows = sorted_rows.withColumn("_part", F.shiftright("_id", 33)).withColumn(
        "_row", F.col("_id").bitwiseAND(F.lit(low_bits))
    )
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.withColumn(
        "_start", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_part", "_start")
    return sorted_rows.join(F.broadcast(starts), "_part").withColumn(
        "position", (F.col("_start") + F.col("_row") + 1).cast("bigint")
    )
