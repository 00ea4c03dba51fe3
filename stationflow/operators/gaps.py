"""Reporting gaps, hourly series without them, and repeated rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.functions import timefmt as tf

# Gaps are found per time bucket at least this wide, so a city's readings are
# spread over many buckets (and tasks) instead of one window partition.
MIN_BUCKET = timedelta(hours=1)


def missed_cycles(obs: DataFrame, max_gap: timedelta = timedelta(hours=6)) -> DataFrame:
    """Consecutive distinct readings of a city more than ``max_gap`` apart.

    Time is cut into buckets of width W >= max_gap. Two readings in one
    bucket of width max_gap cannot be more than max_gap apart, so with
    W == max_gap every gap runs from the last reading of a non-empty bucket
    to the first reading of the next one. A grouped min/max per (city,
    bucket) - a partial aggregation, so no city lands in one task - and a
    window over those few summary rows find them. When W > max_gap (very
    short gaps), gaps inside a bucket come from a window per (city, bucket).
    Equal timestamps and repeated rows give a difference of 0 and never count.
    """
    gap = int(max_gap.total_seconds() * 1_000_000)
    if gap <= 0:
        raise ValueError("max_gap must be positive")
    width = max(gap, int(MIN_BUCKET.total_seconds() * 1_000_000))
    rows = obs.filter(F.col("city").isNotNull() & F.col("timestamp").isNotNull()).select(
        "city", "timestamp", F.unix_micros("timestamp").alias("_us")
    ).withColumn("_bucket", ((F.col("_us") - F.pmod("_us", F.lit(width))) / F.lit(width)).cast("bigint"))

    summary = rows.groupBy("city", "_bucket").agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"))
    prev_last = F.lag("_last").over(Window.partitionBy("city").orderBy("_bucket"))
    across = summary.select("city", prev_last.alias("_start"), F.col("_first").alias("_end"))
    found = across.filter(F.col("_end") - F.col("_start") > gap)
    if width > gap:
        prev = F.lag("_us").over(Window.partitionBy("city", "_bucket").orderBy("_us"))
        inside = rows.select("city", prev.alias("_start"), F.col("_us").alias("_end"))
        found = found.unionByName(inside.filter(F.col("_end") - F.col("_start") > gap))
    return found.select(
        "city",
        F.timestamp_micros("_start").alias("gap_start"),
        F.timestamp_micros("_end").alias("gap_end"),
        ((F.col("_end") - F.col("_start")) / F.lit(1_000_000.0)).alias("gap_seconds"),
    )


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Stored rows that occur more than once (all 19 columns equal, nulls equal), with their count."""
    cols = schemas.RAW_TEXT.fieldNames()
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def complete_hours(obs: DataFrame, max_gap: int = 6) -> DataFrame:
    """One row for every place and hour from its first measured one to its last, short gaps filled.

    A place is a city with its coordinates; rows without a city or an instant
    belong to none. An hour is measured when it has a temperature, and shows their mean.
    Gaps of at most ``max_gap`` hours are filled along the straight line
    between the measured hours on both sides; longer ones stay null throughout.

    Readings are added up by hour first, so the window over a place meets one
    row for each measured hour, and every such row then brings forth the gap behind it.
    """
    place = ["city", "latitude", "longitude"]
    rows = obs.filter(F.col("city").isNotNull() & F.col("timestamp").isNotNull() & F.col("temperature").isNotNull())
    hours = rows.groupBy(*place, tf.hour_start("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("temperature"))
    ahead = Window.partitionBy(*place).orderBy("hour_start")
    apart = (F.unix_micros(F.lead("hour_start").over(ahead)) - F.unix_micros("hour_start")) / F.lit(tf.MICROS_PER_HOUR)
    hours = hours.select("*", F.coalesce(apart.cast("int"), F.lit(1)).alias("_apart"), F.lead("temperature").over(ahead).alias("_next"))
    step = F.col("_step")
    line = F.col("temperature") + (F.col("_next") - F.col("temperature")) * step / F.col("_apart")
    measured, short = step == 0, F.col("_apart") - 1 <= max_gap
    return hours.select("*", F.explode(F.sequence(F.lit(0), F.col("_apart") - 1)).alias("_step")).select(
        *place, (F.col("hour_start") + F.make_dt_interval(hours=step)).alias("hour_start"),
        F.when(measured, F.col("readings")).otherwise(F.lit(0)).alias("readings"),
        F.when(measured, F.col("temperature")).when(short, line).alias("temperature"),
        F.when(measured, "measured").when(short, "filled").otherwise("missing").alias("status"))
