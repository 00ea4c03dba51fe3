"""The analytics refresh from stored hourly summaries, so that raw rows are read once, when they are delivered.

Every delivery of raw rows adds its own summary: per city and hour the counts,
exact sums, extremes and the temperature's spread. Summaries of several
deliveries add up, so late rows simply bring another summary of an hour long
past. A delivery is known by a name; adding it again, after a restart or by
mistake, changes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions import timefmt as tf
from stationflow.functions.rounding import mean_from_parts, mean_parts, part_fields, round_half_up, sum_of_parts
from stationflow.operators import anomalies as an
from stationflow.operators.observations import typed
from stationflow.plans.refresh import REFRESH_K, RefreshOutcome, log, publish_tables, refresh_inputs
from stationflow.plans.sizing import bounded_broadcast
from stationflow.session import ensure_utc
from stationflow.sources.files import list_dirs
from stationflow.sources.published import latest_version, new_version, publish

DELIVERY = "delivery="
MEANS = ("temperature", "humidity", "wind_speed", "rainfall", "pressure")
SPREAD = "struct<n: bigint, mean: double, squares: double>"
SUMMARY = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("hour_start", T.TimestampType()), T.StructField("record_count", T.LongType())]
    + [field for m in MEANS for field in part_fields(m)]
    + [T.StructField(c, T.DoubleType()) for c in ("min_temperature", "max_temperature", "mean_temperature", "squares_temperature")])


def summarise(raw: DataFrame) -> DataFrame:
    """Per city and hour of the rows' own time; rows without a readable time belong to no hour."""
    rows = typed(raw, keep_parts=False).filter(F.col("timestamp").isNotNull())
    return rows.groupBy("city", tf.hour_start("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("record_count"),
        *[part for m in MEANS for part in mean_parts(m, m)],
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("mean_temperature"),
        (F.var_pop("temperature") * F.count("temperature")).alias("squares_temperature"),
    )


def add_delivery(spark: SparkSession, raw: DataFrame, summaries_root: str, name: str) -> bool:
    """Store the summary of the delivery ``name``; false, and nothing read, if it was added before."""
    ensure_utc(spark)
    root = f"{summaries_root}/{DELIVERY}{name}"
    if latest_version(spark, root):
        return False
    version = new_version(root)
    summarise(raw).write.parquet(f"{version}/hours")
    publish(spark, version)
    return True


def read_summaries(spark: SparkSession, summaries_root: str) -> DataFrame:
    """All deliveries' summaries; a city's hour has a row for each delivery that held some of its readings."""
    versions = [latest_version(spark, f"{summaries_root}/{d}") for d in list_dirs(spark, summaries_root, DELIVERY)]
    paths = [f"{v}/hours" for v in versions if v]
    return spark.read.schema(SUMMARY).parquet(*paths) if paths else spark.createDataFrame([], SUMMARY)


def merged_spread() -> Column:
    """Count, mean and summed squared distances from the mean of a group's temperatures, from those of its summaries.

    A city has a summary for each hour and delivery, so the list it is merged from stays short however many rows they stand for.
    """
    part = F.struct(F.col("temperature_n").alias("n"), F.col("mean_temperature").alias("mean"), F.col("squares_temperature").alias("squares"))
    parts = F.array_sort(F.collect_list(F.when(F.col("temperature_n") > 0, part)))

    def add(a: Column, b: Column) -> Column:
        n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
        return F.struct(n.alias("n"), (a["mean"] + apart * b["n"] / n).alias("mean"),
                        (a["squares"] + b["squares"] + apart * apart * a["n"] * b["n"] / n).alias("squares")).cast(SPREAD)

    return F.aggregate(parts, F.struct(F.lit(0), F.lit(0.0), F.lit(0.0)).cast(SPREAD), add)


def city_totals(hours: DataFrame) -> DataFrame:
    """Summaries added up per city, with the unrounded ``mean_temp`` and sample deviation ``std_temp``."""
    spread = F.col("spread")
    return hours.groupBy("city").agg(
        F.sum("record_count").alias("record_count"),
        *[part for m in MEANS for part in sum_of_parts(m)],
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        merged_spread().alias("spread"),
    ).withColumns({
        "mean_temp": F.when(spread["n"] > 0, spread["mean"]),
        "std_temp": F.when(spread["n"] > 1, F.sqrt(spread["squares"] / (spread["n"] - 1))),
    }).drop("spread")


def statistics(totals: DataFrame, as_of: datetime | str) -> DataFrame:
    """The refresh's city statistics from ``city_totals``."""
    return totals.select(
        "city", "record_count", mean_from_parts("temperature").alias("avg_temperature"),
        round_half_up("min_temperature").alias("min_temperature"), round_half_up("max_temperature").alias("max_temperature"),
        round_half_up("std_temp").alias("stddev_temperature"), mean_from_parts("humidity").alias("avg_humidity"),
        mean_from_parts("wind_speed").alias("avg_wind_speed"), mean_from_parts("rainfall", 4).alias("total_rainfall"),
        mean_from_parts("pressure").alias("avg_pressure"), tf.instant_lit(as_of).alias("computation_time"))


def trends(hours: DataFrame) -> DataFrame:
    """The refresh's hourly trends from summaries."""
    shown = ("temperature", "humidity", "wind_speed")
    added = hours.groupBy("city", tf.hour_of_day("hour_start").alias("hour")).agg(
        F.sum("record_count").alias("record_count"), *[part for m in shown for part in sum_of_parts(m)])
    return added.select("city", "hour", "record_count", *[mean_from_parts(m).alias(f"avg_{m}") for m in shown]).orderBy(
        F.col("city").asc_nulls_last(), F.col("hour").asc_nulls_last())


def refresh_from_summaries(spark: SparkSession, summaries_root: str, raw: DataFrame, results_root: str, as_of: datetime | str,
                           k: float = REFRESH_K) -> RefreshOutcome:
    """Replace the result tables from the summaries of the day before ``as_of``, a whole hour.

    Of ``raw``, all rows delivered so far, only those of the last day are read,
    to be tested for anomalies. Without summaries of that day nothing is written.
    """
    ensure_utc(spark)
    if tf.to_micros(as_of) % tf.MICROS_PER_HOUR:
        raise ValueError(f"summaries are kept by hour, so {as_of} must be a whole one")
    hours = read_summaries(spark, summaries_root).filter(F.col("hour_start") >= tf.instant_lit(tf.lookback_cutoff(as_of)))
    rows = hours.agg(F.sum("record_count")).first()[0]
    if not rows:
        log.warning("refresh as of %s: no summaries of the last day; result tables left as they were", as_of)
        return RefreshOutcome(False, results_root)
    totals = city_totals(hours)
    baseline = bounded_broadcast(totals.select("city", "mean_temp", "std_temp"))
    tables = {"city_statistics": statistics(totals, as_of), "hourly_trends": trends(hours),
              "anomalies": an.anomalies(refresh_inputs(raw, as_of), baseline, k)}
    return RefreshOutcome(True, results_root, publish_tables(spark, results_root, tables), rows)
