"""Temperature outliers close in time combined into episodes, one notification each."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.anomalies import flag


def _merged(parts: DataFrame, keys: list[str], max_gap: timedelta) -> DataFrame:
    """Parts (start, end, count, peak) that follow each other within ``max_gap`` made one, within the same keys."""
    in_order = Window.partitionBy(*keys).orderBy("episode_start")
    gap = F.unix_micros("episode_start") - F.unix_micros(F.lag("episode_end").over(in_order))
    opens = F.coalesce(gap > int(max_gap.total_seconds() * 1_000_000), F.lit(True)).cast("long")
    numbered = parts.withColumn("opens", opens).withColumn("episode", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "episode").agg(
        F.min("episode_start").alias("episode_start"), F.max("episode_end").alias("episode_end"),
        F.sum("outlier_count").alias("outlier_count"), F.first("mean_temp").alias("mean_temp"),
        F.max("peak_deviation").alias("peak_deviation")).drop("episode")


def alert_episodes(obs: DataFrame, baseline: DataFrame, k: float = 2.0, max_gap: timedelta = timedelta(hours=6)) -> DataFrame:
    """One row per run of a city's outliers of which each comes at most ``max_gap`` after the one before.

    Episodes are formed within each day first and then joined across days, so a
    city with very many outliers is not ordered in one task.
    """
    outliers = flag(obs, baseline, k).filter("is_anomaly and timestamp is not null")
    moments = outliers.groupBy("city", F.to_date("timestamp").alias("date"), F.col("timestamp").alias("episode_start")).agg(
        F.first("timestamp").alias("episode_end"), F.count(F.lit(1)).alias("outlier_count"), F.first("mean_temp").alias("mean_temp"),
        F.max(F.abs(F.col("temperature") - F.col("mean_temp"))).alias("peak_deviation"))
    return _merged(_merged(moments, ["city", "date"], max_gap), ["city"], max_gap).select(
        "city", "episode_start", "episode_end", "outlier_count", "mean_temp", "peak_deviation")


def notification() -> Column:
    """The text sent for an episode."""
    return F.format_string("%s: %d unusual temperatures from %s to %s UTC, up to %.1f °C from the mean of %.1f °C", "city", "outlier_count",
                           F.date_format("episode_start", "yyyy-MM-dd HH:mm"), F.date_format("episode_end", "yyyy-MM-dd HH:mm"),
                           "peak_deviation", "mean_temp")
