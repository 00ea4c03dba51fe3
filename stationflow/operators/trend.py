"""Straight-line temperature trends per city and the forecasts they give.

Least squares comes from Spark's ``regr_*`` aggregates, which keep running
moments and so split into partial and final aggregation like any sum.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import timefmt as tf

# x = days since this instant; the intercept is the fitted value there.
TREND_ORIGIN = datetime(2025, 1, 1, tzinfo=timezone.utc)


def temperature_trend(obs: DataFrame, origin: datetime = TREND_ORIGIN) -> DataFrame:
    """Per non-null city: rows used, slope (degrees per day) and intercept.

    Slope and intercept are null when the city has fewer than two distinct x.
    """
    x = tf.days_since("timestamp", origin)
    fits = (
        obs.filter(F.col("city").isNotNull())
        .withColumn("_x", x)
        .groupBy("city")
        .agg(
            F.regr_count("temperature", "_x").alias("n"),
            F.regr_slope("temperature", "_x").alias("slope"),
            F.regr_intercept("temperature", "_x").alias("intercept"),
        )
    )
    return fits.filter(F.col("n") > 0)


def temperature_forecast(obs: DataFrame, as_of: datetime | str, hours: int = 24,
                         origin: datetime = TREND_ORIGIN) -> DataFrame:
    """Hourly forecasts for the ``hours`` after ``as_of`` from a fit on rows before it."""
    before = obs.filter(F.col("timestamp") < tf.instant_lit(as_of))
    fits = temperature_trend(before, origin).filter(F.col("slope").isNotNull())
    steps = fits.select("city", "slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("_h"))
    when = F.timestamp_micros(F.lit(tf.to_micros(as_of)) + F.col("_h").cast("bigint") * F.lit(tf.MICROS_PER_HOUR))
    return steps.withColumn("forecast_time", when).select(
        "city", "forecast_time",
        (F.col("intercept") + F.col("slope") * tf.days_since("forecast_time", origin)).alias("predicted_temperature"),
    )
