"""Grouped statistics: per city, per city and hour of day, per calendar hour, day or month.

Every grouping here is an aggregation with a map-side partial step, so a city
holding a third of all rows is reduced inside each scan task before the
shuffle: the shuffle carries one row per group per task, never the raw rows.
Groups use ``city`` exactly as stored; a null city is a group of its own.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import timefmt as tf
from stationflow.functions.rounding import round_half_up, rounded_mean


def _record_count() -> Column:
    return F.count(F.lit(1)).alias("record_count")


def city_statistics(obs: DataFrame, as_of: datetime | str, keys: tuple[str, ...] = ("city",)) -> DataFrame:
    """Row count; mean, min, max and sample deviation of temperature; mean humidity,
    wind speed and pressure, all to 2 places; mean rainfall to 4 places as
    ``total_rainfall`` (a one-hour amount sampled often, so a mean, not a sum);
    and the run instant as ``computation_time``."""
    return obs.groupBy(*keys).agg(
        _record_count(),
        rounded_mean("temperature", 2).alias("avg_temperature"),
        round_half_up(F.min("temperature"), 2).alias("min_temperature"),
        round_half_up(F.max("temperature"), 2).alias("max_temperature"),
        round_half_up(F.stddev_samp("temperature"), 2).alias("stddev_temperature"),
        rounded_mean("humidity", 2).alias("avg_humidity"),
        rounded_mean("wind_speed", 2).alias("avg_wind_speed"),
        rounded_mean("rainfall", 4).alias("total_rainfall"),
        rounded_mean("pressure", 2).alias("avg_pressure"),
    ).withColumn("computation_time", tf.instant_lit(as_of))


def hourly_trends(obs: DataFrame) -> DataFrame:
    """Per city and hour of day ('00'..'23', all days together): count and 2-place means,
    ordered by city then hour."""
    return (
        obs.withColumn("hour", tf.hour_of_day("timestamp"))
        .groupBy("city", "hour")
        .agg(
            _record_count(),
            rounded_mean("temperature", 2).alias("avg_temperature"),
            rounded_mean("humidity", 2).alias("avg_humidity"),
            rounded_mean("wind_speed", 2).alias("avg_wind_speed"),
        )
        .orderBy(F.col("city").asc_nulls_last(), F.col("hour").asc_nulls_last())
    )


def window_measures() -> list[Column]:
    """The measures of one city over one time window."""
    return [
        _record_count(),
        rounded_mean("temperature", 2).alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        rounded_mean("humidity", 2).alias("avg_humidity"),
        rounded_mean("wind_speed", 2).alias("avg_wind_speed"),
    ]


def calendar_hourly_statistics(obs: DataFrame) -> DataFrame:
    """Per city and calendar hour [window_start, window_end)."""
    return (
        obs.withColumn("window_start", tf.hour_start("timestamp"))
        .groupBy("city", "window_start")
        .agg(*window_measures())
        .select("city", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                "record_count", "avg_temperature", "min_temperature", "max_temperature",
                "avg_humidity", "avg_wind_speed")
    )


def daily_city_statistics(obs: DataFrame) -> DataFrame:
    """The city statistics per city and UTC date of each row's own timestamp."""
    daily = city_statistics(obs.withColumn("date", tf.utc_date("timestamp")), datetime(1970, 1, 1), ("city", "date"))
    return daily.drop("computation_time")


def seasonal_patterns(obs: DataFrame) -> DataFrame:
    """Per city and calendar month of the row's own timestamp: temperature and precipitation."""
    d = tf.utc_date("timestamp")
    return (
        obs.withColumn("year", F.year(d)).withColumn("month", F.month(d))
        .groupBy("city", "year", "month")
        .agg(
            _record_count(),
            rounded_mean("temperature", 2).alias("avg_temperature"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            rounded_mean("rainfall", 4).alias("avg_rainfall"),
            rounded_mean("snowfall", 4).alias("avg_snowfall"),
        )
    )


SUMMARY_COLUMNS = ["city", "avg_temperature", "min_temperature", "max_temperature", "avg_humidity", "record_count"]


def statistics_summary(obs: DataFrame) -> DataFrame:
    """The dashboard's per-city summary: 2-place means, and the extremes as they were read."""
    return obs.groupBy("city").agg(*window_measures()).select(*SUMMARY_COLUMNS)


# Documented plausible ranges, inclusive: temperature in degrees C, humidity in %, pressure in hPa.
TEMPERATURE_RANGE = (-50.0, 60.0)
HUMIDITY_RANGE = (0, 100)
PRESSURE_RANGE = (950.0, 1050.0)


def _outside(c: str, bounds) -> Column:
    lo, hi = bounds
    return F.count_if(F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi)))


def data_quality_report(raw: DataFrame) -> DataFrame:
    """Per city: rows, missing temperatures, readings outside the documented ranges,
    and rows whose stored partition date differs from their own UTC date.

    ``raw`` carries the stored year/month/day and the timestamp text.
    """
    own = tf.utc_date(tf.parse_instant("timestamp"))
    same_day = (F.col("year") == F.year(own)) & (F.col("month") == F.month(own)) & (F.col("day") == F.dayofmonth(own))
    return raw.groupBy("city").agg(
        _record_count(),
        F.count_if(F.col("temperature").isNull()).alias("temperature_nulls"),
        _outside("temperature", TEMPERATURE_RANGE).alias("temperature_out_of_range"),
        _outside("humidity", HUMIDITY_RANGE).alias("humidity_out_of_range"),
        _outside("pressure", PRESSURE_RANGE).alias("pressure_out_of_range"),
        F.count_if(~F.coalesce(same_day, F.lit(False))).alias("misfiled_rows"),
    )


def daily_coverage(obs: DataFrame) -> DataFrame:
    """Per city and UTC date: readings, and how many of the day's 24 hours had at least one.

    A station that reports all day covers 24 hours; fewer means it was silent
    for whole hours. Rows without a city or a timestamp are left out.
    """
    rows = obs.filter(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy("city", tf.utc_date("timestamp").alias("date")).agg(
        _record_count(),
        F.countDistinct(F.hour("timestamp")).alias("hours_covered"),
    )


def stored_days(raw: DataFrame) -> DataFrame:
    """Rows and mean temperature of every stored day, by the day a row is filed under."""
    return raw.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("row_count"), rounded_mean("temperature").alias("avg_temperature"))
