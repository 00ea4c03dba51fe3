"""Daily figures of places and stations: coverage, local climate, rain amounts, restated days.

Readings carry a place's name and coordinates, not a station key. A reading
belongs to every station whose name and coordinates equal them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import jsontypes as J
from stationflow.functions import timefmt as tf
from stationflow.functions.rounding import rounded_mean

PLACE = ["city", "latitude", "longitude"]


def with_place(stations: DataFrame) -> DataFrame:
    """Stations with name and coordinates called as in the readings."""
    return stations.withColumnsRenamed({"name": "city", "lat": "latitude", "lon": "longitude"})


def station_coverage(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct reading times against the number expected, per station and UTC date, silent dates included.

    ``stations`` have ``interval_seconds``. Dates run from the first to the last
    of all readings; only these two come to the driver. Readings are counted by
    place before they meet the stations.
    """
    dated = obs.filter(F.col("timestamp").isNotNull()).select(*PLACE, "timestamp", F.to_date("timestamp").alias("date"))
    first, last = dated.agg(F.min("date"), F.max("date")).first()
    dates = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    expected = F.expr("86400 div nullif(interval_seconds, 0)")
    due = with_place(stations).select("station_id", *PLACE, expected.alias("expected"), F.explode(dates).alias("date"))
    received = dated.distinct().groupBy(*PLACE, "date").agg(F.count(F.lit(1)).alias("readings"))
    readings = F.coalesce("readings", F.lit(0))
    return due.join(received, [*PLACE, "date"], "left").select(
        "station_id", "date", "city", readings.alias("readings"), "expected",
        (readings / F.when(F.col("expected") != 0, F.col("expected"))).alias("coverage"))


def local_daily_climate(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """High, low, their first times and the mean temperature per station and day of its own time zone.

    ``stations`` have ``timezone``. A day starts at local midnight and has 23 or
    25 hours when clocks change.
    """
    before = -F.unix_micros("timestamp")
    warm = F.col("temperature").isNotNull()
    local = obs.filter(F.col("timestamp").isNotNull()).join(with_place(stations), PLACE).withColumn(
        "local_date", F.to_date(F.from_utc_timestamp("timestamp", F.col("timezone"))))
    days = local.groupBy("station_id", "timezone", "local_date").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.max(F.when(warm, F.struct("temperature", before.alias("before")))).alias("high"),
        F.min(F.when(warm, F.struct("temperature", "timestamp"))).alias("low"),
        rounded_mean("temperature").alias("avg_temperature"))

    def midnight(date: Column) -> Column:
        return F.to_utc_timestamp(date.cast("timestamp"), F.col("timezone"))

    start, end = midnight(F.col("local_date")), midnight(F.date_add("local_date", 1))
    return days.select(
        "station_id", "local_date", start.alias("day_start"),
        ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(tf.MICROS_PER_HOUR))).alias("day_hours"), "record_count",
        F.col("high.temperature").alias("high"), F.timestamp_micros(-F.col("high.before")).alias("high_at"),
        F.col("low.temperature").alias("low"), F.col("low.timestamp").alias("low_at"), "avg_temperature")


def rainfall_totals(obs: DataFrame) -> DataFrame:
    """Rain and snow per place and UTC date.

    A reading gives the amount of the hour before it and comes many times an
    hour, so each clock hour counts once, by its latest reading with an amount.
    """
    def latest(amount: str) -> Column:
        return F.max(F.when(F.col(amount).isNotNull(), F.struct("timestamp", F.col(amount).alias("mm"))))

    hours = obs.filter("timestamp is not null and city is not null").groupBy(*PLACE, tf.hour_start("timestamp").alias("hour")).agg(
        latest("rainfall").alias("rain"), latest("snowfall").alias("snow"))
    return hours.groupBy(*PLACE, F.to_date("hour").alias("date")).agg(
        F.sum("rain.mm").alias("rain_mm"), F.count("rain").alias("rain_hours"),
        F.sum("snow.mm").alias("snow_mm"), F.count("snow").alias("snow_hours"))


def restated_days(checked: DataFrame) -> DataFrame:
    """Cities and dates with messages that came after the date had ended: figures at midnight and in full.

    ``checked`` are messages with their decoded fields and ``reason``; bad ones are left out.
    """
    good = checked.select(J.keep_if(F.col("reason").isNull(), [F.col(c) for c in ("city", "event_time", "broker_time", "temperature")]))
    date = F.to_date("event_time")
    on_time = F.col("broker_time") < F.date_add(date, 1).cast("timestamp")
    dated = good.select("city", date.alias("date"), on_time.alias("on_time"), "temperature", F.when(on_time, F.col("temperature")).alias("first"))
    return dated.groupBy("city", "date").agg(
        F.count_if("on_time").alias("first_count"), F.count_if(~F.col("on_time")).alias("late_count"),
        rounded_mean("first").alias("first_avg_temperature"), rounded_mean("temperature").alias("final_avg_temperature"),
    ).filter("late_count > 0")
