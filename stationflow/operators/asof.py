"""The latest earlier reading of a station for each provider fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions import timefmt as tf


def station_readings(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings with the id of each station whose name and coordinates they bear exactly."""
    places = stations.select("station_id", F.col("name").alias("city"), F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
    return obs.join(places, ["city", "latitude", "longitude"]).select("station_id", "timestamp", "temperature", "humidity")


def reading_before(fetches: DataFrame, readings: DataFrame) -> DataFrame:
    """``fetches`` with ``reading_at``, ``temperature``, ``humidity`` and ``age_seconds`` of the latest reading strictly before each.

    Fetches and readings of one station and hour stand in one sorted group, where the latest
    reading so far is a running maximum. For the first fetches of an hour it comes from
    a table with one row for each station and hour, so no task ever holds a
    whole station. Of readings at the same time the one with the highest
    temperature, then humidity counts, null being lowest. Fetches without an earlier reading get nulls.
    """
    reading = F.struct(F.col("timestamp").alias("at"), "temperature", "humidity")
    fetch = F.struct(*fetches.columns)
    read = readings.filter(F.col("timestamp").isNotNull()).select("station_id", F.col("timestamp").alias("time"), reading.alias("reading"))
    events = fetches.select("station_id", F.col("fetched_at").alias("time"), fetch.alias("fetch")).unionByName(read, allowMissingColumns=True)
    events = events.withColumn("hour", tf.hour_start("time"))
    hours = events.groupBy("station_id", "hour").agg(F.max("reading").alias("reading"))
    before = Window.partitionBy("station_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("station_id", "hour", F.max("reading").over(before).alias("earlier"))
    # A reading at the very time of a fetch is not before it.
    so_far = Window.partitionBy("station_id", "hour").orderBy("time", F.col("fetch").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = events.select("station_id", "hour", "fetch", F.max("reading").over(so_far).alias("latest")).filter(F.col("fetch").isNotNull())
    found = found.join(hours, (found["station_id"] == hours["station_id"]) & found["hour"].eqNullSafe(hours["hour"]), "left")
    best = found.select("fetch.*", F.when(F.col("fetch.fetched_at").isNotNull(), F.coalesce("latest", "earlier")).alias("best"))
    age = (F.unix_micros("fetched_at") - F.unix_micros("best.at")) / F.lit(1_000_000.0)
    return best.select(*fetches.columns, F.col("best.at").alias("reading_at"), "best.temperature", "best.humidity", age.alias("age_seconds"))
