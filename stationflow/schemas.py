"""Declared schemas of every table the pipeline reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen fields of one observation, in record order, with their types.
OBSERVATION_FIELDS: list[tuple[str, T.DataType]] = [
    ("timestamp", T.TimestampType()),
    ("city", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("temperature", T.DoubleType()),
    ("feels_like", T.DoubleType()),
    ("humidity", T.LongType()),
    ("pressure", T.DoubleType()),
    ("visibility", T.LongType()),
    ("wind_speed", T.DoubleType()),
    ("wind_direction", T.LongType()),
    ("cloudiness", T.LongType()),
    ("rainfall", T.DoubleType()),
    ("snowfall", T.DoubleType()),
    ("weather_main", T.StringType()),
    ("weather_description", T.StringType()),
]
OBSERVATION_COLUMNS = [name for name, _ in OBSERVATION_FIELDS]
MEASURE_COLUMNS = OBSERVATION_COLUMNS[1:]
PARTITION_COLUMNS = ["year", "month", "day"]


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_PARTS = [("year", T.IntegerType()), ("month", T.IntegerType()), ("day", T.IntegerType())]

# A typed observation.
OBSERVATION = _struct(OBSERVATION_FIELDS)
# The raw table as stored: the timestamp is ISO-8601 text, parsed on read.
RAW_TEXT = _struct([("timestamp", T.StringType())] + OBSERVATION_FIELDS[1:] + _PARTS)

STATIONS = _struct([
    ("station_id", T.LongType()), ("name", T.StringType()),
    ("lat", T.DoubleType()), ("lon", T.DoubleType()),
])
PAYLOADS = _struct([
    ("payload_id", T.LongType()), ("station_id", T.LongType()),
    ("fetched_at", T.TimestampType()), ("status", T.IntegerType()), ("body", T.StringType()),
])
MESSAGES = _struct([
    ("partition", T.IntegerType()), ("offset", T.LongType()),
    ("timestamp", T.TimestampType()), ("value", T.BinaryType()),
])

CITY_STATISTICS = _struct([
    ("city", T.StringType()), ("record_count", T.LongType()),
    ("avg_temperature", T.DoubleType()), ("min_temperature", T.DoubleType()),
    ("max_temperature", T.DoubleType()), ("stddev_temperature", T.DoubleType()),
    ("avg_humidity", T.DoubleType()), ("avg_wind_speed", T.DoubleType()),
    ("total_rainfall", T.DoubleType()), ("avg_pressure", T.DoubleType()),
    ("computation_time", T.TimestampType()),
])
HOURLY_TRENDS = _struct([
    ("city", T.StringType()), ("hour", T.StringType()), ("record_count", T.LongType()),
    ("avg_temperature", T.DoubleType()), ("avg_humidity", T.DoubleType()),
    ("avg_wind_speed", T.DoubleType()),
])
ANOMALIES = _struct([
    ("timestamp", T.TimestampType()), ("city", T.StringType()), ("temperature", T.DoubleType()),
    ("mean_temp", T.DoubleType()), ("std_temp", T.DoubleType()),
    ("weather_main", T.StringType()), ("weather_description", T.StringType()),
])
REJECTED_PAYLOADS = _struct([
    ("payload_id", T.LongType()), ("station_id", T.LongType()),
    ("fetched_at", T.TimestampType()), ("status", T.IntegerType()), ("reason", T.StringType()),
])
REJECTED_MESSAGES = _struct([
    ("partition", T.IntegerType()), ("offset", T.LongType()), ("timestamp", T.TimestampType()),
    ("value", T.BinaryType()), ("reason", T.StringType()),
])

RESULT_SCHEMAS = {
    "city_statistics": CITY_STATISTICS,
    "hourly_trends": HOURLY_TRENDS,
    "anomalies": ANOMALIES,
}
