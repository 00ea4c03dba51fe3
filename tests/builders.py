"""Small raw tables built in the tests. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow import schemas

DEFAULTS = {
    "timestamp": "2025-03-31T12:00:00", "city": "Testville", "latitude": 1.0, "longitude": 2.0,
    "temperature": 10.0, "feels_like": 9.0, "humidity": 50, "pressure": 1000.0, "visibility": 10000,
    "wind_speed": 3.0, "wind_direction": 90, "cloudiness": 20, "rainfall": 0.0, "snowfall": 0.0,
    "weather_main": "Clear", "weather_description": "clear sky", "year": 2025, "month": 3, "day": 31,
}


def raw(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw rows (timestamp text and stored date parts), every unspecified field at its default."""
    names = schemas.RAW_TEXT.fieldNames()
    data = [tuple({**DEFAULTS, **r}[n] for n in names) for r in rows]
    return spark.createDataFrame(data, schemas.RAW_TEXT)


def at(ts: str, **fields) -> dict:
    """A row at ISO text ``ts``, filed under that day."""
    y, m, d = int(ts[:4]), int(ts[5:7]), int(ts[8:10])
    return {"timestamp": ts, "year": y, "month": m, "day": d, **fields}
