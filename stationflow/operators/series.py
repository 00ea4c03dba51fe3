"""Dashboard series and headline counts, shaped from the result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators.anomalies import flag

UNKNOWN_CITY = "Unknown"


def temperature_series(trends: DataFrame) -> DataFrame:
    """Per city, aligned lists of hours (ascending) and mean temperatures (0 when none).

    A city has at most 24 hours, so the collected lists are bounded.
    """
    points = trends.select(
        "city",
        F.struct(F.coalesce(F.col("hour"), F.lit("")).alias("hour"),
                 F.coalesce(F.col("avg_temperature"), F.lit(0.0)).alias("temp")).alias("p"),
    )
    grouped = points.groupBy("city").agg(F.sort_array(F.collect_list("p")).alias("ps"))
    return grouped.select(
        F.coalesce(F.col("city"), F.lit(UNKNOWN_CITY)).alias("city"),
        F.col("ps.hour").alias("hours"),
        F.col("ps.temp").alias("temps"),
    )


def humidity_series(stats: DataFrame) -> DataFrame:
    """(city, avg_humidity) with the display defaults: city 'Unknown', humidity 0."""
    return stats.select(
        F.coalesce(F.col("city"), F.lit(UNKNOWN_CITY)).alias("city"),
        F.coalesce(F.col("avg_humidity"), F.lit(0.0)).alias("avg_humidity"),
    )


def report_counts(obs: DataFrame, baseline: DataFrame, k: float = 2.0) -> DataFrame:
    """One row: rows processed and anomalies among them, from a single pass over the flagged rows."""
    return flag(obs, baseline, k).agg(
        F.count(F.lit(1)).alias("data_points"),
        F.count_if("is_anomaly").alias("anomaly_count"),
    )
