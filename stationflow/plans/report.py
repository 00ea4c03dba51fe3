"""The dashboard snapshot: every dataset behind the page, from one refresh's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import anomalies as an
from stationflow.operators import observations as ob
from stationflow.operators import series as se
from stationflow.operators import statistics as st
from stationflow.sources import raw as raw_io


def headline_counts(stats: DataFrame, anomaly_rows: DataFrame) -> DataFrame:
    """One row: data points (sum of city record counts) and the anomaly count (0 when none).

    Two one-row aggregates are stacked and folded, so no cross join is needed.
    """
    points = stats.agg(F.sum("record_count").alias("data_points"), F.lit(None).cast("bigint").alias("anomaly_count"))
    found = anomaly_rows.agg(F.lit(None).cast("bigint").alias("data_points"), F.count(F.lit(1)).alias("anomaly_count"))
    both = points.unionByName(found)
    return both.agg(
        F.coalesce(F.max("data_points"), F.lit(0)).cast("bigint").alias("data_points"),
        F.coalesce(F.max("anomaly_count"), F.lit(0)).cast("bigint").alias("anomaly_count"),
    )


def newest_stored_day(raw: DataFrame) -> tuple[int, int, int] | None:
    """The greatest stored (year, month, day) of a raw DataFrame (one small aggregate, an action).

    It reads only the three date columns; for a folder-partitioned table
    ``sources.raw.latest_partition`` answers from the listing instead.
    """
    row = raw.agg(F.max(F.struct("year", "month", "day")).alias("d")).first()
    return None if row is None or row["d"] is None else (row["d"]["year"], row["d"]["month"], row["d"]["day"])


def latest_day_rows(raw: DataFrame) -> DataFrame:
    """Rows of the newest stored day, found first so the scan can skip everything older."""
    newest = newest_stored_day(raw)
    return raw.limit(0) if newest is None else ob.on_day(raw, *newest)


STORED_DATASETS = ("temperature_series", "humidity_series", "statistics_summary", "anomaly_feed", "report_counts")


def stored_datasets(results: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dashboard's datasets that come from the stored result tables alone, by the names in ``STORED_DATASETS``."""
    return {
        "temperature_series": se.temperature_series(results["hourly_trends"]),
        "humidity_series": se.humidity_series(results["city_statistics"]),
        "statistics_summary": results["city_statistics"].select(*st.SUMMARY_COLUMNS),
        "anomaly_feed": an.anomaly_feed(results["anomalies"]),
        "report_counts": headline_counts(results["city_statistics"], results["anomalies"]),
    }


def snapshot(results: dict[str, DataFrame], raw: DataFrame) -> dict[str, DataFrame]:
    """The stored datasets, and a preview of the newest observations."""
    latest = ob.typed(latest_day_rows(raw), keep_parts=False)
    return stored_datasets(results) | {"observation_preview": ob.preview(latest)}


def latest_day_from_folder(spark: SparkSession, raw_root: str) -> DataFrame:
    """The newest day of a folder-partitioned raw table, reading only that day's folder."""
    newest = raw_io.latest_partition(spark, raw_root)
    rows = raw_io.read_raw(spark, raw_root)
    return rows.limit(0) if newest is None else ob.on_day(rows, *newest)
