"""The analytics refresh: the last 24 hours of raw rows into three result tables.

City statistics, hourly trends and anomalies (k = 2) are written as JSON Lines
and published together (see ``sources.published``): a reader sees the tables of
one run, and those of the last whole run if a refresh stops half-way. Empty
input publishes nothing and says so. Anomalies are written even when there are
none, so an old set never survives a refresh.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.functions.timefmt import hour_of_day
from stationflow.operators import anomalies as an
from stationflow.operators import statistics as st
from stationflow.operators.observations import lookback
from stationflow.plans.sizing import bounded_broadcast
from stationflow.session import ensure_utc
from stationflow.sources.published import latest_version, new_version, publish
from stationflow.sources.raw import read_raw
from stationflow.sources.results import read_result, save_result
from stationflow.sources.topic import Topic, stream_topic
from stationflow.streaming import landing

log = logging.getLogger(__name__)

REFRESH_K = 2.0
RESULT_TABLES = ("city_statistics", "hourly_trends", "anomalies")

# A user analysis: (spark, filtered observations) -> result DataFrame.
Analysis = Callable[[SparkSession, DataFrame], DataFrame]


@dataclass
class RefreshOutcome:
    wrote: bool
    output_root: str
    tables: dict[str, str] = field(default_factory=dict)
    input_rows: int = 0


def refresh_inputs(raw: DataFrame, as_of: datetime | str, window: timedelta = timedelta(days=1),
                   partition_slack_days: int | None = None) -> DataFrame:
    """The refresh's rows: own timestamp at or after as_of - window, typed.

    ``partition_slack_days`` set to the feed's maximum lateness lets a
    partitioned raw table skip older day folders without losing rows.
    """
    if partition_slack_days is None:
        return lookback(raw, as_of, window)
    return lookback(raw, as_of, window, prune_partitions=True, partition_slack_days=partition_slack_days)


def compute(recent: DataFrame, as_of: datetime | str, k: float = REFRESH_K,
            baseline: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three result tables of a refresh over already-filtered rows (lazy)."""
    if baseline is None:
        baseline = an.temperature_baseline(recent)
    return {
        "city_statistics": st.city_statistics(recent, as_of),
        "hourly_trends": st.hourly_trends(recent),
        "anomalies": an.anomalies(recent, baseline, k),
    }


def publish_tables(spark: SparkSession, output_root: str, tables: Mapping[str, DataFrame]) -> dict[str, str]:
    """Write result tables as one run and publish it; the folder of each table."""
    version = new_version(output_root)
    paths = {name: f"{version}/{name}" for name in tables}
    for name, df in tables.items():
        save_result(df, paths[name])
    publish(spark, version)
    return paths


def run_refresh(spark: SparkSession, raw: DataFrame, output_root: str, as_of: datetime | str,
                k: float = REFRESH_K, analyses: Mapping[str, Analysis] | None = None,
                partition_slack_days: int | None = None) -> RefreshOutcome:
    """Filter once, keep the slice, and replace the result tables under ``output_root``.

    ``analyses`` adds user tables by name. Earlier runs stay on disk until the owner of the
    folder removes them.
    """
    ensure_utc(spark)
    recent = refresh_inputs(raw, as_of, partition_slack_days=partition_slack_days)
    recent = recent.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if recent.isEmpty():
            log.warning("refresh as of %s: no input rows; result tables left as they were", as_of)
            return RefreshOutcome(False, output_root)
        baseline = bounded_broadcast(an.temperature_baseline(recent))
        outcome = RefreshOutcome(True, output_root, input_rows=recent.count())
        log.info("refresh as of %s: %d input rows", as_of, outcome.input_rows)
        tables = compute(recent, as_of, k, baseline) | {name: fn(spark, recent) for name, fn in (analyses or {}).items()}
        outcome.tables = publish_tables(spark, output_root, tables)
        baseline.unpersist()
        return outcome
    finally:
        recent.unpersist()


def read_results(spark: SparkSession, output_root: str, required: bool = True) -> dict[str, DataFrame]:
    """The three tables of the last published run.

    Statistics and trends must exist unless ``required`` is off; what is absent then reads as empty, as
    anomalies always do.
    """
    version = latest_version(spark, output_root) or f"{output_root}/none"
    return {
        name: read_result(spark, f"{version}/{name}", schemas.RESULT_SCHEMAS[name], required=required and name != "anomalies")
        for name in RESULT_TABLES
    }


def refresh_tree(spark: SparkSession, raw_root: str, results_root: str, as_of: datetime | str) -> RefreshOutcome:
    """Refresh the lasting result tables under ``results_root`` from an existing JSON Lines tree.

    Each run with input replaces the tables of the one before; a run without
    leaves them and says so in its outcome.
    """
    return run_refresh(spark, read_raw(spark, raw_root), results_root, as_of)


def stored_overview(spark: SparkSession, results_root: str) -> DataFrame:
    """Per city, from the stored tables alone: readings, mean temperature, hours of day with readings, anomalies, and the run's instant."""
    stored = read_results(spark, results_root)
    hours = stored["hourly_trends"].groupBy(F.col("city").alias("of_hours")).agg(F.count("hour").alias("trend_hours"))
    found = stored["anomalies"].groupBy(F.col("city").alias("of_anomalies")).agg(F.count(F.lit(1)).alias("anomaly_count"))
    cities = stored["city_statistics"]
    joined = cities.join(hours, F.col("city").eqNullSafe(F.col("of_hours")), "left").join(found, F.col("city") == F.col("of_anomalies"), "left")
    return joined.select("city", "record_count", "avg_temperature", F.coalesce("trend_hours", F.lit(0)).alias("trend_hours"),
                         F.coalesce("anomaly_count", F.lit(0)).alias("anomaly_count"), "computation_time")


def land_and_refresh(spark: SparkSession, topic: Topic, landing_root: str, results_root: str, as_of: datetime | str) -> RefreshOutcome:
    """Land what the topic holds since the last call, then refresh the lasting result tables from the landed files.

    ``landing_root`` keeps the raw table (``raw``), the rejected messages (``quarantine``) and the stream's place (``checkpoint``).
    """
    landing.land_available(spark, stream_topic(spark, topic), f"{landing_root}/raw", f"{landing_root}/quarantine", f"{landing_root}/checkpoint")
    return run_refresh(spark, landing.landed_text(spark, f"{landing_root}/raw"), results_root, as_of)


def dashboard_hours(spark: SparkSession, results_root: str) -> DataFrame:
    """Per city and hour of day, from the stored tables alone: the hourly trends and the number of anomalies."""
    stored = read_results(spark, results_root, required=False)
    found = stored["anomalies"].groupBy(F.col("city").alias("of_city"), hour_of_day("timestamp").alias("of_hour"))
    found = found.agg(F.count(F.lit(1)).alias("anomaly_count"))
    joined = stored["hourly_trends"].join(found, (F.col("city") == F.col("of_city")) & (F.col("hour") == F.col("of_hour")), "left")
    return joined.select("city", "hour", "record_count", "avg_temperature", "avg_humidity", "avg_wind_speed",
                         F.coalesce("anomaly_count", F.lit(0)).alias("anomaly_count"))
