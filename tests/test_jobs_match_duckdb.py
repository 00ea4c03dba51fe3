"""Each job at sf0.01 against the DuckDB statement of what it returns."""

from __future__ import annotations

import pytest

from stationflow import duckdb_sql as sql
from stationflow import jobs
from tests.compare import assert_same_rows
from tests.conftest import duck

# (job, SQL, rows must come in the stated order)
CASES = [
    ("city_statistics", sql.CITY_STATISTICS_SQL, False),
    ("hourly_trends", sql.HOURLY_TRENDS_SQL, True),
    ("anomaly_baseline", sql.ANOMALY_BASELINE_SQL, False),
    ("anomaly_flags", sql.ANOMALY_FLAGS_SQL, False),
    ("anomalies_2sigma", sql.ANOMALIES_2SIGMA_SQL, False),
    ("anomalies_3sigma", sql.ANOMALIES_3SIGMA_SQL, False),
    ("daily_anomalies", sql.DAILY_ANOMALIES_SQL, False),
    ("lookback_24h", sql.LOOKBACK_24H_SQL, False),
    ("lookback_24h_pruned", sql.LOOKBACK_24H_PRUNED_SQL, False),
    ("analytics_refresh", sql.ANALYTICS_REFRESH_SQL, False),
    ("refresh_hourly_trends", sql.REFRESH_HOURLY_TRENDS_SQL, True),
    ("refresh_anomalies", sql.REFRESH_ANOMALIES_SQL, False),
    ("calendar_hourly_statistics", sql.CALENDAR_HOURLY_STATISTICS_SQL, False),
    ("streaming_city_statistics", sql.STREAMING_CITY_STATISTICS_SQL, False),
    ("streaming_sliding_statistics", sql.STREAMING_SLIDING_STATISTICS_SQL, False),
    ("daily_city_statistics", sql.DAILY_CITY_STATISTICS_SQL, False),
    ("seasonal_patterns", sql.SEASONAL_PATTERNS_SQL, False),
    ("data_quality_report", sql.DATA_QUALITY_REPORT_SQL, False),
    ("missed_cycles", sql.MISSED_CYCLES_SQL, False),
    ("repeated_rows", sql.REPEATED_ROWS_SQL, False),
    ("station_enrichment", sql.STATION_ENRICHMENT_SQL, False),
    ("latest_day_observations", sql.LATEST_DAY_OBSERVATIONS_SQL, False),
    ("recent_observations", sql.RECENT_OBSERVATIONS_SQL, True),
    ("recent_observations_any_day", sql.RECENT_OBSERVATIONS_ANY_DAY_SQL, True),
    ("observation_preview", sql.OBSERVATION_PREVIEW_SQL, True),
    ("observation_pages", sql.OBSERVATION_PAGES_SQL, True),
    ("anomaly_feed", sql.ANOMALY_FEED_SQL, True),
    ("statistics_summary", sql.STATISTICS_SUMMARY_SQL, False),
    ("humidity_series", sql.HUMIDITY_SERIES_SQL, False),
    ("temperature_series", sql.TEMPERATURE_SERIES_SQL, False),
    ("report_counts", sql.REPORT_COUNTS_SQL, False),
    ("result_round_trip", sql.RESULT_ROUND_TRIP_SQL, False),
    ("partition_paths", sql.PARTITION_PATHS_SQL, False),
    ("partition_inventory", sql.PARTITION_INVENTORY_SQL, True),
    ("raw_scan", sql.RAW_SCAN_SQL, False),
    ("raw_round_trip", sql.RAW_ROUND_TRIP_SQL, False),
    ("partitioned_append", sql.PARTITIONED_APPEND_SQL, False),
    ("raw_compaction", sql.RAW_COMPACTION_SQL, False),
    ("temperature_trend", sql.TEMPERATURE_TREND_SQL, False),
    ("temperature_forecast", sql.TEMPERATURE_FORECAST_SQL, False),
    ("flatten_payloads", sql.FLATTEN_PAYLOADS_SQL, False),
    ("rejected_payloads", sql.REJECTED_PAYLOADS_SQL, False),
    ("normalise_and_publish", sql.NORMALISE_AND_PUBLISH_SQL, False),
    ("streaming_normalise", sql.STREAMING_NORMALISE_SQL, False),
    ("fused_ingest", sql.FUSED_INGEST_SQL, False),
    ("payloads_to_city_statistics", sql.PAYLOADS_TO_CITY_STATISTICS_SQL, False),
    ("decode_messages", sql.DECODE_MESSAGES_SQL, False),
    ("rejected_messages", sql.REJECTED_MESSAGES_SQL, False),
    ("continuous_landing", sql.CONTINUOUS_LANDING_SQL, False),
    ("ingest_counts", sql.INGEST_COUNTS_SQL, False),
    ("late_rows_report", sql.LATE_ROWS_REPORT_SQL, False),
    ("streaming_alerts", sql.STREAMING_ALERTS_SQL, False),
    ("message_round_trip", sql.MESSAGE_ROUND_TRIP_SQL, False),
    ("repeated_payloads", sql.REPEATED_PAYLOADS_SQL, False),
    ("unlisted_stations", sql.UNLISTED_STATIONS_SQL, False),
    ("daily_coverage", sql.DAILY_COVERAGE_SQL, False),
    ("station_coverage", sql.STATION_COVERAGE_SQL, False),
    ("local_daily_climate", sql.LOCAL_DAILY_CLIMATE_SQL, False),
    ("rainfall_totals", sql.RAINFALL_TOTALS_SQL, False),
    ("curated_observations", sql.CURATED_OBSERVATIONS_SQL, False),
    ("alert_episodes", sql.ALERT_EPISODES_SQL, False),
    ("current_conditions", sql.CURRENT_CONDITIONS_SQL, False),
    ("rebuild_days", sql.REBUILD_DAYS_SQL, False),
    ("ingest_progress", sql.INGEST_PROGRESS_SQL, False),
    ("deduplicated_landing", sql.DEDUPLICATED_LANDING_SQL, False),
    ("reading_before_fetch", sql.READING_BEFORE_FETCH_SQL, False),
    ("incremental_refresh", sql.INCREMENTAL_REFRESH_SQL, False),
    ("complete_hourly_series", sql.COMPLETE_HOURLY_SERIES_SQL, False),
    ("repaired_messages", sql.REPAIRED_MESSAGES_SQL, False),
    ("schema_drift", sql.SCHEMA_DRIFT_SQL, False),
]


@pytest.mark.parametrize("name,statement,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb(spark, sf001, name, statement, ordered):
    check(spark, sf001, name, statement, ordered)


@pytest.mark.parametrize("name,statement,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb_on_odd_tables(spark, odd_tables, name, statement, ordered):
    check(spark, odd_tables, name, statement, ordered)


def check(spark, sf001, name, statement, ordered):
    expected = duck(sf001).execute(statement).df()
    actual = getattr(jobs, name)(spark, sf001).toPandas()
    tol = 1e-6 if name.startswith("temperature_") else 1e-9
    assert_same_rows(actual, expected, ordered=ordered, tol=tol)
