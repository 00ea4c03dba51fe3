"""Physical plans: pushdown, pruning, partial aggregation, broadcast joins, no Python evaluation."""

from __future__ import annotations

import pytest

from stationflow import jobs
from stationflow.operators import observations as ob
from stationflow.plans import report, storage
from stationflow.session import new_run_dir
from stationflow.sources import raw as raw_io
from tests.builders import at, raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def partition_filters(spark, df) -> str:
    """The scan's partition filters, printed in full."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    return plan.split("PartitionFilters: [", 1)[1].split("], ", 1)[0]


@pytest.mark.parametrize("name", ["city_statistics", "hourly_trends", "anomalies_2sigma", "missed_cycles",
                                  "decode_messages", "flatten_payloads", "lookback_24h", "calendar_hourly_statistics",
                                  "approx_temperature_quantiles", "temperature_trend", "repeated_rows"])
def test_no_python_evaluation(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_aggregation_is_partial_before_the_shuffle(spark, sf0001):
    plan = plan_of(jobs.city_statistics(spark, sf0001))
    assert "partial_sum" in plan and "partial_stddev_samp" in plan


def test_lookback_pushes_a_text_bound_to_parquet(spark, sf0001):
    plan = plan_of(jobs.lookback_24h(spark, sf0001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp,2025-03-30)" in plan


def test_only_needed_columns_are_read(spark, sf0001):
    plan = plan_of(jobs.anomaly_baseline(spark, sf0001))
    assert "ReadSchema: struct<city:string,temperature:double>" in plan


def test_baseline_is_broadcast_not_shuffled_with_the_rows(spark, sf0001):
    plan = plan_of(jobs.anomalies_2sigma(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_pruned_lookback_prunes_day_folders(spark):
    root = f"{new_run_dir(spark, 'test-prune')}/raw"
    storage.write_as_stored(raw(spark, [at("2025-03-01T10:00:00"), at("2025-03-31T10:00:00")]), root)
    df = ob.lookback(raw_io.read_raw(spark, root), "2025-04-01T00:00:00", prune_partitions=True)
    filters = partition_filters(spark, df)
    assert "year#" in filters and "day#" in filters
    assert df.count() == 1


def test_latest_day_reads_one_folder(spark):
    root = f"{new_run_dir(spark, 'test-latest-folder')}/raw"
    storage.write_as_stored(raw(spark, [at("2025-03-01T10:00:00"), at("2025-03-31T10:00:00"), at("2025-03-31T11:00:00")]), root)
    df = report.latest_day_from_folder(spark, root)
    filters = partition_filters(spark, df)
    assert "= 31)" in filters and "= 3)" in filters and "= 2025)" in filters
    assert df.count() == 2


def test_recent_is_a_bounded_top_k(spark, sf0001):
    plan = plan_of(jobs.recent_observations_any_day(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_broadcast_hint_only_within_the_bound(spark):
    from stationflow.plans.sizing import bounded_broadcast

    small = spark.range(10)

    def hinted(df) -> bool:
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    assert hinted(bounded_broadcast(small, max_rows=10))
    assert not hinted(bounded_broadcast(small, max_rows=9))
    spark.conf.set("stationflow.maxBroadcastRows", "5")
    try:
        assert not hinted(bounded_broadcast(small))
    finally:
        spark.conf.unset("stationflow.maxBroadcastRows")
    assert hinted(bounded_broadcast(small))
