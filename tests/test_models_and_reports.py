"""Jobs whose answers are approximate or modelled, checked against exact or planted answers;
the report snapshot and a user analysis checked against the jobs they bundle."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from stationflow import jobs
from stationflow.operators import clusters as cl
from stationflow.operators import observations as ob
from stationflow.plans import refresh
from stationflow.session import new_run_dir
from tests.builders import at, raw
from tests.conftest import duck


def test_quantiles_are_stored_values_within_rank_tolerance(spark, sf001):
    approx = {r["city"]: r for r in jobs.approx_temperature_quantiles(spark, sf001).collect()}
    temps = duck(sf001).execute("SELECT city, temperature FROM observations WHERE temperature IS NOT NULL").fetchall()
    by_city = {}
    for city, t in temps:
        by_city.setdefault(city, []).append(t)
    for city, values in by_city.items():
        values.sort()
        n = len(values)
        r = approx[city]
        assert r["n"] == n
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            v = r[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{city} {col} {v} is not a stored value"
            target, tol = math.ceil(q * n), 0.01 * n + 1
            assert ranks[0] - tol <= target <= ranks[-1] + tol
        assert r["p05"] <= r["p50"] <= r["p95"]


def test_distinct_cities_per_day(spark, sf001):
    got = {r["date"]: r["cities"] for r in jobs.approx_stations_per_day(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT CAST(try_cast(timestamp AS TIMESTAMP) AS DATE) d, count(DISTINCT city) FROM observations "
        "WHERE timestamp IS NOT NULL GROUP BY d").fetchall())
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert got[d] == n if n <= 20 else abs(got[d] - n) <= 0.1 * n


def _regimes(spark):
    rng = random.Random(5)
    centres = [(-15.0, 80, 1030.0, 2.0, 10), (12.0, 50, 1010.0, 6.0, 60), (32.0, 20, 995.0, 12.0, 95)]
    rows = []
    for i, (t, h, p, w, c) in enumerate(centres):
        for j in range(60):
            rows.append(at(f"2025-03-{1 + j % 28:02d}T0{i}:00:00", city=f"c{i}", temperature=t + rng.uniform(-1, 1),
                           humidity=h + rng.randint(-2, 2), pressure=p + rng.uniform(-2, 2),
                           wind_speed=w + rng.uniform(-0.5, 0.5), cloudiness=c + rng.randint(-3, 3)))
    return ob.typed(raw(spark, rows))


def _unusual(spark):
    """A far-off reading of the middle regime, and one with a missing measure that cannot be placed."""
    return ob.typed(raw(spark, [
        at("2025-03-05T05:00:00", city="c1", temperature=12.0, humidity=50, pressure=1010.0, wind_speed=40.0,
           cloudiness=60),
        at("2025-03-05T06:00:00", city="c1", humidity=None),
    ]))


def test_regimes_recover_planted_groups(spark):
    obs = _regimes(spark)
    placed = cl.assign(cl.fit_regimes(obs, k=3, seed=1), obs)
    purity = placed.groupBy("city").agg(F.countDistinct("cluster").alias("k")).collect()
    assert len(purity) == 3 and all(r["k"] == 1 for r in purity)
    assert sorted(r["record_count"] for r in cl.regime_summary(placed).collect()) == [60, 60, 60]


def test_far_reading_is_a_cluster_outlier(spark):
    model = cl.fit_regimes(_regimes(spark), k=3, seed=1)
    scored = cl.assign(model, _regimes(spark).unionByName(_unusual(spark)))
    assert scored.count() == 181
    out = cl.cluster_outliers(scored).collect()
    assert [r["wind_speed"] for r in out] == [40.0]


def test_report_snapshot_counts_match_the_jobs(spark, sf0001):
    counts = {r["dataset"]: r["row_count"] for r in jobs.report_snapshot(spark, sf0001).collect()}
    assert counts["temperature_series"] == jobs.temperature_series(spark, sf0001).count()
    assert counts["humidity_series"] == jobs.humidity_series(spark, sf0001).count()
    assert counts["statistics_summary"] == jobs.statistics_summary(spark, sf0001).count()
    assert counts["anomaly_feed"] == jobs.anomaly_feed(spark, sf0001).count()
    assert counts["observation_preview"] == jobs.observation_preview(spark, sf0001).count()
    assert counts["report_counts"] == 1


def test_user_analysis_is_saved_with_the_results(spark):
    rows = [at("2025-03-31T10:00:00", weather_main=w) for w in ("Rain", "Rain", "Clear")]
    out = new_run_dir(spark, "test-custom")
    outcome = refresh.run_refresh(spark, raw(spark, rows), out, "2025-04-01T00:00:00",
                                  analyses={"custom": jobs.weather_conditions})
    saved = {r["weather_main"]: r["record_count"] for r in spark.read.json(outcome.tables["custom"]).collect()}
    assert saved == {"Rain": 2, "Clear": 1}


def test_refresh_without_recent_readings_returns_no_rows(spark, sf0001):
    late = "2030-01-01T00:00:00"
    for job in (jobs.analytics_refresh, jobs.refresh_anomalies, jobs.refresh_hourly_trends, jobs.custom_analysis, jobs.payloads_to_city_statistics):
        assert job(spark, sf0001, as_of=late).count() == 0
    assert {r["row_count"] for r in jobs.result_round_trip(spark, sf0001, as_of=late).collect()} == {0}
    counts = {r["dataset"]: r["row_count"] for r in jobs.report_snapshot(spark, sf0001, as_of=late).collect()}
    assert counts["anomaly_feed"] == counts["statistics_summary"] == 0 and counts["report_counts"] == 1


def test_fit_deals_out_rows_that_one_file_packs_together(spark, monkeypatch):
    monkeypatch.setattr(cl, "ROWS_PER_TASK", 50)
    rows = cl.complete_rows(_regimes(spark)).select(*cl.FEATURES).coalesce(1)
    dealt = cl.dealt(rows)
    assert max(r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()) <= 50
    assert dealt.exceptAll(rows).isEmpty() and dealt.count() == rows.count()
