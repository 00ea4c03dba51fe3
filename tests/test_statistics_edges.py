"""Statistics and outliers on small tables with hand-computed answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stationflow.operators import anomalies as an
from stationflow.operators import observations as ob
from stationflow.operators import statistics as st
from tests.builders import at, raw

AS_OF = "2025-04-01T00:00:00"


def city_rows(city, temps):
    return [at(f"2025-03-{1 + i % 28:02d}T10:{i % 60:02d}:00", city=city, temperature=t) for i, t in enumerate(temps)]


CASES = {
    # city: (temperatures, mean, deviation, anomalies at k=2, anomalies at k=3)
    "warm": ([10.0] * 9 + [20.0], 11.0, 3.16, 1, 0),
    "cold": ([10.0] * 10 + [-1.0], 9.0, 3.32, 1, 1),
    "edge": ([0.0] * 7 + [-2.0, 2.0], 0.0, 1.0, 0, 0),
    "small": ([0.0] * 4 + [1000.0], 200.0, 447.21, 0, 0),
    "single": ([7.0], 7.0, None, 0, 0),
    "flat": ([5.0] * 4, 5.0, 0.0, 0, 0),
    "gaps": ([10.0, None, 20.0], 15.0, 7.07, 0, 0),
    "blank": ([None, None], None, None, 0, 0),
    None: ([10.0] * 10 + [-1.0], 9.0, 3.32, 0, 0),
}


@pytest.fixture(scope="module")
def table(spark):
    rows = []
    for city, (temps, *_rest) in CASES.items():
        rows += city_rows(city, temps)
    return ob.typed(raw(spark, rows))


def test_city_statistics(table):
    stats = {r["city"]: r for r in st.city_statistics(table, AS_OF).collect()}
    for city, (temps, mean, dev, _k2, _k3) in CASES.items():
        r = stats[city]
        assert r["record_count"] == len(temps)
        assert r["avg_temperature"] == mean
        if dev is None:
            assert r["stddev_temperature"] is None
        else:
            assert r["stddev_temperature"] == pytest.approx(dev)
        assert str(r["computation_time"]) == "2025-04-01 00:00:00"


@pytest.mark.parametrize("k,slot", [(2.0, 3), (3.0, 4)])
def test_anomaly_counts(table, k, slot):
    found = an.anomalies(table, an.temperature_baseline(table), k, ordered=False)
    counts = {r["city"]: r["n"] for r in found.groupBy("city").agg(F.count(F.lit(1)).alias("n")).collect()}
    for city, spec in CASES.items():
        assert counts.get(city, 0) == spec[slot], city


def test_k3_is_a_subset_of_k2(table):
    base = an.temperature_baseline(table)
    k2 = an.anomalies(table, base, 2.0, ordered=False)
    k3 = an.anomalies(table, base, 3.0, ordered=False)
    assert k3.exceptAll(k2).count() == 0


def test_flags_never_null_and_null_city_unscored(table):
    flags = an.anomaly_flags(table, an.temperature_baseline(table), 3.0)
    assert flags.filter(F.col("is_anomaly").isNull()).count() == 0
    assert flags.filter(F.col("city").isNull() & F.col("mean_temp").isNotNull()).count() == 0


def test_rainfall_is_a_mean_to_four_places(spark):
    rows = [at("2025-03-31T01:00:00", rainfall=r) for r in (0.0, 0.0, 1.0)]
    r = st.city_statistics(ob.typed(raw(spark, rows)), AS_OF).first()
    assert r["total_rainfall"] == 0.3333


@pytest.mark.parametrize("values,expected", [
    ([0.12, 0.13], 0.13), ([-0.12, -0.13], -0.13), ([1.005, 1.005], 1.01), ([2.675] * 3, 2.68),
    ([0.1, 0.2, 0.3], 0.2), ([10.0, 10.01, 10.0, 10.01], 10.01), ([-1.115, -1.125], -1.12),
])
def test_means_round_half_away_from_zero(spark, values, expected):
    rows = [at("2025-03-31T01:00:00", temperature=v) for v in values]
    assert st.city_statistics(ob.typed(raw(spark, rows)), AS_OF).first()["avg_temperature"] == expected


def test_hour_of_day_groups_across_days(spark):
    rows = [at(ts) for ts in ("2025-03-01T14:00:07", "2025-03-01T14:32:00", "2025-03-02T14:32:15.5")]
    trends = st.hourly_trends(ob.typed(raw(spark, rows))).collect()
    assert [(r["hour"], r["record_count"]) for r in trends] == [("14", 3)]


def test_timestamps_with_and_without_fraction_parse(spark):
    rows = [at("2025-03-01T14:00:07"), at("2025-03-01T14:00:07.000000"), at("2025-03-01T14:00:07.5")]
    got = [r["timestamp"] for r in ob.typed(raw(spark, rows)).collect()]
    assert got[0] == got[1] and got[2] is not None


def test_data_quality_bounds_are_inclusive(spark):
    rows = [
        at("2025-03-01T00:00:00", temperature=-50.0, humidity=0, pressure=950.0),
        at("2025-03-01T00:00:00", temperature=60.0, humidity=100, pressure=1050.0),
        at("2025-03-01T00:00:00", temperature=60.01, humidity=101, pressure=949.0),
        at("2025-03-01T00:00:00", temperature=None, humidity=None, pressure=None),
        {**at("2025-03-01T00:00:00"), "day": 2},
    ]
    r = st.data_quality_report(raw(spark, rows)).first()
    assert (r["record_count"], r["temperature_nulls"], r["temperature_out_of_range"], r["humidity_out_of_range"],
            r["pressure_out_of_range"], r["misfiled_rows"]) == (5, 1, 1, 1, 1, 1)


def test_stddev_matches_python(spark):
    temps = [1.5, 2.25, -3.0, 8.0, 0.0]
    r = st.city_statistics(ob.typed(raw(spark, [at("2025-03-01T00:00:00", temperature=t) for t in temps])), AS_OF).first()
    mean = sum(temps) / len(temps)
    dev = math.sqrt(sum((t - mean) ** 2 for t in temps) / (len(temps) - 1))
    assert r["stddev_temperature"] == round(dev, 2)


@pytest.mark.parametrize("job", ["anomalies_2sigma", "refresh_anomalies"])
def test_anomalies_come_newest_first_then_by_city(spark, sf001, job):
    from stationflow import jobs

    rows = [(r["timestamp"], r["city"]) for r in getattr(jobs, job)(spark, sf001).collect()]
    keys = [(-ts.timestamp(), (city is None, city or "")) for ts, city in rows]
    assert rows and keys == sorted(keys)


def test_summary_gives_extremes_as_read(spark):
    rows = ob.typed(raw(spark, [at("2025-03-01T10:00:00", temperature=t) for t in (1.23456, 2.345)]))
    found = st.statistics_summary(rows).first()
    assert (found["min_temperature"], found["max_temperature"], found["avg_temperature"]) == (1.23456, 2.345, 1.79)
