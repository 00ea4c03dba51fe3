"""The exact mean agrees with decimal arithmetic on random two- and four-decimal readings."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from stationflow.functions.rounding import mean_from_parts, mean_parts, rounded_mean, sum_of_parts
from stationflow.plans import refresh
from stationflow.session import new_run_dir
from tests.builders import at, raw


def expected(values, places):
    kept = [Decimal(str(v)) for v in values if v is not None]
    if not kept:
        return None
    mean = sum(kept) / len(kept)
    return float(mean.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@pytest.mark.parametrize("places,decimals", [(2, 2), (4, 2), (2, 4), (4, 4)])
def test_random_groups(spark, places, decimals):
    rng = random.Random(places * 10 + decimals)
    rows = []
    groups = {}
    for g in range(300):
        size = rng.choice([1, 2, 3, 4, 8, 40])
        scale = 10 ** decimals
        values = [None if rng.random() < 0.05 else rng.randint(-60 * scale, 60 * scale) / scale for _ in range(size)]
        if rng.random() < 0.2 and size > 1:
            values = [0.125, 0.135][: size] if decimals >= 3 else [1.005, 1.015][: size]
        groups[g] = values
        rows += [(g, v) for v in values]
    df = spark.createDataFrame(rows, "g int, x double").repartition(3)
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(rounded_mean("x", places).alias("m")).collect()}
    for g, values in groups.items():
        assert got[g] == expected(values, places), (g, values)


def test_large_values_and_many_rows(spark):
    df = spark.range(0, 200_000).select((F.col("id") % 7 * 1000.125 - 3000.0).alias("x"))
    got = df.agg(rounded_mean("x", 2)).first()[0]
    n = 200_000
    total = sum(Decimal(str(i % 7 * 1000.125 - 3000.0)) for i in range(n))
    assert got == float((total / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_numbers_beyond_any_reading_give_defined_means(spark):
    """A single huge number must not end the job, alone, with readings, or against its opposite."""
    rows = [("one", 1e300), ("mixed", 1e300), ("mixed", 1.0), ("opposite", 1e300), ("opposite", -1e300), ("opposite", 3.0),
            ("infinite", float("inf")), ("near", 8.9e12), ("near", 8.9e12), ("plain", 1.005), ("plain", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(rounded_mean("x").alias("m")).collect()}
    assert got == {"one": 1e300, "mixed": 5e299, "opposite": 1.0, "infinite": float("inf"), "near": 8.9e12, "plain": 1.01}
    parts = df.groupBy("g", "x").agg(*mean_parts("x", "x")).groupBy("g").agg(*sum_of_parts("x"))
    assert {r["g"]: r["m"] for r in parts.select("g", mean_from_parts("x").alias("m")).collect()} == got
    whole = spark.createDataFrame([(2 ** 63 - 1,), (-(2 ** 63),)], "x long").agg(rounded_mean("x").alias("m")).first()
    assert whole["m"] is not None


def test_a_huge_message_does_not_stop_the_refresh(spark):
    run = new_run_dir(spark, "test-huge")
    rows = [at(f"2025-03-31T{h:02d}:00:00", temperature=t) for h, t in enumerate([10.0, 1e300, -1e300, None])]
    outcome = refresh.run_refresh(spark, raw(spark, rows), run, "2025-04-01T00:00:00")
    stored = refresh.read_results(spark, run)
    city = stored["city_statistics"].first()
    assert outcome.wrote and (city["record_count"], city["max_temperature"], city["min_temperature"]) == (4, 1e300, -1e300)
    assert city["avg_temperature"] is not None and city["avg_humidity"] == 50.0
    assert stored["hourly_trends"].count() == 4 and stored["anomalies"].count() == 0
