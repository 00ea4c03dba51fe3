"""Results do not depend on how the input is partitioned, and counts add up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stationflow.operators import anomalies as an
from stationflow.operators import gaps
from stationflow.operators import observations as ob
from stationflow.operators import statistics as st
from stationflow.sources import tables
from tests.compare import assert_same_rows

AS_OF = "2025-04-01T00:00:00"


@pytest.fixture(scope="module")
def obs(spark, sf001):
    return ob.typed(tables.observations(spark, sf001)).cache()


@pytest.mark.parametrize("build", [
    lambda o: st.city_statistics(o, AS_OF),
    lambda o: st.hourly_trends(o),
    lambda o: st.calendar_hourly_statistics(o),
    lambda o: an.anomalies(o, an.temperature_baseline(o), 2.0, ordered=False),
    lambda o: gaps.missed_cycles(o),
], ids=["city_statistics", "hourly_trends", "calendar_hourly", "anomalies", "missed_cycles"])
def test_same_result_however_partitioned(obs, build):
    one = build(obs.coalesce(1)).toPandas()
    many = build(obs.repartition(13, "city")).toPandas()
    shuffled = build(obs.repartition(7)).toPandas()
    assert_same_rows(many, one)
    assert_same_rows(shuffled, one)


def test_counts_add_up(obs):
    total = obs.count()
    assert st.city_statistics(obs, AS_OF).agg(F.sum("record_count")).first()[0] == total
    assert st.hourly_trends(obs).agg(F.sum("record_count")).first()[0] == total
    flags = an.anomaly_flags(obs, an.temperature_baseline(obs), 3.0)
    assert flags.count() == total
