"""Restated days, episodes and refreshes of a raw tree on small rows made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from stationflow import schemas
from stationflow.operators import climate, episodes
from stationflow.operators import messages as msg
from stationflow.operators import observations as ob
from stationflow.plans import refresh
from stationflow.sources.raw import write_raw
from tests.builders import at, raw


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def test_restated_days_compare_midnight_with_the_full_data(spark):
    # (broker time, own time, temperature); the message at midnight itself is late
    rows = [("2025-02-01T10:00:00", "2025-02-01T10:00:00", 1.0), ("2025-02-02T00:00:00", "2025-02-01T23:00:00", 4.0),
            ("2025-02-03T05:00:00", "2025-02-01T12:00:00", None), ("2025-02-05T00:00:00", "2025-02-04T00:00:00", 7.0),
            ("2025-02-06T12:00:00", "2025-02-06T12:00:00", 9.0)]
    values = [(0, i, utc(b), bytearray(json.dumps({"timestamp": t, "city": "A", "temperature": x}).encode())) for i, (b, t, x) in enumerate(rows)]
    values.append((0, 99, utc("2025-02-09T00:00:00"), bytearray(b'"ping"')))
    found = climate.restated_days(msg.with_decoded(spark.createDataFrame(values, schemas.MESSAGES)))
    assert sorted((str(r["date"]), *r[2:]) for r in found.collect()) == [("2025-02-01", 1, 2, 1.0, 2.5), ("2025-02-04", 0, 1, None, 7.0)]


def test_episodes_end_after_more_than_the_gap_and_go_on_over_midnight(spark):
    times = ["2025-03-01T13:00:00", "2025-03-01T19:00:00", "2025-03-02T01:00:00", "2025-03-02T07:00:00.000001"]
    obs = ob.typed(raw(spark, [at(t, temperature=40.0) for t in times] + [at("2025-03-05T00:00:00", temperature=39.0)]))
    baseline = spark.createDataFrame([("Testville", 10.0, 1.0)], "city string, mean_temp double, std_temp double")
    found = sorted(episodes.alert_episodes(obs, baseline).collect(), key=lambda r: r["episode_start"])
    assert [(r["outlier_count"], r["peak_deviation"]) for r in found] == [(3, 30.0), (1, 30.0), (1, 29.0)]


def test_local_day_is_shorter_when_clocks_go_forward(spark):
    obs = ob.typed(raw(spark, [at("2025-03-29T23:30:00", temperature=5.0), at("2025-03-30T10:00:00", temperature=5.0)]))
    stations = spark.createDataFrame([(1, "Testville", 1.0, 2.0, "Europe/Berlin")], "station_id long, name string, lat double, lon double, timezone string")
    row = climate.local_daily_climate(obs, stations).first()
    assert (str(row["local_date"]), row["day_hours"], row["record_count"], row["high"]) == ("2025-03-30", 23.0, 2, 5.0)
    assert row["high_at"] == row["low_at"] == ob.typed(raw(spark, [at("2025-03-29T23:30:00")])).first()["timestamp"]


def test_refresh_of_a_tree_overwrites_and_keeps_tables_without_input(spark, tmp_path):
    tree, results = f"{tmp_path}/raw", f"{tmp_path}/results"
    write_raw(raw(spark, [at("2025-03-01T12:00:00", city="old"), at("2025-03-05T12:00:00", city="new")]), tree)
    assert refresh.refresh_tree(spark, tree, results, "2025-03-02T00:00:00").input_rows == 2
    assert refresh.refresh_tree(spark, tree, results, "2025-03-06T00:00:00").input_rows == 1
    assert not refresh.refresh_tree(spark, tree, results, "2025-06-01T00:00:00").wrote
    assert [tuple(r)[:5] for r in refresh.stored_overview(spark, results).collect()] == [("new", 1, 10.0, 1, 0)]
