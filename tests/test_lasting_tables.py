"""Tables that outlive a job: current conditions, landing once, rebuilt days, published refreshes, and the commands for them.

Every reading, message and payload here is made up for the test."""

from __future__ import annotations

import json
import os
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stationflow import jobs, schemas
from stationflow.__main__ import main
from stationflow.operators import anomalies as an
from stationflow.operators import asof, forecast
from stationflow.operators import observations as ob
from stationflow.plans import refresh, storage
from stationflow.session import new_run_dir
from stationflow.sources import raw as raw_io
from stationflow.streaming import current as cu
from tests.builders import at, raw


def message(offset: int, partition: int = 0, **fields) -> tuple:
    doc = {"timestamp": "2025-03-01T10:00:00", "city": "a", "temperature": 10.0, **fields}
    return partition, offset, datetime(2025, 3, 8, 10, 0), json.dumps(doc).encode()


def feed(spark, folder, rows):
    spark.createDataFrame(rows, schemas.MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder):
    return spark.readStream.schema(schemas.MESSAGES).option("maxFilesPerTrigger", 1).parquet(folder)


MESSAGES = [
    message(0), message(1, temperature=11.0), message(0, partition=1, temperature=12.0),
    message(2, timestamp="2025-03-02T10:00:00", temperature=None), message(3, timestamp="2025-02-01T10:00:00"),
    message(4, latitude=1.0, timestamp="2025-01-01T00:00:00Z"), message(5, city=None), message(6, city="b", humidity=50), (0, 7, None, b"{"),
]


def test_ties_go_by_partition_then_offset_and_a_repeated_batch_changes_nothing(spark):
    run = new_run_dir(spark, "test-current-ties")
    feed(spark, f"{run}/topic", MESSAGES[:3])
    for checkpoint in ("cp1", "cp2"):  # a new checkpoint reads everything again
        cu.update_available(spark, stream(spark, f"{run}/topic"), f"{run}/current", f"{run}/quarantine", f"{run}/{checkpoint}")
        assert [r["temperature"] for r in cu.read_current(spark, f"{run}/current").collect()] == [12.0]


def test_rebuilding_replaces_chosen_days_only(spark):
    run = new_run_dir(spark, "test-rebuild")
    storage.write_as_stored(raw(spark, [at(f"2025-02-0{d}T10:00:00") for d in (1, 2, 2, 3, 4)]), f"{run}/raw")
    body = json.dumps({"main": {"temp": 5.5}})
    payloads = [(1, 1, datetime(2025, 2, 2, 9), 200, body), (1, 1, datetime(2025, 2, 2, 9), 200, body), (2, 1, datetime(2025, 2, 3, 9), 500, "{}"),
                (3, 1, datetime(2025, 2, 4, 9), 200, body), (4, 9, datetime(2025, 2, 2, 9), 200, body)]
    payloads = spark.createDataFrame(payloads, schemas.PAYLOADS)
    stations = spark.createDataFrame([(1, "Harbour", 1.0, 2.0)], schemas.STATIONS)

    def files():
        found = [os.path.join(folder, f) for folder, _, names in os.walk(f"{run}/raw".removeprefix("file:")) for f in names if f.endswith(".json")]
        return {f: os.stat(f).st_mtime_ns for f in found if "day=02" not in f}

    before = files()
    for attempt in range(2):
        storage.rebuild_days(spark, f"{run}/raw", payloads, stations, date(2025, 2, 2), date(2025, 2, 3), f"{run}/work{attempt}")
        rows = ob.typed(raw_io.read_raw(spark, f"{run}/raw")).collect()
        assert sorted((r["day"], r["city"], r["temperature"]) for r in rows) == [
            (1, "Testville", 10.0), (2, "Harbour", 5.5), (3, "Testville", 10.0), (4, "Testville", 10.0)]
        assert files() == before and len(before) == 3
        assert [r["reason"] for r in spark.read.parquet(f"{run}/work{attempt}/quarantine").collect()] == ["http_error"]


def test_a_refresh_that_stops_half_way_leaves_the_last_run(spark):
    run = new_run_dir(spark, "test-half")
    first = raw(spark, [at("2025-03-31T10:00:00")] * 3)
    refresh.run_refresh(spark, first, run, "2025-04-01T00:00:00")

    def failing(spark, rows):
        return rows.select(F.raise_error(F.lit("stopped")).cast("string").alias("x"))

    with pytest.raises(Exception, match="stopped"):
        refresh.run_refresh(spark, raw(spark, [at("2025-03-31T11:00:00")]), run, "2025-04-01T00:00:00", analyses={"user": failing})
    assert refresh.read_results(spark, run)["city_statistics"].first()["record_count"] == 3
    assert [r["hour"] for r in refresh.dashboard_hours(spark, run).collect()] == ["10"]


def test_commands_land_refresh_and_report(spark, capsys):
    run = new_run_dir(spark, "test-commands")
    for n in range(2):
        feed(spark, f"{run}/topic", [message(n, temperature=float(n))])
        assert main(["land", f"{run}/landing", "--topic-folder", f"{run}/topic"]) == 0
    assert main(["refresh", f"{run}/landing", f"{run}/results", "--as-of", "2025-03-02T00:00:00"]) == 0
    assert main(["refresh", f"{run}/landing", f"{run}/results"]) == 0
    assert capsys.readouterr().out.splitlines() == ["2 rows", "no rows; stored tables left as they were"]
    assert main(["report", f"{run}/results", "statistics_summary", f"{run}/summary"]) == 0
    assert [(r["city"], r["avg_temperature"]) for r in spark.read.json(f"{run}/summary").collect()] == [("a", 0.5)]


def test_forecasts_follow_the_daily_course(spark, sf001):
    judged = jobs.trained_forecast(spark, sf001)
    assert judged.count() > 0 and judged.filter("predicted_temperature is null or actual_temperature is null").count() == 0
    obs = ob.typed(raw_io.read_raw(spark, f"{sf001}/observations.parquet", fmt="parquet"))
    found = forecast.errors(forecast.judge(obs, forecast.train(obs, "2025-03-25T00:00:00"), "2025-03-25T00:00:00")).first()
    assert found["hours"] == judged.count() and found["model_error"] <= 0.8 * found["mean_error"]


def test_forecasts_of_few_readings_and_later_cities(spark):
    rows = [at("2025-03-01T00:00:00", city="one", temperature=7.0), at("2025-03-26T05:10:00", city="one", temperature=9.0),
            at("2025-03-26T05:20:00", city="one", temperature=10.0), at("2025-03-26T05:00:00", city="new"), at("2025-03-26T05:00:00", city=None)]
    obs = ob.typed(raw(spark, rows))
    got = forecast.judge(obs, forecast.train(obs, "2025-03-25T00:00:00"), "2025-03-25T00:00:00").collect()
    assert [(r["city"], str(r["forecast_time"]), r["actual_temperature"], r["predicted_temperature"]) for r in got] == [
        ("one", "2025-03-26 05:00:00", 9.5, 7.0)]


def test_latest_earlier_reading_equals_brute_force(spark):
    rng = random.Random(6)
    start = datetime(2025, 3, 1)
    readings = [(rng.randrange(3), start + timedelta(minutes=20 * rng.randrange(400)), rng.choice([None, 1.0, 2.0]), rng.choice([None, 5, 6])) for _ in range(400)]
    fetches = [(i, rng.randrange(4), start + timedelta(minutes=20 * rng.randrange(-5, 420)), 200) for i in range(300)] + [(900, 1, None, None)]
    got = asof.reading_before(spark.createDataFrame(fetches, "payload_id long, station_id long, fetched_at timestamp, status int"),
                              spark.createDataFrame(readings, "station_id long, timestamp timestamp, temperature double, humidity long"))
    got = {r["payload_id"]: (r["reading_at"], r["temperature"], r["humidity"], r["age_seconds"]) for r in got.collect()}
    rank = lambda r: (r[1], r[2] is not None, r[2] or 0, r[3] is not None, r[3] or 0)
    for payload, station, time, _ in fetches:
        earlier = [r for r in readings if time and r[0] == station and r[1] < time]
        best = max(earlier, key=rank, default=None)
        assert got.pop(payload) == ((*best[1:], (time - best[1]).total_seconds()) if best else (None,) * 4)
    assert not got


def test_spikes_do_not_hide_behind_their_own_deviation(spark):
    rows = [at(f"2025-03-01T{h:02d}:00:00", temperature=10.0 + h % 5) for h in range(20)]
    rows += [at("2025-03-02T00:00:00", temperature=60.0)] * 3 + [at("2025-03-02T00:00:00", city=None, temperature=99.0)]
    obs = ob.typed(raw(spark, rows))
    baseline = an.median_baseline(obs, lambda df: df)
    found = an.robust_anomalies(obs, baseline).collect()
    assert [(r["temperature"], r["median_temp"], r["mad"]) for r in found] == [(60.0, 12.0, 1.0)] * 3
    assert an.anomalies(obs, an.temperature_baseline(obs), 3.0).count() == 0
