"""Streams fed file by file: windows equal the batch aggregate, restarts add nothing twice,
late rows land under their own date, alerts fire once per message.

Every reading and message here, including the truncated one, is made up for the test."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import anomalies as an
from stationflow.operators import observations as ob
from stationflow.operators import statistics as st
from stationflow.session import new_run_dir
from stationflow.streaming import alerts as al
from stationflow.streaming import windows as wn
from tests.builders import at, raw
from tests.compare import assert_same_rows

BATCHES = [
    [at("2025-03-01T10:05:00", temperature=1.0), at("2025-03-01T10:55:00", temperature=2.0, city="b")],
    [at("2025-03-02T11:00:00", temperature=3.0), at("2025-03-01T10:30:00", temperature=5.0)],   # late row
    [at("2025-03-03T00:00:00", temperature=None), at("2025-03-01T10:05:00", temperature=1.0)],  # a repeat
]


def _feed(spark, folder, batch):
    raw(spark, batch).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_windows_equal_batch_aggregate_across_restarts(spark):
    run = new_run_dir(spark, "test-windows")
    src = f"{run}/src"
    for batch in BATCHES[:2]:
        _feed(spark, src, batch)
    wn.run_windows(spark, _stream(spark, src, schemas.RAW_TEXT), f"{run}/out", f"{run}/cp")
    _feed(spark, src, BATCHES[2])
    wn.run_windows(spark, _stream(spark, src, schemas.RAW_TEXT), f"{run}/out", f"{run}/cp")
    streamed = wn.from_panes(wn.read_panes(spark, f"{run}/out"))
    batch = st.calendar_hourly_statistics(ob.typed(raw(spark, [r for b in BATCHES for r in b])))
    assert_same_rows(streamed.select(*batch.columns).toPandas(), batch.toPandas())


def test_windows_count_files_that_arrive_far_out_of_time_order(spark):
    run = new_run_dir(spark, "test-late")
    days = ["2025-03-31", "2025-03-20", "2025-01-02"]
    for day in days:
        _feed(spark, f"{run}/src", [at(f"{day}T10:05:00"), at(f"{day}T10:15:00")])
    wn.run_windows(spark, _stream(spark, f"{run}/src", schemas.RAW_TEXT), f"{run}/out", f"{run}/cp")
    out = wn.from_panes(wn.read_panes(spark, f"{run}/out")).collect()
    assert sorted(r["record_count"] for r in out) == [2, 2, 2]


def test_sliding_windows_cover_each_row_24_times(spark):
    run = new_run_dir(spark, "test-sliding")
    _feed(spark, f"{run}/src", [at("2025-03-01T10:05:00")])
    wn.run_windows(spark, _stream(spark, f"{run}/src", schemas.RAW_TEXT), f"{run}/out", f"{run}/cp")
    out = wn.from_panes(wn.read_panes(spark, f"{run}/out"), hours=24)
    assert out.count() == 24


def _message(offset, **fields):
    doc = {"timestamp": "2025-03-01T10:00:00", "city": "a", "temperature": 10.0, **fields}
    return (0, offset, datetime(2025, 3, 8, 10, 0), json.dumps(doc).encode())


def _feed_messages(spark, folder, rows):
    spark.createDataFrame(rows, schemas.MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def test_alerts_fire_once_per_message(spark):
    run = new_run_dir(spark, "test-alerts")
    history = ob.typed(raw(spark, [at("2025-03-01T00:00:00", city="a", temperature=10.0)] * 10
                           + [at("2025-03-01T00:00:00", city="a", temperature=12.0)] * 10))
    baseline = an.temperature_baseline(history)
    src = f"{run}/topic"
    _feed_messages(spark, src, [_message(0, temperature=30.0), _message(1, temperature=11.0)])
    al.run_alerts(spark, al.alerts(_stream(spark, src, schemas.MESSAGES), baseline), f"{run}/out", f"{run}/cp")
    _feed_messages(spark, src, [_message(2, temperature=-5.0), _message(3, city="unknown", temperature=99.0)])
    al.run_alerts(spark, al.alerts(_stream(spark, src, schemas.MESSAGES), baseline), f"{run}/out", f"{run}/cp")
    assert sorted(r["offset"] for r in al.read_alerts(spark, f"{run}/out").collect()) == [0, 2]


def test_stream_table_reads_file_and_folder_layouts(spark, sf0001):
    from stationflow.sources import tables

    run = new_run_dir(spark, "test-layouts")
    spark.read.parquet(f"{sf0001}/messages.parquet").repartition(3).write.parquet(f"{run}/messages.parquet")
    for folder in (sf0001, run):
        stream = tables.stream_table(spark, folder, "messages", schemas.MESSAGES, files_per_batch=10)
        q = stream.writeStream.format("parquet").option("checkpointLocation", f"{run}/cp-{len(folder)}").trigger(
            availableNow=True).start(f"{run}/out-{len(folder)}")
        q.awaitTermination()
        assert spark.read.parquet(f"{run}/out-{len(folder)}").count() == spark.read.parquet(f"{sf0001}/messages.parquet").count()


def test_sliding_windows_from_panes_match_brute_force(spark):
    from datetime import timedelta

    run = new_run_dir(spark, "test-panes")
    src = f"{run}/src"
    for i, batch in enumerate(BATCHES):
        _feed(spark, src, batch)
        wn.run_windows(spark, _stream(spark, src, schemas.RAW_TEXT), f"{run}/panes", f"{run}/cp")
    got = {(r["city"], r["window_start"]): (r["record_count"], r["avg_temperature"], r["min_temperature"],
                                            r["max_temperature"])
           for r in wn.from_panes(wn.read_panes(spark, f"{run}/panes"), hours=24).collect()}
    rows = [r for b in BATCHES for r in b]
    expected = {}
    for r in rows:
        ts = datetime.fromisoformat(r["timestamp"])
        start = ts.replace(minute=0, second=0, microsecond=0)
        for h in range(24):
            expected.setdefault((r.get("city", "Testville"), start - timedelta(hours=h)), []).append(r.get("temperature", 10.0))
    want = {}
    for key, temps in expected.items():
        vals = [t for t in temps if t is not None]
        mean = round(sum(vals) / len(vals) + 1e-12, 2) if vals else None
        want[key] = (len(temps), mean, min(vals) if vals else None, max(vals) if vals else None)
    assert got == want


def test_windows_of_an_empty_stream(spark):
    run = new_run_dir(spark, "test-empty-windows")
    src = f"{run}/src"
    raw(spark, [at("2025-03-01T10:00:00")]).limit(0).write.parquet(src)
    wn.run_windows(spark, _stream(spark, src, schemas.RAW_TEXT), f"{run}/out", f"{run}/cp")
    assert wn.from_panes(wn.read_panes(spark, f"{run}/out")).count() == 0


def test_alert_streams_with_checkpoints_of_their_own_share_a_table(spark):
    run = new_run_dir(spark, "test-shared-alerts")
    baseline = spark.createDataFrame([("a", 10.0, 1.0)], "city string, mean_temp double, std_temp double")
    for n in range(2):
        _feed_messages(spark, f"{run}/topic{n}", [_message(n, temperature=30.0)])
        al.run_alerts(spark, al.alerts(_stream(spark, f"{run}/topic{n}", schemas.MESSAGES), baseline), f"{run}/out", f"{run}/cp{n}")
    assert sorted(r["offset"] for r in al.read_alerts(spark, f"{run}/out").collect()) == [0, 1]


def test_sliding_windows_do_not_group_expanded_panes_again(spark):
    run = new_run_dir(spark, "test-panes")
    plan = wn.from_panes(wn.read_panes(spark, f"{run}/none"), hours=24)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Aggregate")
