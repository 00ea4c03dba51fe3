"""Lookback bounds, latest-day reports, paging, gaps, the raw table on files, archiving and the refresh."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from stationflow.operators import gaps
from stationflow.operators import observations as ob
from stationflow.plans import refresh, storage
from stationflow.session import new_run_dir
from stationflow.sources import raw as raw_io
from stationflow.sources.files import OwnedFolder, exists, write_lines
from tests.builders import at, raw

AS_OF = "2025-04-01T00:00:00"


def test_lookback_bounds(spark):
    rows = [at("2025-03-30T23:59:59.999999"), at("2025-03-31T00:00:00"), at("2025-04-02T08:00:00"),
            {**at("2025-03-31T05:00:00"), "day": 20}]
    got = sorted(str(r["timestamp"]) for r in ob.lookback(raw(spark, rows), AS_OF).collect())
    assert got == ["2025-03-31 00:00:00", "2025-03-31 05:00:00", "2025-04-02 08:00:00"]
    pruned = ob.lookback(raw(spark, rows), AS_OF, prune_partitions=True).collect()
    assert sorted(str(r["timestamp"]) for r in pruned) == ["2025-03-31 00:00:00", "2025-04-02 08:00:00"]


def test_lookback_with_an_upper_bound(spark):
    rows = [at("2025-03-31T00:00:00"), at("2025-03-31T23:59:59"), at("2025-04-01T00:00:00")]
    got = ob.lookback(raw(spark, rows), AS_OF, until=AS_OF).count()
    assert got == 2


def test_own_date_filing_and_latest_day(spark):
    root = f"{new_run_dir(spark, 'test-append')}/raw"
    batch = [{**at("2023-12-31T23:59:59"), "day": 31}, {**at("2024-01-01T00:00:01"), "year": 2023, "month": 12, "day": 31}]
    storage.append_by_own_date(raw(spark, batch), root)
    back = raw_io.read_raw(spark, root)
    assert sorted((r["year"], r["month"], r["day"]) for r in back.collect()) == [(2023, 12, 31), (2024, 1, 1)]
    latest = ob.latest_day(back).collect()
    assert [(r["year"], r["month"], r["day"]) for r in latest] == [(2024, 1, 1)]


def test_recent_keeps_the_newest(spark):
    rows = [at(f"2025-03-31T23:{i // 60:02d}:{i % 60:02d}", temperature=float(i)) for i in range(300)]
    newest = ob.recent(ob.typed(ob.latest_day(raw(spark, rows)), keep_parts=False), 100).collect()
    assert [r["temperature"] for r in newest] == [float(i) for i in range(299, 199, -1)]


def test_latest_day_limit_and_lifting_it(spark):
    rows = [at("2025-03-31T10:00:00", temperature=float(i)) for i in range(3)]
    rows += [at(f"2025-03-30T{i // 60:02d}:{i % 60:02d}:00") for i in range(200)]
    df = raw(spark, rows)
    assert len(ob.recent(ob.typed(ob.latest_day(df), keep_parts=False)).collect()) == 3
    assert len(ob.recent(ob.typed(df, keep_parts=False)).collect()) == 100


def test_deep_pages_match_top_k(spark, monkeypatch):
    rng = random.Random(3)
    rows = [at(f"2025-03-{rng.randint(1, 28):02d}T{rng.randint(0, 23):02d}:00:00", temperature=float(rng.randint(0, 5)),
               city=rng.choice(["a", "b", None])) for _ in range(500)]
    obs = ob.typed(raw(spark, rows)).repartition(5)
    shallow = [tuple(r) for r in ob.page(obs, 3, 70).collect()]
    monkeypatch.setattr(ob, "TOP_K_PAGE_DEPTH", 10)
    deep = [tuple(r) for r in ob.page(obs, 3, 70).collect()]
    assert shallow == deep and [r[0] for r in deep] == list(range(141, 211))
    assert ob.page(obs, 9, 70).count() == 0


def _brute_gaps(rows, max_gap):
    by_city = {}
    for r in rows:
        if r["city"] is not None:
            by_city.setdefault(r["city"], set()).add(datetime.fromisoformat(r["timestamp"]))
    out = set()
    for city, times in by_city.items():
        ts = sorted(times)
        for a, b in zip(ts, ts[1:]):
            if b - a > max_gap:
                out.add((city, a, b))
    return out


@pytest.mark.parametrize("max_gap", [timedelta(hours=6), timedelta(minutes=20), timedelta(hours=1)])
def test_missed_cycles_match_brute_force(spark, max_gap):
    rng = random.Random(11)
    base = datetime(2025, 3, 1)
    rows = []
    for _ in range(400):
        t = base + timedelta(minutes=rng.choice([rng.randint(0, 3000), rng.randint(0, 300) * 10]))
        rows.append(at(t.isoformat(), city=rng.choice(["x", "y", "z", None])))
    rows += rows[:20]
    got = {(r["city"], r["gap_start"], r["gap_end"]) for r in gaps.missed_cycles(ob.typed(raw(spark, rows)), max_gap).collect()}
    assert got == _brute_gaps(rows, max_gap)


def test_raw_round_trip_is_exact(spark):
    rows = [at("2025-03-31T01:00:00", city="Café ", temperature=0.1 + 0.2, pressure=None),
            at("2025-03-31T01:00:00.000001", city=None, weather_description="Ло"),
            at("2025-03-31T01:00:00", city="Café ", temperature=0.1 + 0.2, pressure=None)]
    df = raw(spark, rows)
    root = f"{new_run_dir(spark, 'test-raw')}/raw"
    storage.write_as_stored(df, root)
    back = raw_io.read_raw(spark, root)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_union_of_sources_with_different_columns(spark):
    run = new_run_dir(spark, "test-union")
    full = raw(spark, [at("2025-03-31T01:00:00", visibility=5000, snowfall=0.5)])
    short = raw(spark, [at("2025-03-31T02:00:00")] * 2).drop("visibility", "snowfall")
    raw_io.write_raw(full, f"{run}/a")
    raw_io.write_raw(short, f"{run}/b")
    both = storage.read_union(spark, [f"{run}/a", f"{run}/b"]).collect()
    assert len(both) == 3
    assert sorted((r["visibility"], r["snowfall"]) for r in both if r["visibility"] is not None) == [(5000, 0.5)]
    assert sum(1 for r in both if r["visibility"] is None and r["snowfall"] is None) == 2


def test_compaction_moves_old_days_only(spark):
    run = new_run_dir(spark, "test-compact")
    owner = OwnedFolder(run)
    root = owner.claim(f"{run}/raw")
    rows = [at("2025-01-05T01:00:00"), at("2025-01-05T01:00:00"), at("2025-03-20T01:00:00"), at("2025-03-31T23:00:00")]
    storage.write_as_stored(raw(spark, rows), root)
    done = storage.compact(spark, root, owner, f"{run}/archive", AS_OF, keep_days=30)
    assert storage.read_archive(spark, done.archive_root).count() == 2
    assert raw_io.read_raw(spark, root).count() == 2
    assert not exists(spark, f"{root}/year=2025/month=01/day=05")
    with pytest.raises(PermissionError):
        OwnedFolder(run).remove(spark, root)


def test_compaction_keeps_rows_that_land_meanwhile_and_can_be_repeated(spark, monkeypatch):
    run = new_run_dir(spark, "test-compact-again")
    owner = OwnedFolder(run)
    root, archive = owner.claim(f"{run}/raw"), f"{run}/archive"
    storage.write_as_stored(raw(spark, [at("2025-01-05T01:00:00"), at("2025-03-31T23:00:00")]), root)
    assert storage.compact(spark, root, owner, archive, AS_OF, keep_days=365).removed == []
    assert storage.read_archive(spark, archive).count() == 0
    read, late = storage.read_or_empty, [at("2025-01-05T02:00:00")]

    def landing_meanwhile(*args):
        while late:
            storage.write_as_stored(raw(spark, [late.pop()]), root)
        return read(*args)

    monkeypatch.setattr(storage, "read_or_empty", landing_meanwhile)
    for archived, left in ((1, 2), (2, 1), (2, 1)):
        storage.compact(spark, root, owner, archive, AS_OF, keep_days=30)
        assert storage.read_archive(spark, archive).count() == archived
        assert raw_io.read_raw(spark, root).count() == left


def test_compaction_reads_no_raw_file_for_its_count(spark, monkeypatch):
    run = new_run_dir(spark, "test-compact-count")
    owner = OwnedFolder(run)
    root, archive = owner.claim(f"{run}/raw"), f"{run}/archive"
    rows = raw(spark, [at("2025-01-05T01:00:00", city=None)] * 2 + [at("2025-01-06T01:00:00", temperature=None)])
    counted, count = [], type(rows).count
    monkeypatch.setattr(type(rows), "count", lambda self: counted.extend(self.inputFiles()) or count(self))
    write_lines(spark, f"{root}/year=2025/month=01/day=04/part-0.json", [""])
    assert len(storage.compact(spark, root, owner, archive, AS_OF).removed) == 1
    storage.write_as_stored(rows, root)
    storage.compact(spark, root, owner, archive, AS_OF)
    assert counted and all(name.endswith(".parquet") for name in counted)
    assert sorted((r["day"], r["city"], r["temperature"]) for r in storage.read_archive(spark, archive).fillna("none").collect()) == [
        (5, "none", 10.0), (5, "none", 10.0), (6, "Testville", None)]
    assert not exists(spark, f"{root}/year=2025/month=01/day=05")


def test_refresh_overwrites_and_skips_empty_input(spark):
    out = new_run_dir(spark, "test-refresh")
    spiky = [at("2025-03-31T10:00:00", temperature=10.0)] * 10 + [at("2025-03-31T11:00:00", temperature=-1.0)]
    first = refresh.run_refresh(spark, raw(spark, spiky), out, AS_OF)
    assert first.wrote and refresh.read_results(spark, out)["anomalies"].count() == 1
    calm = [at("2025-03-31T10:00:00", temperature=10.0)] * 5
    refresh.run_refresh(spark, raw(spark, calm), out, AS_OF)
    results = refresh.read_results(spark, out)
    assert results["anomalies"].count() == 0 and results["city_statistics"].first()["record_count"] == 5
    old = [at("2025-01-01T10:00:00")]
    assert not refresh.run_refresh(spark, raw(spark, old), out, AS_OF).wrote
    assert refresh.read_results(spark, out)["city_statistics"].first()["record_count"] == 5


def test_missing_results(spark):
    out = new_run_dir(spark, "test-missing")
    with pytest.raises(FileNotFoundError):
        refresh.read_results(spark, out)


def test_latest_partition_from_listing(spark):
    root = f"{new_run_dir(spark, 'test-latest')}/raw"
    storage.write_as_stored(raw(spark, [at("2024-12-31T10:00:00"), at("2025-02-03T10:00:00"), at("2025-02-10T10:00:00")]), root)
    assert raw_io.latest_partition(spark, root) == (2025, 2, 10)
    assert raw_io.latest_partition(spark, f"{root}-absent") is None


def test_parquet_raw_table(spark):
    root = f"{new_run_dir(spark, 'test-raw-parquet')}/raw"
    df = raw(spark, [at("2025-03-31T01:00:00", city="Ло"), at("2025-03-30T01:00:00", pressure=None)])
    raw_io.write_raw(df, root, fmt="parquet")
    back = raw_io.read_raw(spark, root, fmt="parquet")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_refresh_with_partition_slack_keeps_late_filed_rows(spark):
    rows = [{**at("2025-03-31T05:00:00"), "day": 26}, at("2025-03-31T06:00:00"), at("2025-03-20T06:00:00")]
    exact = refresh.refresh_inputs(raw(spark, rows), AS_OF).count()
    slack = refresh.refresh_inputs(raw(spark, rows), AS_OF, partition_slack_days=8).count()
    assert exact == slack == 2


def test_schema_inference_reads_every_row(spark, sf0001):
    from stationflow import jobs

    inferred = jobs.raw_schema_inference(spark, sf0001)
    types = dict(inferred.dtypes)
    assert types["timestamp"] == "string" and types["temperature"] == "double" and types["humidity"] == "bigint"
    assert types["year"] == "int" and types["month"] == "int" and types["day"] == "int"
    assert inferred.count() == spark.read.parquet(f"{sf0001}/observations.parquet").count()


def test_union_by_name_of_frames_with_different_columns(spark):
    a = raw(spark, [at("2025-03-31T01:00:00", visibility=5000)])
    b = raw(spark, [at("2025-03-31T02:00:00")]).drop("visibility", "snowfall").select("city", "timestamp")
    both = storage.union_by_name([a, b, b])
    assert both.count() == 3 and set(both.columns) == set(a.columns)
    assert both.filter("visibility IS NULL AND snowfall IS NULL").count() == 2


def test_day_folders_are_zero_padded(spark):
    from stationflow.sources.files import list_dirs

    root = f"{new_run_dir(spark, 'test-layout')}/raw"
    storage.write_as_stored(raw(spark, [at("2025-02-03T10:00:00")]), root)
    assert list_dirs(spark, root) == ["year=2025"]
    assert list_dirs(spark, f"{root}/year=2025") == ["month=02"]
    assert list_dirs(spark, f"{root}/year=2025/month=02") == ["day=03"]
    assert raw_io.read_raw(spark, root).select("year", "month", "day").first() == (2025, 2, 3)
