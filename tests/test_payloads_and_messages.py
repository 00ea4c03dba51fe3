"""Payload rejection and flattening; message decoding, encoding and rejection.

Every payload body and message value here is made up for the test.
"""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import messages as msg
from stationflow.operators import observations as ob
from stationflow.operators import payloads as pl
from tests.builders import at, raw

GOOD = {
    "coord": {"lon": 9.9, "lat": 9.9},
    "weather": [{"id": 800, "main": "Clear", "description": "clear sky", "icon": "01d"}],
    "main": {"temp": 12.5, "feels_like": 11.0, "temp_min": 10.0, "temp_max": 14.0, "pressure": 1012, "humidity": 70},
    "visibility": 9000, "wind": {"speed": 3.5, "deg": 200}, "clouds": {"all": 40},
    "dt": 1, "sys": {"x": 1}, "timezone": 0, "id": 5, "name": "Elsewhere", "cod": 200,
}


def body(**changes):
    b = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            b.pop(k, None)
        else:
            b[k] = v
    return json.dumps(b)


PAYLOADS = [
    # payload_id, station_id, status, body, expected reason
    (1, 1, 200, body(extra={"deep": [1, 2]}), None),
    (2, 1, 200, "{}", None),
    (3, 1, 200, body(rain={"3h": 2.0}), None),
    (4, 1, 200, body(rain={"1h": None}), None),
    (5, 1, 200, body(weather=[{"main": "Rain", "description": "light rain"}, {"main": "Mist", "description": "mist"}]), None),
    (6, 1, 200, body(weather=[]), "empty_weather"),
    (7, 1, 200, body(main=None), "null_section"),
    (8, 1, 200, body(wind=None), "null_section"),
    (9, 1, 200, "[]", "not_object"),
    (10, 1, 200, '"text"', "not_object"),
    (11, 1, 200, "null", "not_object"),
    (12, 1, 500, '{"cod": 500}', "http_error"),
    (13, 1, None, None, "no_response"),
    (14, 1, 200, body()[:40], "unparsable"),
    (15, 1, 200, "", "unparsable"),
    (16, 1, 200, "<html>oops</html>", "unparsable"),
    (17, 1, 200, None, "unparsable"),
    (18, 1, 200, body(wind=...), None),
    (19, 1, 200, body(snow={"1h": 0.7}, rain={"1h": 1.25}), None),
    (20, 1, 404, body(), "http_error"),
    (21, 99, 200, body(), None),
    (22, 1, 200, body(main={"pressure": 1000}), None),
    (23, 1, 200, body(name="Café"), None),
]


@pytest.fixture(scope="module")
def payloads(spark):
    rows = [(pid, sid, datetime(2025, 3, 31, 12, pid), status, b) for pid, sid, status, b, _ in PAYLOADS]
    return spark.createDataFrame(rows, schemas.PAYLOADS)


@pytest.fixture(scope="module")
def stations(spark):
    return spark.createDataFrame([(1, "Harbour ", 50.5, -3.25)], schemas.STATIONS)


def test_reasons(payloads, stations):
    kept, rejected = pl.normalise(payloads, stations)
    reasons = {r["payload_id"]: r["reason"] for r in rejected.collect()}
    expected = {pid: reason for pid, sid, _, _, reason in PAYLOADS if sid == 1 and reason}
    assert reasons == expected
    kept_ids = {r["payload_id"] for r in kept.collect()}
    assert kept_ids == {pid for pid, sid, _, _, reason in PAYLOADS if sid == 1 and reason is None}


def test_flattened_fields(payloads, stations):
    kept = {r["payload_id"]: r for r in pl.normalise(payloads, stations)[0].collect()}
    full = kept[1]
    assert (full["city"], full["latitude"], full["longitude"]) == ("Harbour ", 50.5, -3.25)
    assert (full["temperature"], full["feels_like"], full["humidity"], full["pressure"]) == (12.5, 11.0, 70, 1012.0)
    assert (full["visibility"], full["wind_speed"], full["wind_direction"], full["cloudiness"]) == (9000, 3.5, 200, 40)
    assert (full["rainfall"], full["snowfall"], full["weather_main"]) == (0.0, 0.0, "Clear")
    empty = kept[2]
    assert (empty["rainfall"], empty["snowfall"]) == (0.0, 0.0)
    assert all(empty[c] is None for c in ("temperature", "humidity", "visibility", "wind_speed", "weather_main"))
    assert kept[3]["rainfall"] == 0.0
    assert kept[4]["rainfall"] is None
    assert (kept[5]["weather_main"], kept[5]["weather_description"]) == ("Rain", "light rain")
    assert kept[18]["wind_speed"] is None and kept[18]["temperature"] == 12.5
    assert (kept[19]["rainfall"], kept[19]["snowfall"]) == (1.25, 0.7)
    assert kept[22]["temperature"] is None and kept[22]["pressure"] == 1000.0


def test_flatten_ignores_stations(payloads):
    ids = {r["payload_id"] for r in pl.flatten(payloads).collect()}
    assert 21 in ids and 6 not in ids


def test_enrichment_drops_unlisted(payloads, stations):
    joined = pl.enrich(payloads, stations)
    assert joined.filter(F.col("station_id") == 99).count() == 0
    assert joined.count() == len([p for p in PAYLOADS if p[1] == 1])


def _message(value, offset):
    data = value.encode("utf-8") if isinstance(value, str) else value
    return (0, offset, datetime(2025, 3, 31, 13, 0), data)


GOOD_MESSAGE = {"timestamp": "2025-03-31T12:00:00.250000", "city": "Harbour", "latitude": 1.5, "longitude": 2.5,
                "temperature": 10.5, "feels_like": 9.0, "humidity": 63, "pressure": 1000.0, "visibility": 10000,
                "wind_speed": 3.0, "wind_direction": 90, "cloudiness": 10, "rainfall": 0.0, "snowfall": 0.0,
                "weather_main": "Clear", "weather_description": "clear sky"}


def m(**changes):
    d = dict(GOOD_MESSAGE)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


MESSAGES = [
    (m(), None),
    (m(humidity=63.5), "bad_field"),
    (m(humidity=63.0), None),
    (m(temperature="0.93"), "bad_field"),
    (m(city=5), "bad_field"),
    (m(visibility=..., snowfall=...), None),
    (m(extra_key={"a": 1}), None),
    (m(timestamp="2025-03-31T14:00:00+02:00"), None),
    (m(timestamp="2025-03-31T12:00:00"), None),
    (m(timestamp=...), "bad_timestamp"),
    (m(timestamp=None), "bad_timestamp"),
    (m(timestamp=1743422400), "bad_timestamp"),
    (m(timestamp="31/03/2025 12:00"), "bad_timestamp"),
    (m(temperature=None, humidity=None), None),
    ("null", "not_object"),
    ("[]", "not_object"),
    ('"ping"', "not_object"),
    ("", "not_json"),
    (None, "not_json"),
    (m()[:30], "not_json"),
    (b'{"timestamp": "2025-03-31T12:00:00", "city": "\xe9\xff"}', "invalid_utf8"),
    (m(city="Café Л"), None),
    (m() + "] junk", "not_json"),
    (m() + ", 5", "not_json"),
    (m() + "],[" + m(), "not_json"),
    (m() + " \n", None),
    (m(temperature=1e300), None),
    (m(timestamp="2025-03-31T12:00+0000"), None),
    (m(timestamp="2025-03-31T12:00:00Z\n"), "bad_timestamp"),
]


@pytest.fixture(scope="module")
def checked(spark):
    rows = [_message(v, i) for i, (v, _) in enumerate(MESSAGES)]
    return msg.with_decoded(spark.createDataFrame(rows, schemas.MESSAGES)).cache()


def test_message_reasons(checked):
    got = {r["offset"]: r["reason"] for r in checked.collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(MESSAGES)}


def test_decoded_values(checked):
    good = {r["offset"]: r for r in msg.decoded(checked).collect()}
    assert good[2]["humidity"] == 63
    assert str(good[7]["timestamp"]) == "2025-03-31 12:00:00"
    assert good[5]["visibility"] is None and good[5]["snowfall"] is None
    assert good[21]["city"] == "Café Л"
    assert good[0]["temperature"] == 10.5 and good[0]["timestamp"].microsecond == 250000


def test_decoded_and_rejected_partition_the_messages(checked):
    good = {r["offset"] for r in msg.decoded(checked).collect()}
    bad = {r["offset"] for r in msg.rejected(checked).collect()}
    assert not good & bad and len(good | bad) == len(MESSAGES)


def test_encode_then_decode_is_lossless(spark):
    rows = [
        at("2025-03-31T12:00:07", city="Aŕles ", temperature=-0.01, rainfall=None),
        at("2025-03-31T12:00:07.123456", city=None, latitude=None, longitude=None, humidity=None),
        at("2025-03-31T12:00:07.5", temperature=1e-05, pressure=1013.0, weather_description='quote " and \\ slash'),
    ]
    obs = ob.typed(raw(spark, rows), keep_parts=False)
    values = msg.encode(obs)
    for r in values.collect():
        doc = json.loads(r["value"])
        assert set(doc) == set(schemas.OBSERVATION_COLUMNS)
        assert len(doc["timestamp"]) == 26
    as_messages = values.select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                                F.current_timestamp().alias("timestamp"), F.col("value").cast("binary").alias("value"))
    back = msg.decode(as_messages).select(*schemas.OBSERVATION_COLUMNS)
    assert back.exceptAll(obs).count() == 0 and obs.exceptAll(back).count() == 0


def test_late_rows(spark):
    rows = [_message(m(timestamp="2025-03-31T11:59:59"), 0), _message(m(timestamp="2025-03-31T12:00:00"), 1),
            _message(m(timestamp="2025-03-24T13:00:00"), 2)]
    late = msg.late_rows(msg.with_decoded(spark.createDataFrame(rows, schemas.MESSAGES)))
    got = {r["offset"]: r["lag_seconds"] for r in late.collect()}
    assert got == {0: 3601.0, 2: 7 * 86400.0}
