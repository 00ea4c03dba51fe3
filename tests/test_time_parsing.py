"""ISO-8601 parsing against Python's datetime on random instants; malformed text reads as null.

All timestamps here are made up for the test.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from stationflow.functions import timefmt as tf


def _random_text(rng: random.Random) -> tuple[str, datetime]:
    base = datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=rng.randint(0, 3 * 365 * 86400),
                                                                 microseconds=rng.randint(0, 999_999))
    digits = rng.choice([0, 1, 3, 6])
    offset_minutes = rng.choice([None, 0, 60, -300, 330, 14 * 60, -12 * 60])
    local = base if offset_minutes is None else base.astimezone(timezone(timedelta(minutes=offset_minutes)))
    text = local.strftime("%Y-%m-%dT%H:%M:%S")
    kept = local.microsecond // 10 ** (6 - digits) * 10 ** (6 - digits) if digits else 0
    if digits:
        text += "." + f"{local.microsecond:06d}"[:digits]
    if offset_minutes is not None:
        text += "Z" if offset_minutes == 0 and rng.random() < 0.5 else local.strftime("%z")[:3] + ":" + local.strftime("%z")[3:]
    return text, (local.replace(microsecond=kept)).astimezone(timezone.utc)


def test_random_instants_parse_to_the_same_moment(spark):
    rng = random.Random(21)
    cases = [_random_text(rng) for _ in range(2000)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r["u"] for r in df.select(F.unix_micros(tf.parse_instant("t")).alias("u")).collect()]
    want = [int((d - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(microseconds=1)) for _, d in cases]
    assert got == want


def test_malformed_text_is_null(spark):
    bad = ["2025-02-03 14:00:07", "2025-2-3T14:00:07", "2025-02-03", "14:00:07", "2025-02-30T10:00:00",
           "2025-02-03T25:00:00", "2025-02-03T14:00:07+010", "", " 2025-02-03T14:00:07", "2025-02-03T14:00:07.",
           "2025-02-03T14:00:07Z\n", "2025-02-03T14", "2025-02-03T14:00:07+01:", "ping", None]
    df = spark.createDataFrame([(b,) for b in bad], "t string")
    assert [r["p"] for r in df.select(tf.parse_instant("t").alias("p")).collect()] == [None] * len(bad)


def test_written_form_has_six_fraction_digits(spark):
    df = spark.createDataFrame([("2025-02-03T14:00:07",), ("2025-02-03T14:00:07.5+01:00",)], "t string")
    got = [r["s"] for r in df.select(tf.iso_text(tf.parse_instant("t")).alias("s")).collect()]
    assert got == ["2025-02-03T14:00:07.000000", "2025-02-03T13:00:07.500000"]


def test_short_forms_of_time_and_offset(spark):
    forms = ["2025-02-03T14:00:07+0130", "2025-02-03T14:00Z", "2025-02-03T14:00", "2025-02-03T14:00-05", "2025-02-03T14:00:07.25-0500"]
    df = spark.createDataFrame([(f,) for f in forms], "t string")
    got = [r["s"] for r in df.select(tf.iso_text(tf.parse_instant("t")).alias("s")).collect()]
    assert got == ["2025-02-03T12:30:07.000000", "2025-02-03T14:00:00.000000", "2025-02-03T14:00:00.000000",
                   "2025-02-03T19:00:00.000000", "2025-02-03T19:00:07.250000"]
