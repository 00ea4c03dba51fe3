"""Refreshes from stored summaries, repaired messages, series without holes and keys by day.

Every reading, message and document here is made up for the test."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from stationflow.operators import drift, gaps
from stationflow.operators import observations as ob
from stationflow.plans import refresh, repair, summaries
from stationflow.session import ensure_utc, new_run_dir
from tests.builders import at, raw

AS_OF = "2025-03-31T12:00:00"


def tables_of(spark, root):
    return {name: sorted(map(str, df.drop("mean_temp", "std_temp").collect())) for name, df in refresh.read_results(spark, root).items()}


def test_summaries_give_the_refresh_of_all_rows(spark):
    first = raw(spark, [at("2025-03-31T01:10:00", temperature=float(t)) for t in (10, 11, 12, 11, 10, 11, 90)]
                + [at("2025-03-30T11:59:59", temperature=500.0), at("2025-03-31T05:00:00", city="b", temperature=None), {"timestamp": None}])
    second = raw(spark, [at("2025-03-31T01:50:00", temperature=9.005), at("2025-03-31T01:50:00", temperature=9.005),
                         at("2025-04-01T01:00:00", city=None, rainfall=None), at("2025-03-31T06:00:00", city="b", temperature=3.0)])
    run = new_run_dir(spark, "test-summaries")
    for name, delivered in (("1", first), ("2", second)):
        assert summaries.add_delivery(spark, delivered, f"{run}/summaries", name)
        assert not summaries.add_delivery(spark, delivered, f"{run}/summaries", name)  # as after a restart
    both = first.unionByName(second)
    done = summaries.refresh_from_summaries(spark, f"{run}/summaries", both, f"{run}/results", AS_OF)
    whole = refresh.run_refresh(spark, both, f"{run}/expected", AS_OF)
    assert done.input_rows == whole.input_rows == 12
    assert tables_of(spark, f"{run}/results") == tables_of(spark, f"{run}/expected")
    assert refresh.read_results(spark, f"{run}/results")["anomalies"].count() == 1


def test_without_summaries_of_the_day_nothing_is_written(spark):
    run = new_run_dir(spark, "test-summaries")
    rows = raw(spark, [at("2025-01-01T00:00:00")])
    assert not summaries.refresh_from_summaries(spark, f"{run}/summaries", rows, f"{run}/results", AS_OF).wrote
    summaries.add_delivery(spark, rows, f"{run}/summaries", "1")
    assert not summaries.refresh_from_summaries(spark, f"{run}/summaries", rows, f"{run}/results", AS_OF).wrote
    with pytest.raises(ValueError, match="whole"):
        summaries.refresh_from_summaries(spark, f"{run}/summaries", rows, f"{run}/results", "2025-03-31T12:30:00")


REPAIRS = [
    ({"temperature": "12.5"}, ("temperature", 12.5)), ({"humidity": 63.5}, ("humidity", 64)), ({"humidity": "-63.5"}, ("humidity", -64)),
    ({"humidity": "9223372036854775807"}, ("humidity", 9223372036854775807)), ({"humidity": 1e30}, None), ({"humidity": "6.35e1"}, ("humidity", 64)),
    ({"temperature": " 12"}, None), ({"temperature": "012"}, None), ({"temperature": "1e999"}, None), ({"temperature": "12\n"}, None),
    ({"temperature": True}, None), ({"temperature": ""}, None), ({"city": 5}, None), ({"timestamp": "soon", "temperature": "1"}, None),
    ({"pressure": "1000", "temperature": [1]}, None),
]


def test_short_gaps_are_filled_and_long_ones_shown(spark):
    ensure_utc(spark)
    rows = raw(spark, [at("2025-03-01T10:00:00", temperature=1.0), at("2025-03-01T10:59:59", temperature=3.0), at("2025-03-01T11:30:00", temperature=None),
                       at("2025-03-01T13:10:00", temperature=8.0), at("2025-03-01T17:00:00", temperature=0.0), at("2025-03-01T17:00:00", city=None),
                       at("2025-03-01T17:00:00", latitude=None, temperature=5.0), at("2025-03-01T18:00:00", city="silent", temperature=None)])
    got = gaps.complete_hours(ob.typed(rows), max_gap=2).orderBy("latitude", "hour_start").collect()
    assert [(r["hour_start"].hour, r["readings"], r["temperature"], r["status"]) for r in got] == [
        (17, 1, 5.0, "measured"), (10, 2, 2.0, "measured"), (11, 0, 4.0, "filled"), (12, 0, 6.0, "filled"), (13, 1, 8.0, "measured"),
        (14, 0, None, "missing"), (15, 0, None, "missing"), (16, 0, None, "missing"), (17, 1, 0.0, "measured")]


def kinds(value, path=""):
    """Paths and types of a parsed document, by plain recursion."""
    inside = [(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict) else [(f"{path}[]", v) for v in value]
    for name, v in inside:
        number = "integer" if isinstance(v, int | float) and v == int(v) else "decimal"
        yield name, {type(None): "null", bool: "boolean", str: "string", list: "list", dict: "object"}.get(type(v), number)
        if isinstance(v, dict | list):
            yield from kinds(v, name)


def test_keys_and_types_at_any_depth(spark):
    ensure_utc(spark)
    texts = ['{"a": 1, "b": [1, 2.5, "x", [null, {"c": true}]], "é.f": {}}', '{"a": 1.0, "b": [], "n": 1.5e1, "m": 0.10, "l": 12345678901234567.5}',
             '{"d":' * 13 + "7" + "}" * 13, '{"a": 1, "a": "last"}']
    others = ["[1]", "null", "{", "", None, '{"a": 1} x']
    docs = spark.createDataFrame([("s", date(2025, 1, 1), t) for t in texts + others], "source string, date date, text string")

    def fix(rows):
        path = f"{new_run_dir(spark, 'test-drift')}/rows"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    expected: dict = {}
    for t in texts:
        for found in set(kinds(json.loads(t))) - {("l", "integer")} | ({("l", "decimal")} if '"l"' in t else set()):  # a float can't hold it
            expected[found] = expected.get(found, 0) + 1
    got = drift.keys_by_day(docs, fix)
    assert {(r["path"], r["json_type"]): r["document_count"] for r in got.collect()} == expected
    assert drift.keys_by_day(docs.filter(F.lit(False)), fix).isEmpty()


def test_texts_are_parsed_and_values_named_once(spark):
    ensure_utc(spark)
    numbers = {"1020.0": "integer", "-0.0": "integer", "0.10": "decimal", "100000000000000000000.0": "integer", "9007199254740993.5": "decimal",
               "1e2": "integer", "1.5e-3": "decimal", "9223372036854775808": "integer", "7": "integer"}
    text = "{" + ", ".join(f'"k{i}": {n}' for i, n in enumerate(numbers)) + "}"
    docs = spark.createDataFrame([("s", None, text), ("s", None, text), (None, None, '{"": [{}, {}]}'), ("s", None, None)],
                                 "source string, date date, text string")
    plans = []

    def fix(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return rows

    got = {(r["source"], r["date"], r["path"], r["json_type"]): r["document_count"] for r in drift.keys_by_day(docs, fix).collect()}
    assert got == {("s", None, f"k{i}", t): 2 for i, t in enumerate(numbers.values())} | {(None, None, "", "list"): 1, (None, None, "[]", "object"): 1}
    assert plans[0].count("schemaOfVariant(") == drift.DEPTHS
    assert not [step for step in plans[0].splitlines() if "parseJson" in step and "map_entries" in step]
