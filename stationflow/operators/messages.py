"""Topic messages: encoding observations as JSON values, decoding them back with type checks.

A message is good when its bytes are UTF-8, the text is a JSON object, the
``timestamp`` is an ISO-8601 string, and every other known key is absent,
JSON null or of its declared type (strings for text fields, numbers for
doubles, whole numbers for integer fields). Unknown keys are ignored.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow import schemas
from stationflow.functions import jsontypes as J
from stationflow.functions import timefmt as tf

# Rejection reasons, in the order they are tested.
REASONS = ["invalid_utf8", "not_json", "not_object", "bad_timestamp", "bad_field"]

_SQL_TYPES = {T.StringType: "string", T.DoubleType: "double", T.LongType: "bigint"}


def encode(obs: DataFrame) -> DataFrame:
    """Each typed observation as JSON text with all sixteen keys, nulls written out,
    and the instant as ISO text with six fraction digits."""
    fields = [tf.iso_text("timestamp").alias("timestamp")] + [F.col(c) for c in schemas.MEASURE_COLUMNS]
    return obs.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))


_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _type_ok(t: Column, value: Column, data_type: T.DataType) -> Column:
    """Whether a present key with JSON type name ``t`` may fill a field of ``data_type``."""
    if isinstance(data_type, T.StringType):
        return t == "STRING"
    is_decimal = t.startswith("DECIMAL")
    if isinstance(data_type, T.DoubleType):
        return t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | is_decimal
    whole_decimal = is_decimal & t.endswith(",0)")
    whole_double = t.isin("DOUBLE", "FLOAT") & (F.pmod(F.try_variant_get(value, "$", "double"), F.lit(1.0)) == 0)
    fits = F.try_variant_get(value, "$", "bigint").isNotNull()
    return t.isin(*_INTEGER_TYPES) | ((whole_decimal | whole_double) & fits)


def _struct_type(field_type) -> str:
    return "struct<" + ", ".join(f"`{n}`: {field_type(t)}" for n, t in schemas.OBSERVATION_FIELDS) + ">"


# Every known key as a VARIANT (to read its JSON type), and with its declared type.
_MEMBERS = _struct_type(lambda t: "variant")
_TYPED = _struct_type(lambda t: "string" if isinstance(t, T.TimestampType) else _SQL_TYPES[type(t)])


def with_decoded(messages: DataFrame) -> DataFrame:
    """Messages with ``reason`` (null when good), the decoded ``event_time`` and the fields.

    The value is parsed once. The object is then read twice as a struct of
    the known keys: once keeping each key as VARIANT, whose JSON type name is
    checked with plain string tests, and once cast to the declared types for
    the values. A text that is not an object reads as a null struct.
    """
    text = F.col("value").cast("string")
    df = messages.select("partition", "offset", "timestamp", "value", text.alias("_text"))
    df = df.select("*", J.parse(F.col("_text")).alias("_doc"))
    d = F.col("_doc")
    df = df.select("*", F.try_variant_get(d, "$", _MEMBERS).alias("_m"), F.try_variant_get(d, "$", _TYPED).alias("_v"))
    members, typed = F.col("_m"), F.col("_v")
    # Type names and the event time get columns of their own: each is tested
    # several times below, and a column is computed once per row.
    df = df.select("*", *[J.type_name(members[name]).alias(f"_t_{name}") for name, _ in schemas.OBSERVATION_FIELDS])
    types = {name: F.col(f"_t_{name}") for name, _ in schemas.OBSERVATION_FIELDS}
    df = df.select("*", tf.parse_instant(F.when(types["timestamp"] == "STRING", typed["timestamp"])).alias("_event_time"))
    event_time = F.col("_event_time")
    fields_ok = F.lit(True)
    for name, data_type in schemas.OBSERVATION_FIELDS[1:]:
        t = types[name]
        fields_ok = fields_ok & (t.isNull() | (t == "VOID") | _type_ok(t, members[name], data_type))
    reason = (
        F.when(F.col("value").isNotNull() & ~F.is_valid_utf8(F.col("_text")), "invalid_utf8")
        .when(d.isNull(), "not_json")
        .when(members.isNull(), "not_object")
        .when(event_time.isNull(), "bad_timestamp")
        .when(~fields_ok, "bad_field")
    )
    return df.select(
        "partition", "offset", F.col("timestamp").alias("broker_time"), "value",
        reason.alias("reason"), event_time.alias("event_time"),
        *[typed[name].alias(name) for name in schemas.MEASURE_COLUMNS],
    )


def decoded(checked: DataFrame) -> DataFrame:
    """Good messages as typed observations keyed by (partition, offset)."""
    cols = [F.col("partition"), F.col("offset"), F.col("event_time").alias("timestamp")]
    cols += [F.col(c) for c in schemas.MEASURE_COLUMNS]
    return checked.select(J.keep_if(F.col("reason").isNull(), cols))


def rejected(checked: DataFrame) -> DataFrame:
    """Bad messages with their reason and the broker time, value kept as bytes."""
    cols = [F.col("partition"), F.col("offset"), F.col("broker_time").alias("timestamp"), F.col("value"),
            F.col("reason")]
    return checked.select(J.keep_if(F.col("reason").isNotNull(), cols))


def decode(messages: DataFrame) -> DataFrame:
    return decoded(with_decoded(messages))


def late_rows(checked: DataFrame, min_lag: timedelta = timedelta(hours=1)) -> DataFrame:
    """Good messages whose broker time exceeds their own time by more than ``min_lag``."""
    lag_micros = F.unix_micros("broker_time") - F.unix_micros("event_time")
    late = F.col("reason").isNull() & (lag_micros > F.lit(int(min_lag.total_seconds() * 1_000_000)))
    return checked.select(J.keep_if(late, [
        F.col("partition"), F.col("offset"), F.col("broker_time"), F.col("event_time"), F.col("city"),
        (lag_micros / F.lit(1_000_000.0)).alias("lag_seconds"),
    ]))


JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Room for every BIGINT and as many digits behind the point as then remain.
_EXACT = "decimal(38,19)"


def _mended(value: Column, data_type: T.DataType) -> Column:
    """A member as its declared type: text that is a JSON number counts as one, and whole numbers are rounded, halves away from zero.

    Null if it can't be mended, and for JSON null.
    """
    t = J.type_name(value)
    text = F.when(t == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(data_type, T.StringType):
        return text
    text = F.when(text.rlike(JSON_NUMBER), text)
    number = t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    target = "double" if isinstance(data_type, T.DoubleType) else _EXACT
    found = F.coalesce(text.try_cast(target), F.when(number, F.try_variant_get(value, "$", target)))
    if isinstance(data_type, T.DoubleType):
        return F.when(F.abs(found) < float("inf"), found)
    return F.round(found, 0).try_cast("bigint")


def with_repaired(bad: DataFrame) -> DataFrame:
    """Rejected messages with ``event_time`` and their fields after repair, and ``repaired``: whether every field now has its type.

    Texts that are no object or lack a readable timestamp can't be repaired.
    """
    text = F.col("value").cast("string")
    df = bad.withColumn("_doc", J.parse(F.when(F.is_valid_utf8(text), text)))
    df = df.withColumn("_m", F.try_variant_get("_doc", "$", _MEMBERS))
    members = F.col("_m")
    stamp = F.when(J.type_name(members["timestamp"]) == "STRING", F.try_variant_get(members["timestamp"], "$", "string"))
    fields = [(name, _mended(members[name], data_type)) for name, data_type in schemas.OBSERVATION_FIELDS[1:]]
    df = df.select("*", tf.parse_instant(stamp).alias("event_time"), *[c.alias(name) for name, c in fields])
    whole = F.col("event_time").isNotNull()
    for name, _ in fields:
        whole = whole & (F.col(name).isNotNull() | members[name].isNull() | J.is_json_null(members[name]))
    return df.withColumn("repaired", F.coalesce(whole, F.lit(False))).drop("_doc", "_m")
