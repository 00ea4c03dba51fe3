"""Captured provider payloads: station enrichment, rejection with a reason, and flattening.

A body is parsed once into a VARIANT; rejection tests and the twelve body
fields are all read from that one parsed value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.functions import jsontypes as J

# Sections that reject a payload when present as JSON null.
SECTIONS = ["main", "wind", "clouds", "rain", "snow", "weather"]
# Rejection reasons, in the order they are tested.
REASONS = ["no_response", "http_error", "unparsable", "not_object", "null_section", "empty_weather"]


def enrich(payloads: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach the station's name and coordinates; payloads of unlisted stations drop out.

    Wrap ``stations`` in ``broadcast`` when its size is known to be bounded;
    otherwise Spark chooses by its own size estimate.
    """
    st = stations.select("station_id", F.col("name").alias("city"),
                         F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
    return payloads.join(st, "station_id", "inner")


# The sections as VARIANT, to tell a present JSON null from an absent key.
_SECTIONS = "struct<" + ", ".join(f"{s}: variant" for s in SECTIONS) + ">"
# The body's fields with their types; rain and snow '1h' stay VARIANT for the same reason.
_BODY = (
    "struct<main: struct<temp: double, feels_like: double, humidity: bigint, pressure: double>, "
    "visibility: bigint, wind: struct<speed: double, deg: bigint>, clouds: struct<all: bigint>, "
    "rain: struct<`1h`: variant>, snow: struct<`1h`: variant>, "
    "weather: array<struct<main: string, description: string>>>"
)


def rejection_reason(status: Column, doc: Column, body: Column, sections: Column) -> Column:
    """The first reason that applies, or null for a usable payload.

    ``sections`` is the body read as a struct of its sections, null when the
    body is not a JSON object.
    """
    null_section = F.lit(False)
    for s in SECTIONS:
        null_section = null_section | J.is_json_null(sections[s])
    weather = F.try_variant_get(sections["weather"], "$", "array<variant>")
    return (
        F.when(status.isNull(), "no_response")
        .when(status >= 400, "http_error")
        .when(body.isNull() | doc.isNull(), "unparsable")
        .when(sections.isNull(), "not_object")
        .when(null_section, "null_section")
        .when(F.coalesce(F.size(weather) == 0, F.lit(False)), "empty_weather")
    )


def _precipitation(amount: Column) -> Column:
    """rain/snow '1h': 0 when the section or its key is absent, null when it is null."""
    return F.when(amount.isNull(), F.lit(0.0)).otherwise(F.try_variant_get(amount, "$", "double"))


def body_fields(body: Column) -> list[Column]:
    """The twelve observation fields of a body read as ``_BODY``; an absent key gives null."""
    first = F.try_element_at(body["weather"], F.lit(1))
    return [
        body["main"]["temp"].alias("temperature"),
        body["main"]["feels_like"].alias("feels_like"),
        body["main"]["humidity"].alias("humidity"),
        body["main"]["pressure"].alias("pressure"),
        body["visibility"].alias("visibility"),
        body["wind"]["speed"].alias("wind_speed"),
        body["wind"]["deg"].alias("wind_direction"),
        body["clouds"]["all"].alias("cloudiness"),
        _precipitation(body["rain"]["1h"]).alias("rainfall"),
        _precipitation(body["snow"]["1h"]).alias("snowfall"),
        first["main"].alias("weather_main"),
        first["description"].alias("weather_description"),
    ]


def classify(payloads: DataFrame) -> DataFrame:
    """Payload rows with the rejection ``reason`` (null when kept) and the typed ``body``.

    The body is parsed once; the section struct and the typed struct are each
    read once and get columns of their own, since they are used many times.
    """
    parsed = payloads.withColumn("_doc", J.parse(F.col("body")))
    read = parsed.select(
        "*",
        F.try_variant_get(F.col("_doc"), "$", _SECTIONS).alias("_sections"),
        F.try_variant_get(F.col("_doc"), "$", _BODY).alias("_body"),
    )
    return read.withColumn(
        "reason", rejection_reason(F.col("status"), F.col("_doc"), F.col("body"), F.col("_sections"))
    ).drop("_doc", "_sections")


def flatten(payloads: DataFrame) -> DataFrame:
    """Usable bodies as (payload_id, twelve body fields); stations are not consulted."""
    c = classify(payloads)
    return c.select(J.keep_if(F.col("reason").isNull(), [F.col("payload_id"), *body_fields(F.col("_body"))]))


def normalised(classified: DataFrame) -> DataFrame:
    """Kept, enriched payloads as observations keyed by payload_id (timestamp = fetched_at)."""
    cols = [F.col("payload_id"), F.col("fetched_at").alias("timestamp"), F.col("city"), F.col("latitude"),
            F.col("longitude"), *body_fields(F.col("_body"))]
    return classified.select(J.keep_if(F.col("reason").isNull(), cols))


def rejected(classified: DataFrame) -> DataFrame:
    cols = [F.col(c) for c in schemas.REJECTED_PAYLOADS.fieldNames()]
    return classified.select(J.keep_if(F.col("reason").isNotNull(), cols))


def normalise(payloads: DataFrame, stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept observations, rejected payloads) of the listed stations."""
    c = classify(enrich(payloads, stations))
    return normalised(c), rejected(c)


def repeated_payloads(payloads: DataFrame) -> DataFrame:
    """Captured payloads stored more than once (same payload_id), with their number of copies."""
    return (
        payloads.groupBy("payload_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("station_id").alias("station_id"),
             F.first("fetched_at").alias("fetched_at"))
        .filter(F.col("copies") > 1)
        .select("payload_id", "station_id", "fetched_at", "copies")
    )


def unlisted_stations(payloads: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids that payloads name but the station table lacks: payload count and fetch span.

    Their payloads are dropped by the enrichment join; this shows how many
    and since when. An anti join keeps only payloads without a station.
    """
    orphans = payloads.join(stations.select("station_id"), "station_id", "left_anti")
    return orphans.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("payload_count"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
