"""Payloads to observations: normalise, quarantine, publish, land."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import messages as msg
from stationflow.operators import observations as ob
from stationflow.operators import payloads as pl
from stationflow.plans.sizing import bounded_broadcast
from stationflow.session import ensure_utc
from stationflow.sources import raw as raw_io
from stationflow.sources.topic import Topic, publish

KEPT_COLUMNS = ["payload_id", *schemas.OBSERVATION_COLUMNS]


@dataclass
class Normalised:
    kept: DataFrame
    rejected: DataFrame
    classified_path: str
    quarantine_path: str


def normalise_to_table(spark: SparkSession, payloads: DataFrame, stations: DataFrame, out_root: str) -> Normalised:
    """Parse every payload once and write kept and rejected rows to one Parquet table.

    Bodies are the costly part (several KB of JSON); writing the flat result
    once is cheaper than parsing again for each output.
    """
    ensure_utc(spark)
    classified = pl.classify(pl.enrich(payloads, bounded_broadcast(stations)))
    flat = classified.select(
        "payload_id", "station_id", "fetched_at", "status", "reason",
        F.col("fetched_at").alias("timestamp"), "city", "latitude", "longitude",
        *pl.body_fields(F.col("_body")),
    )
    path = f"{out_root}/classified"
    flat.write.mode("overwrite").parquet(path)
    table = spark.read.parquet(path)
    kept = table.filter(F.col("reason").isNull()).select(*KEPT_COLUMNS)
    rejected = table.filter(F.col("reason").isNotNull()).select(*schemas.REJECTED_PAYLOADS.fieldNames())
    quarantine = f"{out_root}/quarantine"
    rejected.write.mode("overwrite").parquet(quarantine)
    return Normalised(kept, spark.read.parquet(quarantine), path, quarantine)


def normalise_and_publish(spark: SparkSession, payloads: DataFrame, stations: DataFrame, out_root: str,
                          topic: Topic) -> Normalised:
    """Normalise, quarantine the rejects, and publish each kept observation to the topic."""
    n = normalise_to_table(spark, payloads, stations, out_root)
    publish(msg.encode(n.kept), topic)
    return n


def land(observations: DataFrame, raw_root: str) -> None:
    """Append typed observations to the raw table under the date of their own timestamp."""
    raw_io.write_raw(ob.with_own_date_parts(observations.select(*schemas.OBSERVATION_COLUMNS)), raw_root)
