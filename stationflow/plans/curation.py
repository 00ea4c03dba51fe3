"""The clean observation table: one of each set of copies, its station resolved, impossible readings set apart."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators.climate import PLACE, with_place
from stationflow.plans.sizing import bounded_broadcast

log = logging.getLogger(__name__)

# Lowest and highest possible readings.
POSSIBLE = {"temperature": (-50, 60), "humidity": (0, 100), "pressure": (950, 1050)}


@dataclass
class Curated:
    table: DataFrame
    rejected: DataFrame
    read: int
    copies: int
    refused: int
    written: int


def curate(obs: DataFrame, stations: DataFrame, root: str) -> Curated:
    """Write typed observations to ``root``: the clean table by date, and rejected rows with their reason.

    Copies are equal in all sixteen fields. A row is rejected for the first of
    no_timestamp, unknown_station and out_of_range that applies. Raises if the
    rows written, rejected and dropped do not add up to those read.
    """
    spark = obs.sparkSession
    known = with_place(stations).groupBy(*PLACE).agg(F.min("station_id").alias("station_id"))
    outside = F.lit(False)
    for name, (low, high) in POSSIBLE.items():
        outside = outside | F.coalesce(~F.col(name).between(low, high), F.lit(False))
    reason = (F.when(F.col("timestamp").isNull(), "no_timestamp").when(F.col("station_id").isNull(), "unknown_station")
              .when(outside, "out_of_range"))
    single = obs.groupBy(*schemas.OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("stored"))
    checked = single.join(bounded_broadcast(known), PLACE, "left").select(
        "station_id", F.to_date("timestamp").alias("date"), *schemas.OBSERVATION_COLUMNS, "stored", reason.alias("reason"))
    checked.write.parquet(f"{root}/checked")
    checked = spark.read.schema(checked.schema).parquet(f"{root}/checked")
    good = checked.filter("reason is null").drop("reason", "stored")
    good.repartitionByRange("date", "timestamp").write.partitionBy("date").parquet(f"{root}/observations")
    checked.filter("reason is not null").drop("stored").write.parquet(f"{root}/rejected")
    table = spark.read.schema(good.schema).parquet(f"{root}/observations").select(*good.columns)
    rejected = spark.read.schema(checked.drop("stored").schema).parquet(f"{root}/rejected")
    kept, stored = checked.agg(F.count(F.lit(1)), F.coalesce(F.sum("stored"), F.lit(0))).first()
    done = Curated(table, rejected, obs.count(), stored - kept, rejected.count(), table.count())
    log.info("curated %d rows: %d copies dropped, %d rejected, %d written", done.read, done.copies, done.refused, done.written)
    if done.read != done.copies + done.refused + done.written:
        raise RuntimeError(f"rows of {root} do not add up: {done.read} read, {done.copies} copies, {done.refused} rejected, {done.written} written")
    return done
