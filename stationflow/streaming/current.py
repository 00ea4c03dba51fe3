"""The latest reading of every place, updated as topic messages arrive.

A place is a city name with its coordinates. The table has one row for each,
so it stays small beside the readings; every micro-batch replaces it by a new
version (see ``sources.published``). Of a place's messages the one with the latest own time
counts, then the highest partition and offset. The order in which messages
arrive, their split into batches and a repeated batch make no difference.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationflow import schemas
from stationflow.operators import messages as msg
from stationflow.session import ensure_utc
from stationflow.sources.files import OwnedFolder
from stationflow.sources.published import latest_version, new_version, publish
from stationflow.sources.tables import spread
from stationflow.streaming.sinks import read_or_empty, run_available, write_batch

PLACE = ["city", "latitude", "longitude"]
SHOWN = ["timestamp", "temperature", "feels_like", "humidity", "pressure", "wind_speed", "weather_main", "weather_description"]
ORDER = ["timestamp", "partition", "offset"]
STORED = T.StructType([f for f in schemas.OBSERVATION.fields if f.name in PLACE + SHOWN]
                      + [f for f in schemas.MESSAGES.fields if f.name in ("partition", "offset")])


def latest_readings(readings: DataFrame) -> DataFrame:
    """One row for each place: all fields of its latest reading, nulls included. Readings without a city belong to none."""
    fields = [c for c in STORED.fieldNames() if c not in PLACE]
    latest = F.max_by(F.struct(*fields), F.struct(*ORDER)).alias("latest")
    found = readings.filter(F.col("city").isNotNull()).groupBy(*PLACE).agg(latest)
    return found.select(*PLACE, "latest.*").select(*STORED.fieldNames())


def stored_readings(spark: SparkSession, root: str) -> DataFrame:
    version = latest_version(spark, root)
    return read_or_empty(spark, f"{version}/places" if version else f"{root}/none", STORED)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The table as published last; empty before the first message."""
    return stored_readings(spark, root).select(*PLACE, *SHOWN)


def update_batch(root: str, quarantine_root: str):
    """The per-batch step: decode once, merge the good messages into the table, quarantine the others.

    A version stays readable until two newer ones are published; this run then
    removes it if it made it.
    """
    owner, made = OwnedFolder(root), []

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = msg.with_decoded(spread(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if checked.isEmpty():
                return
            write_batch(msg.rejected(checked), quarantine_root, batch_id)
            known = stored_readings(spark, root)
            merged = latest_readings(known.unionByName(latest_readings(msg.decoded(checked))))
            version = owner.claim(new_version(root))
            merged.write.parquet(f"{version}/places")
            publish(spark, version)
            made.append(version)
            if len(made) > 2:
                owner.remove(spark, made.pop(0))
        finally:
            checked.unpersist()

    return step


def start_updates(spark: SparkSession, messages: DataFrame, root: str, quarantine_root: str, checkpoint: str,
                  available_now: bool = True, processing_time: str = "10 seconds") -> StreamingQuery:
    """Start keeping the table under ``root`` up to date; only one stream may write to it."""
    ensure_utc(spark)
    w = messages.writeStream.foreachBatch(update_batch(root, quarantine_root)).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)).start()


def update_available(spark: SparkSession, messages: DataFrame, root: str, quarantine_root: str, checkpoint: str) -> StreamingQuery:
    return run_available(start_updates(spark, messages, root, quarantine_root, checkpoint))
