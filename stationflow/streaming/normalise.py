"""Payload normalisation as a stream: kept observations, quarantined payloads, the topic, and
optionally the raw table directly (fused ingest, with no topic in between)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationflow import schemas
from stationflow.operators import messages as msg
from stationflow.operators import observations as ob
from stationflow.operators import payloads as pl
from stationflow.session import ensure_utc
from stationflow.sources.tables import spread
from stationflow.sources.topic import Topic, publish
from stationflow.streaming.sinks import read_or_empty, run_available, write_batch, write_raw_batch

KEPT_COLUMNS = ["payload_id", *schemas.OBSERVATION_COLUMNS]


def normalise_batch(stations: DataFrame, kept_root: str | None, quarantine_root: str,
                    topic: Topic | None, raw_root: str | None):
    """Per batch: classify once, then write each requested output for that batch id."""

    def step(batch: DataFrame, batch_id: int) -> None:
        classified = pl.classify(pl.enrich(spread(batch), stations)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if classified.isEmpty():
                return
            kept = pl.normalised(classified).select(*KEPT_COLUMNS)
            write_batch(pl.rejected(classified), quarantine_root, batch_id)
            if kept_root:
                write_batch(kept, kept_root, batch_id)
            if raw_root:
                write_raw_batch(ob.with_own_date_parts(kept.select(*schemas.OBSERVATION_COLUMNS)), raw_root, batch_id)
            if topic is not None:
                values = msg.encode(kept)
                if topic.is_kafka:
                    publish(values, topic)
                else:
                    write_batch(values.select(F.col("value").cast("binary").alias("value"),
                                              F.current_timestamp().alias("timestamp")), topic.path, batch_id)
        finally:
            classified.unpersist()

    return step


def start_normalise(spark: SparkSession, payloads: DataFrame, stations: DataFrame, checkpoint: str,
                    quarantine_root: str, kept_root: str | None = None, topic: Topic | None = None,
                    raw_root: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Normalise a payload stream against a static station table.

    ``stations`` should be a small, already materialised table (for example
    wrapped by ``bounded_broadcast``); it is joined inside each micro-batch.
    """
    ensure_utc(spark)
    w = payloads.writeStream.foreachBatch(
        normalise_batch(stations, kept_root, quarantine_root, topic, raw_root)
    ).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return w.start()


def normalise_available(spark: SparkSession, payloads: DataFrame, stations: DataFrame, checkpoint: str,
                        quarantine_root: str, **outputs) -> StreamingQuery:
    return run_available(start_normalise(spark, payloads, stations, checkpoint, quarantine_root, **outputs))


KEPT = T.StructType([T.StructField("payload_id", T.LongType())] + list(schemas.OBSERVATION.fields))


def read_kept(spark: SparkSession, kept_root: str) -> DataFrame:
    """The kept observations a normalising stream wrote; empty if it never kept one."""
    return read_or_empty(spark, kept_root, KEPT).select(*KEPT_COLUMNS)
