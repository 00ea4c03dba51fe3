"""Quarantined messages whose numbers came in the wrong form: repaired, landed, and taken out of quarantine.

The quarantine is a table replaced as a whole (see ``sources.published``).
A repair appends what it can mend to the raw table, under a name taken from the
quarantine's version, and then publishes a version without it. If it stops in
between, the next run finds the same version and so adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import messages as msg
from stationflow.operators import observations as ob
from stationflow.session import ensure_utc
from stationflow.sources.published import latest_version, new_version, publish
from stationflow.streaming.sinks import append_once, read_or_empty

STORED = schemas.REJECTED_MESSAGES


def quarantine(spark: SparkSession, rejected: DataFrame, root: str) -> None:
    """Replace the quarantined messages under ``root``."""
    version = new_version(root)
    rejected.select(*STORED.fieldNames()).write.parquet(f"{version}/messages")
    publish(spark, version)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, f"{latest_version(spark, root) or root}/messages", STORED)


def repair(spark: SparkSession, quarantine_root: str, raw_root: str, work_root: str) -> DataFrame:
    """Land what can be repaired, each row under its own date, and leave the rest in quarantine with its reason.

    Returns the repaired rows by partition and offset; none if there was nothing left to repair.
    ``work_root`` is a new folder for the checked messages.
    """
    ensure_utc(spark)
    version = latest_version(spark, quarantine_root)
    checked = msg.with_repaired(read_quarantine(spark, quarantine_root))
    checked.write.parquet(work_root)
    checked = spark.read.schema(checked.schema).parquet(work_root)
    fixed = checked.filter("repaired").select("partition", "offset", F.col("event_time").alias("timestamp"), *schemas.MEASURE_COLUMNS)
    if not fixed.isEmpty():
        append_once(ob.with_own_date_parts(fixed), raw_root, f"repaired-{version.rsplit('/', 1)[1]}")
        quarantine(spark, checked.filter("NOT repaired"), quarantine_root)
    return fixed
