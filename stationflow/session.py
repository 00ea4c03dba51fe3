"""Session settings the jobs rely on, and where jobs put the files they write."""

from __future__ import annotations

import tempfile
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

SESSION_TIME_ZONE = "spark.sql.session.timeZone"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_utc(spark: SparkSession) -> None:
    """Render and bucket instants in UTC: hours, dates and ISO text all assume it."""
    if spark.conf.get(SESSION_TIME_ZONE, None) != "UTC":
        spark.conf.set(SESSION_TIME_ZONE, "UTC")
    # A repeated key in a JSON object is valid; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``). Only a
    local session without one gets a fresh folder of its own; on a cluster a
    missing setting is an error, because a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="stationflow-")
        sc.setCheckpointDir(folder)
        return (sc.getCheckpointDir() or folder).rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job's outputs")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the work root."""
    stamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/stationflow/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def written(df: DataFrame, job: str, name: str) -> DataFrame:
    """``df`` written once to a new folder and read back.

    Nothing reads the shuffles behind it again, so their files are removed at
    once. Left to garbage collection, those of every step of a long job would
    lie on the disks together.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/{name}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
