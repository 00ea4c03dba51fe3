"""Raw-table maintenance: round trips, appends by own date, unions of sources, and archiving."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.functions import timefmt as tf
from stationflow.operators import observations as ob
from stationflow.plans import ingest
from stationflow.session import ensure_utc
from stationflow.sources import raw as raw_io
from stationflow.sources.files import OwnedFolder, list_dirs, list_files
from stationflow.streaming.sinks import read_or_empty


def write_as_stored(raw: DataFrame, root: str, mode: str = "append") -> None:
    """Write raw rows (timestamp text and all) under their stored year/month/day."""
    raw_io.write_raw(raw.select(*schemas.RAW_TEXT.fieldNames()), root, mode)


def append_by_own_date(raw: DataFrame, root: str) -> None:
    """Append raw rows re-filed under the UTC date of their own timestamp."""
    typed = ob.typed(raw, keep_parts=False)
    raw_io.write_raw(ob.with_own_date_parts(typed), root, mode="append")


def read_union(spark: SparkSession, roots: list[str]) -> DataFrame:
    """Several raw roots read as one typed table; keys a source lacks read as null, duplicates stay."""
    return ob.typed(raw_io.read_raw(spark, roots))


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Frames from sources with different columns, combined by name with nulls for missing ones."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


@dataclass
class Compaction:
    archive_root: str
    removed: list[str]


def _old_folders(spark: SparkSession, raw_root: str, before) -> list[str]:
    old = []
    for y in list_dirs(spark, raw_root, "year="):
        for m in list_dirs(spark, f"{raw_root}/{y}", "month="):
            for d in list_dirs(spark, f"{raw_root}/{y}/{m}", "day="):
                when = [part.split("=")[1] for part in (y, m, d)]
                if all(map(str.isdigit, when)) and tuple(map(int, when)) < (before.year, before.month, before.day):
                    old.append(f"{raw_root}/{y}/{m}/{d}")
    return old


def compact(spark: SparkSession, raw_root: str, owner: OwnedFolder, archive_root: str,
            as_of: datetime | str, keep_days: int = 30) -> Compaction:
    """Archive day folders older than ``as_of - keep_days`` as compressed Parquet, then remove them.

    The files to archive are listed first; exactly these are read and, once the
    archive is found to have grown by all their rows, removed. Rows that land
    meanwhile stay. Further runs add to the archive; with nothing old it is left
    as it is. Only files below folders this run created (``owner``) are removed.
    Run one compaction of a table at a time. One that ends between archive and
    removal leaves its rows in both places.
    """
    first_kept = (tf.as_utc(as_of) - timedelta(days=keep_days)).date()
    folders = _old_folders(spark, raw_root, first_kept)
    files = [f"{folder}/{name}" for folder in folders for name in list_files(spark, folder)]
    if files:
        old = (spark.read.schema(schemas.RAW_TEXT).options(**raw_io.JSON_READ_OPTIONS)
               .option("basePath", raw_root).json(files).select(*schemas.RAW_TEXT.fieldNames()))
        before, written = _archive(spark, archive_root).count(), Observation()
        clustered = raw_io.clustered_by_time(old, spark.sparkContext.defaultParallelism)
        # Counted on their way into the archive, the rows need no reading of the files for it.
        (clustered.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append").option("compression", "zstd").partitionBy("year", "month", "day")
         .parquet(archive_root))
        added, expected = _archive(spark, archive_root).count() - before, written.get["rows"]
        if added != expected:
            raise RuntimeError(f"archive grew by {added} rows, expected {expected}; raw files kept")
        for f in files:
            owner.remove(spark, f)
    for folder in folders:
        owner.remove_if_empty(spark, folder)
    return Compaction(archive_root, files)


def _archive(spark: SparkSession, archive_root: str) -> DataFrame:
    return read_or_empty(spark, archive_root, schemas.RAW_TEXT).select(*schemas.RAW_TEXT.fieldNames())


def read_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """The archived rows, typed; none before the first archive."""
    return ob.typed(_archive(spark, archive_root))


def rebuild_days(spark: SparkSession, raw_root: str, payloads: DataFrame, stations: DataFrame, first_day: date, last_day: date,
                 work_root: str) -> None:
    """Replace the stored days from ``first_day`` to ``last_day`` by the observations of payloads fetched on them.

    Spark overwrites only the day folders that have replacements; a chosen day without any
    usable payload and all other days keep their files. Payloads stored more than once count once. Rejected ones are
    written to ``work_root``/quarantine with their reason. A second run, also after one that was cut off,
    leaves the same rows. Day folders must be named as this library writes them.
    """
    ensure_utc(spark)
    fetched = F.col("fetched_at")
    chosen = payloads.filter((fetched >= tf.instant_lit(datetime.combine(first_day, time())))
                             & (fetched < tf.instant_lit(datetime.combine(last_day + timedelta(days=1), time()))))
    found = ingest.normalise_to_table(spark, chosen.dropDuplicates(["payload_id"]), stations, work_root)
    rows = ob.with_own_date_parts(found.kept.select(*schemas.OBSERVATION_COLUMNS))
    clustered = raw_io.clustered_by_time(rows, spark.sparkContext.defaultParallelism)
    (raw_io.padded_parts(clustered).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**raw_io.JSON_WRITE_OPTIONS).partitionBy("year", "month", "day").json(raw_root))
