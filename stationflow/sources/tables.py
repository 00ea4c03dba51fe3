"""The feed's tables, stored as one Parquet file or folder each under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow import schemas
from stationflow.sources.files import is_folder


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's cores when its scan yields fewer partitions.

    A table stored as one small file with one row group is read by a single
    task; per-row JSON work on it would then use one core. A table of many
    files already has at least as many splits as cores and is left as is,
    so on a cluster this adds no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw table: ISO timestamp text, 15 measures, stored year/month/day."""
    return read_table(spark, tables_dir, "observations").select(*schemas.RAW_TEXT.fieldNames())


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations").select(*schemas.STATIONS.fieldNames())


def payloads(spark: SparkSession, tables_dir: str, spread_rows: bool = True) -> DataFrame:
    """Captured payloads, spread over the cores unless told not to: each body is parsed as JSON."""
    df = read_table(spark, tables_dir, "payloads").select(*schemas.PAYLOADS.fieldNames())
    return spread(df) if spread_rows else df


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages, spread over the cores: each value is parsed as JSON."""
    return spread(read_table(spark, tables_dir, "messages").select(*schemas.MESSAGES.fieldNames()))


# Bytes of new files that a micro-batch takes at most (one file at least), so a backlog is
# worked off in steps that a failure does not throw back far.
BYTES_PER_BATCH = 16 << 30


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema, files_per_batch: int | None = None,
                 bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """A table's Parquet files read as a stream, in micro-batches of ``bytes_per_batch``, or of ``files_per_batch`` if given.

    A table stored as a folder of part files is streamed folder and all; a
    table stored as one file is picked out of the tables folder by name,
    since a stream source reads folders.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
