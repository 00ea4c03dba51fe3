"""The raw table: JSON Lines files partitioned by year, month and day.

Folders are zero-padded (``year=2025/month=02/day=03``) like existing raw trees,
and every key is written, nulls included. Reading
uses the declared schema by default; inference is available on request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow import schemas
from stationflow.functions.timefmt import ISO_MICROS_PATTERN

JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": ISO_MICROS_PATTERN,
    "timeZone": "UTC",
}
JSON_READ_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "timeZone": "UTC"}


def padded_parts(df: DataFrame) -> DataFrame:
    """Turn integer year/month/day into the zero-padded text used in folder names."""
    return (
        df.withColumn("year", F.lpad(F.col("year").cast("string"), 4, "0"))
        .withColumn("month", F.lpad(F.col("month").cast("string"), 2, "0"))
        .withColumn("day", F.lpad(F.col("day").cast("string"), 2, "0"))
    )


def clustered_by_time(df: DataFrame, partitions: int) -> DataFrame:
    """Range-partition rows by day and then time, so each task writes a contiguous stretch of time.

    Each task then touches one or two day folders instead of every day in its
    input, and a busy day is still split between tasks by its timestamps.
    """
    return df.repartitionByRange(partitions, "year", "month", "day", "timestamp")


def write_raw(df: DataFrame, root: str, mode: str = "append", extra_partitions: Sequence[str] = (),
              compression: str | None = None, fmt: str = "json") -> None:
    """Write rows carrying year, month and day under root/year=/month=/day=/.

    Input of many partitions is written as it is: in landing order each task
    holds few days, and no shuffle is added. Input narrower than the cores is
    range-partitioned by time over them first (see ``clustered_by_time``).
    """
    parts = ["year", "month", "day", *extra_partitions]
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = clustered_by_time(df, cores)
    out = padded_parts(df)
    w = out.write.mode(mode).partitionBy(*parts)
    if fmt == "json":
        w = w.options(**JSON_WRITE_OPTIONS)
    if compression:
        w = w.option("compression", compression)
    w.format(fmt).save(root)


def read_raw(spark: SparkSession, roots: str | Sequence[str], schema: T.StructType = schemas.RAW_TEXT,
             fmt: str = "json") -> DataFrame:
    """Read one or more raw roots with a declared schema; missing keys read as null.

    ``fmt="parquet"`` reads a raw table kept as Parquet, whose row-group
    statistics let time filters skip data that JSON Lines must parse.

    Each root is discovered on its own (partition discovery cannot span
    several roots) and the roots are combined by column name, keeping
    duplicates.
    """
    paths = [roots] if isinstance(roots, str) else list(roots)
    reader = spark.read.schema(schema)
    if fmt == "json":
        reader = reader.options(**JSON_READ_OPTIONS)
    frames = [reader.format(fmt).load(p).select(*schema.fieldNames()) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def latest_partition(spark: SparkSession, root: str) -> tuple[int, int, int] | None:
    """The newest year=/month=/day= folder under ``root``, from the folder listing alone.

    Newest year first, then its newest month, then that month's newest day;
    padded and unpadded folder names compare by number.
    """
    from stationflow.sources.files import list_dirs

    def newest(path: str, key: str):
        values = [(int(n.split("=", 1)[1]), n) for n in list_dirs(spark, path, f"{key}=") if n.split("=", 1)[1].isdigit()]
        return max(values) if values else None

    for year, ydir in sorted(((int(n.split("=", 1)[1]), n) for n in list_dirs(spark, root, "year=")
                              if n.split("=", 1)[1].isdigit()), reverse=True):
        month = newest(f"{root}/{ydir}", "month")
        if month is None:
            continue
        day = newest(f"{root}/{ydir}/{month[1]}", "day")
        if day is not None:
            return year, month[0], day[0]
    return None


def infer_raw(spark: SparkSession, roots: str | Sequence[str], sampling_ratio: float = 1.0) -> DataFrame:
    """Read raw roots inferring the schema from the JSON text (one extra pass over the sample)."""
    paths = [roots] if isinstance(roots, str) else list(roots)
    return spark.read.option("samplingRatio", sampling_ratio).json(paths)
