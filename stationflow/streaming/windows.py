"""Event-time window statistics per city over a stream of observations.

Each micro-batch writes what it adds to every city's hours: counts, exact sums
and extremes. Readers add these parts up, so rows count whenever and in
whatever order they arrive, and the stream keeps no state. A row whose
timestamp is missing or unreadable lies in no window and is not counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationflow.functions.rounding import mean_from_parts, mean_parts, part_fields, sum_of_parts
from stationflow.operators.observations import typed
from stationflow.session import ensure_utc
from stationflow.streaming.sinks import read_or_empty, run_available, write_batch

MEANS = ("temperature", "humidity", "wind_speed")
PANE_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("window_start", T.TimestampType()), T.StructField("record_count", T.LongType())]
    + [field for m in MEANS for field in part_fields(m)]
    + [T.StructField("min_temperature", T.DoubleType()), T.StructField("max_temperature", T.DoubleType())])


def panes(observations: DataFrame) -> DataFrame:
    """Per city and hour: row count, the parts of exact means, and extremes of the temperature."""
    rows = typed(observations, keep_parts=False) if dict(observations.dtypes).get("timestamp") == "string" else observations
    start = F.date_trunc("hour", "timestamp").alias("window_start")
    return rows.filter(F.col("timestamp").isNotNull()).groupBy("city", start).agg(
        F.count(F.lit(1)).alias("record_count"),
        *[part for m in MEANS for part in mean_parts(m, m)],
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
    )


def start_windows(spark: SparkSession, observations: DataFrame, out_root: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start writing the panes of a stream of observations, each micro-batch under its own id."""
    ensure_utc(spark)

    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch(panes(batch), out_root, batch_id)

    w = observations.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")).start()


def run_windows(spark: SparkSession, observations: DataFrame, out_root: str, checkpoint: str) -> StreamingQuery:
    return run_available(start_windows(spark, observations, out_root, checkpoint))


def read_panes(spark: SparkSession, out_root: str) -> DataFrame:
    """What the micro-batches wrote; a city's hour has a row for each batch that held some of its readings."""
    return read_or_empty(spark, out_root, PANE_SCHEMA)


def _added_up(pane_rows: DataFrame) -> DataFrame:
    return pane_rows.groupBy("city", "window_start").agg(
        F.sum("record_count").alias("record_count"),
        *[part for m in MEANS for part in sum_of_parts(m)],
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
    )


def _sliding(windows: DataFrame, hours: int) -> DataFrame:
    """Sums over ``hours`` hours from every hour on that has a pane within them.

    Each pane brings the starts since the pane before it, so there is one row
    for each result, and a city's rows, in order of time, are added up in place.
    """
    in_order = Window.partitionBy("city").orderBy("_hour")
    rows = windows.withColumn("_hour", F.expr("unix_seconds(window_start) div 3600"))
    since = F.greatest(F.lag("_hour").over(in_order) + 1, F.col("_hour") - (hours - 1))
    rows = rows.withColumn("_since", since).withColumn("_start", F.explode(F.sequence("_since", "_hour")))
    measures = [f.name for f in PANE_SCHEMA if f.name not in ("city", "window_start")]
    rows = rows.select("city", F.col("_start").alias("_hour"), *[F.when(F.col("_start") == F.col("_hour"), F.col(m)).alias(m) for m in measures])
    ahead = in_order.rangeBetween(0, hours - 1)
    over = {"min_temperature": F.min, "max_temperature": F.max}
    return rows.select("city", F.timestamp_seconds(F.col("_hour") * 3600).alias("window_start"),
                       *[over.get(m, F.sum)(m).over(ahead).alias(m) for m in measures])


def from_panes(pane_rows: DataFrame, hours: int = 1) -> DataFrame:
    """Windows of ``hours`` panes starting at every pane, added up from stored panes.

    A pane belongs to the windows that start at it and at the ``hours - 1``
    hours before it. What the micro-batches wrote for one city's hour is added
    up first.
    """
    windows = _added_up(pane_rows)
    if hours > 1:
        windows = _sliding(windows, hours)
    return windows.select(
        "city", "window_start", (F.col("window_start") + F.make_dt_interval(hours=F.lit(hours))).alias("window_end"),
        F.col("record_count").cast("bigint").alias("record_count"),
        mean_from_parts("temperature").alias("avg_temperature"), "min_temperature", "max_temperature",
        mean_from_parts("humidity").alias("avg_humidity"), mean_from_parts("wind_speed").alias("avg_wind_speed"),
    )
