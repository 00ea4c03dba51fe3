"""Streaming alerts: each incoming message scored against its city's stored baseline.

The baseline is computed once from the raw table and written out, so each
micro-batch joins a small materialised table instead of re-aggregating the
history. Each micro-batch writes its alerts under its own id, so a restart
alerts each message once and several streams can share an alert table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationflow.operators import anomalies as an
from stationflow.operators import messages as msg
from stationflow.session import ensure_utc
from stationflow.streaming.sinks import read_or_empty, run_available, write_batch

ALERT_COLUMNS = ["partition", "offset", "timestamp", "city", "temperature", "mean_temp", "std_temp"]


def alerts(messages: DataFrame, baseline: DataFrame, k: float = 2.0) -> DataFrame:
    """Good messages of a known city whose temperature is more than k deviations from its mean."""
    good = msg.decode(messages).filter(F.col("city").isNotNull())
    scored = good.join(baseline.filter(F.col("city").isNotNull()), "city", "inner")
    return scored.filter(an.is_outlier(k)).select(*ALERT_COLUMNS)


def start_alerts(spark: SparkSession, alert_stream: DataFrame, out_root: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    ensure_utc(spark)

    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_root, batch_id)

    w = alert_stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def run_alerts(spark: SparkSession, alert_stream: DataFrame, out_root: str, checkpoint: str) -> StreamingQuery:
    return run_available(start_alerts(spark, alert_stream, out_root, checkpoint))


ALERTS = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("city", T.StringType()),
    T.StructField("temperature", T.DoubleType()), T.StructField("mean_temp", T.DoubleType()),
    T.StructField("std_temp", T.DoubleType()),
])


def read_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """The alert table; empty when no message has raised one."""
    return read_or_empty(spark, out_root, ALERTS).select(*ALERT_COLUMNS)
