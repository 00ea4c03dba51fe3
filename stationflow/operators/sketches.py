"""Approximate summaries built from mergeable sketches.

Both sketches are aggregated map-side and merged after the shuffle, so a
city or a day holding a third of the rows costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import timefmt as tf

QUANTILES = [0.05, 0.5, 0.95]
# Rank error of percentile_approx is about n / accuracy.
QUANTILE_ACCURACY = 10_000
# HyperLogLog with 2^12 buckets: about 1.6% relative error, and exact in its
# list mode for small counts.
HLL_LG_K = 12


def approx_temperature_quantiles(obs: DataFrame) -> DataFrame:
    """Per city: non-null count and stored temperatures near the 5th, 50th and 95th percentile."""
    q = F.percentile_approx("temperature", QUANTILES, QUANTILE_ACCURACY)
    return obs.groupBy("city").agg(F.count("temperature").alias("n"), q.alias("_q")).select(
        "city", "n",
        F.col("_q").getItem(0).alias("p05"), F.col("_q").getItem(1).alias("p50"), F.col("_q").getItem(2).alias("p95"),
    )


def approx_stations_per_day(obs: DataFrame) -> DataFrame:
    """Per UTC date: estimated number of distinct non-null cities reporting."""
    return (
        obs.withColumn("date", tf.utc_date("timestamp"))
        .filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("city", HLL_LG_K)).alias("cities"))
    )
