"""Temperature outliers: a per-city baseline, a left join to it, and a k-sigma test.

The baseline is an aggregate (partial aggregation absorbs a hot city), and
the scored rows meet it through an equi-join on the city rather than a
window over the city, which would send each city's rows to one task. The
scored row is part of its own baseline, so a city needs at least six readings
before any can be more than two deviations from its mean.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow import schemas

ANOMALY_COLUMNS = schemas.ANOMALIES.fieldNames()


def temperature_baseline(obs: DataFrame, keys: tuple[str, ...] = ("city",)) -> DataFrame:
    """Unrounded mean and sample deviation of non-null temperatures per group."""
    return obs.groupBy(*keys).agg(
        F.avg("temperature").alias("mean_temp"),
        F.stddev_samp("temperature").alias("std_temp"),
    )


def is_outlier(k: float) -> Column:
    """|temperature - mean| > k * std, strictly; false (never null) when any part is null.

    The test multiplies instead of dividing, so a zero deviation cannot fail.
    """
    test = F.abs(F.col("temperature") - F.col("mean_temp")) > F.lit(float(k)) * F.col("std_temp")
    return F.coalesce(test, F.lit(False))


def flag(obs: DataFrame, baseline: DataFrame, k: float = 3.0, keys: tuple[str, ...] = ("city",)) -> DataFrame:
    """Every row with its group's baseline and ``is_anomaly``.

    A left join on the keys: a null key matches nothing and is never scored.
    Pass a baseline wrapped in ``broadcast`` when its size is known to be small.
    """
    return obs.join(baseline, list(keys), "left").withColumn("is_anomaly", is_outlier(k))


def anomaly_flags(obs: DataFrame, baseline: DataFrame, k: float = 3.0) -> DataFrame:
    return flag(obs, baseline, k).select("timestamp", "city", "temperature", "mean_temp", "std_temp", "is_anomaly")


def newest_first(rows: DataFrame) -> DataFrame:
    """Rows by timestamp descending, then city.

    A seeded random last key only breaks remaining ties: rows equal on the
    stated keys may come in any order, and without it a large group of
    equal keys would land in one range partition of the sort.
    """
    return rows.orderBy(F.col("timestamp").desc_nulls_last(), F.col("city").asc_nulls_last(), F.rand(17))


def anomalies(obs: DataFrame, baseline: DataFrame, k: float = 3.0, ordered: bool = True) -> DataFrame:
    """Flagged rows only, newest first (ties by city)."""
    out = flag(obs, baseline, k).filter("is_anomaly").select(*ANOMALY_COLUMNS)
    return newest_first(out) if ordered else out


def daily_anomalies(obs: DataFrame, k: float = 2.0, baseline: DataFrame | None = None) -> DataFrame:
    """Each row scored against its city's baseline for the same UTC date."""
    dated = obs.withColumn("date", F.to_date("timestamp"))
    if baseline is None:
        baseline = temperature_baseline(dated, ("city", "date"))
    return flag(dated, baseline, k, ("city", "date")).filter("is_anomaly").select("date", *ANOMALY_COLUMNS)


def anomaly_feed(anomaly_rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest anomalies without the deviation column (ties: city, then temperature)."""
    return (
        anomaly_rows.orderBy(F.col("timestamp").desc_nulls_last(), F.col("city").asc_nulls_last(),
                             F.col("temperature").asc_nulls_last())
        .limit(n)
        .select("timestamp", "city", "temperature", "mean_temp", "weather_main", "weather_description")
    )


def anomaly_count(anomaly_rows: DataFrame) -> DataFrame:
    return anomaly_rows.agg(F.count(F.lit(1)).alias("anomaly_count"))


# Makes the median absolute deviation comparable to the standard deviation of normally spread values.
MAD_SCALE = 1.4826
# Medians are off by at most one over this of a city's readings in rank.
MEDIAN_ACCURACY = 10_000


def median_baseline(obs: DataFrame, fix: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per city the median temperature ``median_temp`` and the median distance from it, ``mad``.

    Medians come from quantile sketches that merge, so a city with many
    readings is summarised inside every scan task. ``fix`` stores a result
    and returns what was stored: another run of the sketches could
    choose a neighbouring value, and all rows must see the same one.
    """
    rows = obs.filter(F.col("city").isNotNull() & F.col("temperature").isNotNull()).select("city", "temperature")
    medians = fix(rows.groupBy("city").agg(F.percentile_approx("temperature", 0.5, MEDIAN_ACCURACY).alias("median_temp")))
    far = F.abs(F.col("temperature") - F.col("median_temp"))
    return fix(rows.join(medians, "city").groupBy("city", "median_temp").agg(F.percentile_approx(far, 0.5, MEDIAN_ACCURACY).alias("mad")))


def robust_anomalies(obs: DataFrame, baseline: DataFrame, k: float = 3.0) -> DataFrame:
    """Readings more than ``k`` scaled median deviations from their city's median; spikes can't widen this measure much."""
    far = F.abs(F.col("temperature") - F.col("median_temp")) > F.lit(k * MAD_SCALE) * F.col("mad")
    return obs.join(baseline, "city").filter(far).select(
        "timestamp", "city", "temperature", "median_temp", "mad", "weather_main", "weather_description")
