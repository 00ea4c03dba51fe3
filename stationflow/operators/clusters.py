"""Weather regimes: k-means over standardised measures, and rows far from their regime's centre."""

from __future__ import annotations

from math import ceil

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["temperature", "humidity", "pressure", "wind_speed", "cloudiness"]
# Rows that a task of the fit holds in memory and reads in every iteration, about 150 MB.
ROWS_PER_TASK = 1_000_000


def complete_rows(obs: DataFrame) -> DataFrame:
    """Rows with every feature present; others cannot be placed in a regime."""
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return obs.filter(cond)


def dealt(rows: DataFrame) -> DataFrame:
    """``rows`` in tasks of about ``ROWS_PER_TASK`` at most, if stored files pack more into one."""
    counts = rows.groupBy(F.spark_partition_id().alias("task")).count()
    total, largest = counts.agg(F.sum("count"), F.max("count")).first()
    if (largest or 0) <= ROWS_PER_TASK:
        return rows
    return rows.repartition(max(ceil(total / ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism))


def fit_regimes(obs: DataFrame, k: int = 6, seed: int = 7, max_iter: int = 20) -> PipelineModel:
    """Fit standardisation and k-means on all complete rows (a distributed, iterative fit)."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter),
    ])
    return pipeline.fit(dealt(complete_rows(obs).select(*FEATURES)))


def assign(model: PipelineModel, obs: DataFrame) -> DataFrame:
    """Complete rows with their ``cluster`` and Euclidean ``distance`` to its centre (standardised units).

    The k centres are a literal of k x len(FEATURES) numbers, bounded by the model.
    """
    centres = model.stages[-1].clusterCenters()
    centre_lit = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    placed = model.transform(complete_rows(obs))
    feats = vector_to_array("_features")
    centre = F.element_at(centre_lit, F.col("cluster") + 1)
    sq = F.aggregate(F.zip_with(feats, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)
    return placed.withColumn("distance", F.sqrt(sq)).drop("_raw", "_features")


def regime_summary(assigned: DataFrame) -> DataFrame:
    """One row per regime: size, mean measures and the commonest weather condition."""
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("record_count"),
        *[F.avg(f).alias(f"avg_{f}") for f in FEATURES],
        F.mode("weather_main").alias("common_weather"),
        F.avg("distance").alias("avg_distance"),
    ).orderBy("cluster")


def cluster_outliers(assigned: DataFrame, z: float = 3.0) -> DataFrame:
    """Rows whose distance to their centre exceeds the regime's mean distance by more than z deviations."""
    spread = assigned.groupBy("cluster").agg(
        F.avg("distance").alias("mean_distance"), F.stddev_samp("distance").alias("std_distance")
    )
    flagged = assigned.join(F.broadcast(spread), "cluster").withColumn(
        "is_outlier",
        F.coalesce(F.col("distance") > F.col("mean_distance") + F.lit(z) * F.col("std_distance"), F.lit(False)),
    )
    return flagged.filter("is_outlier").select(
        "timestamp", "city", *FEATURES, "weather_main", "cluster", "distance", "mean_distance", "std_distance"
    )
