"""Hourly temperature forecasts from a model trained on past readings.

Each city has a level, a slope over the season and a daily course of two waves,
fitted together by least squares. The sums that the fit needs are aggregated
by city inside every scan task, so a city with a third of all readings is no
burden; only one row of sums for each city is solved. A penalty draws
cities with few readings towards their mean.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import timefmt as tf
from stationflow.plans.sizing import bounded_broadcast

log = logging.getLogger(__name__)

# Readings that the penalty weighs as much as, for the slope and for each part of a wave.
SLOPE_PENALTY, WAVE_PENALTY = 20.0, 2.0
ORIGIN = datetime(2025, 1, 1)
TERMS = 5


def terms(ts: str) -> list[Column]:
    """What a forecast depends on: months since the origin, and two waves over the hours of the day."""
    day = tf.days_since(ts, ORIGIN)
    angle = day * F.lit(2 * np.pi)
    return [day / F.lit(30.0), F.sin(angle), F.cos(angle), F.sin(angle * 2), F.cos(angle * 2)]


def train(obs: DataFrame, split: datetime | str) -> DataFrame:
    """The model: for each city its ``mean_temperature`` and ``weights`` of the terms, from readings before ``split``.

    Readings without a city, a time or a temperature teach nothing.
    """
    rows = obs.filter(F.col("city").isNotNull() & F.col("temperature").isNotNull() & (F.col("timestamp") < tf.instant_lit(split)))
    x = [*terms("timestamp"), F.col("temperature")]
    rows = rows.select("city", *[c.alias(f"x{i}") for i, c in enumerate(x)])
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    sums = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(f"x{i}") for i in range(len(x))]).alias("sums"),
        F.array(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]).alias("products"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        upper = tuple(np.array(pairs).T)
        penalty = np.diag([SLOPE_PENALTY] + [WAVE_PENALTY] * (TERMS - 1))
        for batch in batches:
            if batch.empty:
                continue
            n, total = batch["n"].to_numpy(float)[:, None], np.stack(batch["sums"])
            products = np.zeros((len(batch), TERMS + 1, TERMS + 1))
            products[(slice(None), *upper)] = np.stack(batch["products"])
            products[(slice(None), *upper[::-1])] = np.stack(batch["products"])
            centred = products - total[:, :, None] * total[:, None] / n[:, :, None]
            weights = np.linalg.solve(centred[:, :TERMS, :TERMS] + penalty, centred[:, :TERMS, TERMS:])[:, :, 0]
            means = total / n
            yield pd.DataFrame({"city": batch["city"], "mean_temperature": means[:, TERMS], "mean_terms": list(means[:, :TERMS]), "weights": list(weights)})

    return sums.mapInPandas(solve, "city string, mean_temperature double, mean_terms array<double>, weights array<double>")


def predicted(ts: str) -> Column:
    """The forecast of a row that carries its city's model; made for the middle of an hour from its start."""
    parts = [F.col("weights")[i] * (t - F.col("mean_terms")[i]) for i, t in enumerate(terms(ts))]
    return sum(parts, F.col("mean_temperature"))


def judge(obs: DataFrame, model: DataFrame, split: datetime | str) -> DataFrame:
    """Per city and hour from ``split`` on: the mean temperature read, the forecast, and the city's mean before ``split``.

    Cities that the model doesn't know and hours without a temperature are left out.
    """
    rows = obs.filter(F.col("temperature").isNotNull() & (F.col("timestamp") >= tf.instant_lit(split)))
    hours = rows.groupBy("city", tf.hour_start("timestamp").alias("forecast_time")).agg(F.avg("temperature").alias("actual_temperature"))
    joined = hours.join(bounded_broadcast(model), "city").withColumn("_middle", F.col("forecast_time") + F.expr("INTERVAL 30 MINUTES"))
    return joined.select("city", "forecast_time", "actual_temperature", predicted("_middle").alias("predicted_temperature"), "mean_temperature")


def errors(judged: DataFrame) -> DataFrame:
    """One row: hours judged, and the root mean squared error of the forecasts and of the cities' means."""
    def off(c: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(c) - F.col("actual_temperature"), 2)))

    return judged.agg(F.count(F.lit(1)).alias("hours"), off("predicted_temperature").alias("model_error"), off("mean_temperature").alias("mean_error"))


def log_errors(judged: DataFrame) -> None:
    found = errors(judged).first()
    if found["hours"]:
        log.info("forecast of %d hours: error %.2f degrees, of the cities' means %.2f", found["hours"], found["model_error"], found["mean_error"])
