"""Runnable jobs over a folder of the feed's tables, one per query.

Every job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame. Jobs that write (refreshes, landings, round trips) put their
files in a fresh folder under the cluster's checkpoint folder and return
what they read back. The run instant ``as_of`` defaults to the session
setting ``stationflow.asOf`` or, failing that, ``DEFAULT_AS_OF``.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.functions import timefmt as tf
from stationflow.operators import anomalies as an
from stationflow.operators import clusters as cl
from stationflow.operators import asof, climate, drift, episodes, gaps
from stationflow.operators import forecast as fc
from stationflow.operators import messages as msg
from stationflow.operators import observations as ob
from stationflow.operators import payloads as pl
from stationflow.operators import series as se
from stationflow.operators import sketches as sk
from stationflow.operators import statistics as st
from stationflow.operators import trend as tr
from stationflow.plans import curation, ingest, refresh, repair, report, storage, summaries
from stationflow.plans.sizing import bounded_broadcast
from stationflow.session import ensure_utc, new_run_dir
from stationflow.sources import raw as raw_io
from stationflow.sources import tables
from stationflow.sources.files import OwnedFolder
from stationflow.sources.results import read_result, save_result
from stationflow.sources.topic import Topic, publish, read_topic
from stationflow.streaming import alerts as al
from stationflow.streaming import current as cu
from stationflow.streaming import landing as ld
from stationflow.streaming import normalise as sn
from stationflow.streaming import windows as wn

# The close of the captured feed: its readings run up to 2025-04-01 00:00 UTC.
DEFAULT_AS_OF = datetime(2025, 4, 1, tzinfo=timezone.utc)
AS_OF_SETTING = "stationflow.asOf"


def resolve_as_of(spark: SparkSession, as_of: datetime | str | None = None) -> datetime:
    if as_of is not None:
        return tf.as_utc(as_of)
    configured = spark.conf.get(AS_OF_SETTING, None)
    return tf.as_utc(configured) if configured else DEFAULT_AS_OF


def _start(spark: SparkSession) -> None:
    ensure_utc(spark)


def _typed_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ob.typed(tables.observations(spark, tables_dir))


def _refresh_rows(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    return refresh.refresh_inputs(tables.observations(spark, tables_dir), as_of)


# ---------------------------------------------------------------- analytics over the whole table

def city_statistics(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per-city temperature, humidity, wind, rainfall and pressure statistics over the whole raw table."""
    _start(spark)
    return st.city_statistics(tables.observations(spark, tables_dir), resolve_as_of(spark, as_of))


def hourly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and hour of day: row count and mean temperature, humidity and wind speed."""
    _start(spark)
    return st.hourly_trends(_typed_observations(spark, tables_dir))


def anomaly_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city unrounded mean and sample deviation of temperature."""
    _start(spark)
    return an.temperature_baseline(tables.observations(spark, tables_dir))


def _baseline_of(rows: DataFrame) -> DataFrame:
    return bounded_broadcast(an.temperature_baseline(rows))


def anomaly_flags(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    """Every raw row scored against its city's temperature baseline, with ``is_anomaly``."""
    _start(spark)
    obs = _typed_observations(spark, tables_dir)
    return an.anomaly_flags(obs, _baseline_of(obs), k)


def anomalies_2sigma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature outliers over the whole table at two standard deviations, newest first."""
    return whole_table_anomalies(spark, tables_dir, 2.0)


def anomalies_3sigma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature outliers over the whole table at three standard deviations, newest first."""
    return whole_table_anomalies(spark, tables_dir, 3.0)


def whole_table_anomalies(spark: SparkSession, tables_dir: str, k: float = 2.0) -> DataFrame:
    """Temperature outliers over the whole table at ``k`` standard deviations, newest first."""
    _start(spark)
    obs = _typed_observations(spark, tables_dir)
    return an.anomalies(obs, _baseline_of(obs), k)


def calendar_hourly_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and calendar hour: count and temperature, humidity and wind statistics."""
    _start(spark)
    return st.calendar_hourly_statistics(_typed_observations(spark, tables_dir))


def daily_city_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill of the daily refresh: the city statistics per city and UTC day."""
    _start(spark)
    return st.daily_city_statistics(_typed_observations(spark, tables_dir))


def daily_anomalies(spark: SparkSession, tables_dir: str, k: float = 2.0) -> DataFrame:
    """Each row scored against its city's baseline for the same UTC day."""
    _start(spark)
    obs = _typed_observations(spark, tables_dir)
    baseline = bounded_broadcast(an.temperature_baseline(obs.withColumn("date", F.to_date("timestamp")), ("city", "date")))
    return an.daily_anomalies(obs, k, baseline)


def seasonal_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and calendar month: temperature and precipitation statistics."""
    _start(spark)
    return st.seasonal_patterns(_typed_observations(spark, tables_dir))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: missing and out-of-range measures and rows filed under the wrong day."""
    _start(spark)
    return st.data_quality_report(tables.observations(spark, tables_dir))


def daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day: readings and the number of hours that had one."""
    _start(spark)
    return st.daily_coverage(_typed_observations(spark, tables_dir))


def missed_cycles(spark: SparkSession, tables_dir: str, max_gap: timedelta = timedelta(hours=6)) -> DataFrame:
    """Gaps in each city's reporting longer than ``max_gap``."""
    _start(spark)
    return gaps.missed_cycles(_typed_observations(spark, tables_dir), max_gap)


def repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows that occur more than once, with their number of copies."""
    _start(spark)
    return gaps.repeated_rows(tables.observations(spark, tables_dir))


def complete_hourly_series(spark: SparkSession, tables_dir: str, max_gap: int = 6) -> DataFrame:
    """Hourly temperatures of every place without holes, gaps of at most ``max_gap`` hours filled."""
    _start(spark)
    return gaps.complete_hours(_typed_observations(spark, tables_dir), max_gap)


def temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares temperature line per city (degrees per day since 2025-01-01)."""
    _start(spark)
    return tr.temperature_trend(_typed_observations(spark, tables_dir))


def temperature_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Hour-by-hour forecasts for the day after ``as_of`` from each city's fitted trend."""
    _start(spark)
    return tr.temperature_forecast(_typed_observations(spark, tables_dir), resolve_as_of(spark, as_of))


def weather_clusters(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Weather regimes found by k-means over standardised measures, one summary row per regime."""
    _start(spark)
    obs = _typed_observations(spark, tables_dir)
    model = cl.fit_regimes(obs, k)
    return cl.regime_summary(cl.assign(model, obs))


def cluster_outliers(spark: SparkSession, tables_dir: str, k: int = 6, z: float = 3.0) -> DataFrame:
    """Observations unusually far from their weather regime's centre."""
    _start(spark)
    obs = _typed_observations(spark, tables_dir)
    model = cl.fit_regimes(obs, k)
    return cl.cluster_outliers(cl.assign(model, obs), z)


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile temperature per city."""
    _start(spark)
    return sk.approx_temperature_quantiles(tables.observations(spark, tables_dir))


def approx_stations_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct cities reporting on each UTC day."""
    _start(spark)
    return sk.approx_stations_per_day(_typed_observations(spark, tables_dir))


# ---------------------------------------------------------------- lookbacks and the refresh

def lookback_24h(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Raw rows from the 24 hours before ``as_of`` by their own timestamp (no upper bound)."""
    _start(spark)
    return ob.lookback(tables.observations(spark, tables_dir), resolve_as_of(spark, as_of))


def lookback_24h_pruned(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The 24-hour lookback also restricted to partitions dated on or after the cutoff's day."""
    _start(spark)
    return ob.lookback(tables.observations(spark, tables_dir), resolve_as_of(spark, as_of), prune_partitions=True)


def _refreshed(spark: SparkSession, tables_dir: str, as_of) -> dict[str, DataFrame]:
    """The result tables of a refresh, read back; empty ones if there was nothing to read."""
    out = new_run_dir(spark, "refresh")
    refresh.run_refresh(spark, tables.observations(spark, tables_dir), out, resolve_as_of(spark, as_of))
    return refresh.read_results(spark, out, required=False)


def analytics_refresh(spark: SparkSession, tables_dir: str, as_of=None,
                      partition_slack_days: int | None = None) -> DataFrame:
    """Refresh the three result tables from the last 24 hours; return the statistics as read back.

    Without readings in that time nothing is written, a warning says so, and no rows return.
    ``partition_slack_days`` leaves out day partitions more than so many days older than the lookback;
    by default all are read, as a late row can be filed under any day.
    """
    _start(spark)
    out = new_run_dir(spark, "refresh")
    refresh.run_refresh(spark, tables.observations(spark, tables_dir), out, resolve_as_of(spark, as_of),
                        partition_slack_days=partition_slack_days)
    return refresh.read_results(spark, out, required=False)["city_statistics"]


def incremental_refresh(spark: SparkSession, tables_dir: str, as_of: datetime | str = "2025-03-31T12:00:00",
                        second_from: date = date(2025, 3, 31)) -> DataFrame:
    """Two deliveries of raw rows, split by the day they are filed under, with a refresh from hourly summaries after each.

    Returns the statistics that the second refresh left. Late rows of the second delivery fall into hours summarised before.
    """
    _start(spark)
    out = new_run_dir(spark, "incremental")
    raw = tables.observations(spark, tables_dir)
    earlier = tf.date_before(F.col("year"), F.col("month"), F.col("day"), second_from)
    for name, delivered, so_far in (("first", raw.filter(earlier), raw.filter(earlier)), ("second", raw.filter(~earlier), raw)):
        summaries.add_delivery(spark, delivered, f"{out}/summaries", name)
        summaries.refresh_from_summaries(spark, f"{out}/summaries", so_far, f"{out}/results", as_of)
    return refresh.read_results(spark, f"{out}/results", required=False)["city_statistics"]


def refresh_anomalies(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The anomalies table a refresh writes (k = 2, last 24 hours), read back newest first."""
    _start(spark)
    return an.newest_first(_refreshed(spark, tables_dir, as_of)["anomalies"])


def refresh_hourly_trends(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The hourly trends table a refresh writes, read back in city and hour order."""
    _start(spark)
    trends = _refreshed(spark, tables_dir, as_of)["hourly_trends"]
    return trends.orderBy(F.col("city").asc_nulls_last(), F.col("hour").asc_nulls_last())


def result_round_trip(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Write the three result tables, read them back, and count the rows of each."""
    _start(spark)
    read = _refreshed(spark, tables_dir, as_of)
    counts = [read[n].agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in refresh.RESULT_TABLES]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def weather_conditions(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """A sample user analysis: how often each weather condition was reported per city."""
    return rows.groupBy("city", "weather_main").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.round(F.avg("temperature"), 2).alias("avg_temperature"),
    )


def custom_analysis(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Run a user analysis over the refresh's rows, save it as the ``custom`` result table, read it back."""
    _start(spark)
    outcome = refresh.run_refresh(spark, tables.observations(spark, tables_dir), new_run_dir(spark, "refresh"),
                                  resolve_as_of(spark, as_of), analyses={"custom": weather_conditions})
    schema = "city string, weather_main string, record_count bigint, avg_temperature double"
    return read_result(spark, outcome.tables.get("custom", f"{outcome.output_root}/custom"), schema, required=False)


# ---------------------------------------------------------------- dashboard datasets

def _refresh_parts(spark: SparkSession, tables_dir: str, as_of):
    rows = _refresh_rows(spark, tables_dir, resolve_as_of(spark, as_of))
    return rows, _baseline_of(rows)


def latest_day_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw rows filed under the newest stored day."""
    _start(spark)
    return ob.typed(report.latest_day_rows(tables.observations(spark, tables_dir)))


def recent_observations(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most recent full observations of the latest stored day."""
    _start(spark)
    return ob.recent(ob.typed(report.latest_day_rows(tables.observations(spark, tables_dir)), keep_parts=False), n)


def recent_observations_any_day(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most recent full observations across the whole table."""
    _start(spark)
    return ob.recent(_typed_observations(spark, tables_dir), n)


def observation_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The dashboard preview: city, temperature, humidity and time of the newest rows of the latest day."""
    _start(spark)
    return ob.preview(ob.typed(report.latest_day_rows(tables.observations(spark, tables_dir)), keep_parts=False), n)


def observation_pages(spark: SparkSession, tables_dir: str, page: int = 1, limit: int = 100) -> DataFrame:
    """One page of all observations, newest first, with each row's position."""
    _start(spark)
    return ob.page(_typed_observations(spark, tables_dir), page, limit)


def anomaly_feed(spark: SparkSession, tables_dir: str, as_of=None, n: int = 10) -> DataFrame:
    """The ten newest anomalies of the refresh's rows, without the deviation column."""
    _start(spark)
    rows, baseline = _refresh_parts(spark, tables_dir, as_of)
    return an.anomaly_feed(an.anomalies(rows, baseline, refresh.REFRESH_K, ordered=False), n)


def statistics_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per-city summary of the refresh's rows: mean, min, max temperature, mean humidity, count."""
    _start(spark)
    return st.statistics_summary(_refresh_rows(spark, tables_dir, resolve_as_of(spark, as_of)))


def humidity_series(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Mean humidity per city of the refresh's rows, with display defaults."""
    _start(spark)
    as_of = resolve_as_of(spark, as_of)
    return se.humidity_series(st.city_statistics(_refresh_rows(spark, tables_dir, as_of), as_of))


def temperature_series(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per city, aligned lists of hours and mean temperatures of the refresh's rows."""
    _start(spark)
    return se.temperature_series(st.hourly_trends(_refresh_rows(spark, tables_dir, resolve_as_of(spark, as_of))))


def report_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rows processed and anomalies found by the refresh, as one row."""
    _start(spark)
    rows, baseline = _refresh_parts(spark, tables_dir, as_of)
    return se.report_counts(rows, baseline, refresh.REFRESH_K)


def report_snapshot(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Refresh, then write every dashboard dataset; return each dataset's name and row count."""
    _start(spark)
    out = new_run_dir(spark, "report")
    datasets = report.snapshot(_refreshed(spark, tables_dir, as_of), tables.observations(spark, tables_dir))
    counts = []
    for name, df in datasets.items():
        path = f"{out}/{name}"
        save_result(df, path)
        # One JSON Lines row per line: count lines, no schema inference needed.
        counts.append(spark.read.text(path).agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("row_count")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# ---------------------------------------------------------------- payloads and the topic

def station_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payload of a listed station with the station's name and coordinates."""
    _start(spark)
    joined = pl.enrich(tables.payloads(spark, tables_dir, spread_rows=False),
                       bounded_broadcast(tables.stations(spark, tables_dir)))
    return joined.select("payload_id", "station_id", "fetched_at", "status", "city", "latitude", "longitude")


def repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured payloads stored more than once, with their number of copies."""
    _start(spark)
    return pl.repeated_payloads(tables.payloads(spark, tables_dir, spread_rows=False))


def unlisted_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids named by payloads but missing from the station table, with payload counts."""
    _start(spark)
    return pl.unlisted_stations(tables.payloads(spark, tables_dir, spread_rows=False),
                                bounded_broadcast(tables.stations(spark, tables_dir)))


def flatten_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve body fields of every usable payload body."""
    _start(spark)
    return pl.flatten(tables.payloads(spark, tables_dir))


def _normalised(spark: SparkSession, tables_dir: str, publish_to_topic: bool):
    out = new_run_dir(spark, "normalise")
    args = (spark, tables.payloads(spark, tables_dir), tables.stations(spark, tables_dir), out)
    if publish_to_topic:
        return ingest.normalise_and_publish(*args, Topic(path=f"{out}/topic")), out
    return ingest.normalise_to_table(*args), out


def rejected_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads of listed stations that give no observation, with the first reason; read from the quarantine."""
    _start(spark)
    return _normalised(spark, tables_dir, False)[0].rejected


def normalise_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept payloads as observations, published to the topic; rejects quarantined."""
    _start(spark)
    return _normalised(spark, tables_dir, True)[0].kept


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed observation as the JSON message value, published and read back from the topic."""
    _start(spark)
    topic = Topic(path=f"{new_run_dir(spark, 'encode')}/topic")
    publish(msg.encode(tables.spread(_typed_observations(spark, tables_dir))), topic)
    return read_topic(spark, topic).select(F.col("value").cast("string").alias("value"))


def _checked_messages(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    """Decode every message once into a Parquet table of checks and fields, and quarantine the bad ones."""
    out = new_run_dir(spark, "decode")
    msg.with_decoded(tables.messages(spark, tables_dir)).write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    msg.rejected(checked).write.parquet(f"{out}/quarantine")
    return checked, f"{out}/quarantine"


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good topic messages as typed observations; bad ones go to a quarantine table with a reason."""
    _start(spark)
    return msg.decoded(_checked_messages(spark, tables_dir)[0])


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be decoded, with the first reason that applies, read from the quarantine."""
    _start(spark)
    return spark.read.parquet(_checked_messages(spark, tables_dir)[1])


def repaired_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined messages whose numbers came in the wrong form, repaired and landed; the others stay in quarantine."""
    _start(spark)
    out = new_run_dir(spark, "repair")
    repair.quarantine(spark, msg.rejected(msg.with_decoded(tables.messages(spark, tables_dir))), f"{out}/quarantine")
    return repair.repair(spark, f"{out}/quarantine", f"{out}/raw", f"{out}/checked")


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON keys and types that the provider and the topic sent on each day, at any depth."""
    _start(spark)
    bodies = tables.payloads(spark, tables_dir, spread_rows=False).filter("status < 400").dropDuplicates(["payload_id"])
    bodies = bodies.select(F.lit("payloads").alias("source"), F.to_date("fetched_at").alias("date"), F.col("body").alias("text"))
    value = F.col("value").cast("string")
    values = tables.messages(spark, tables_dir).select(
        F.lit("messages").alias("source"), F.to_date("timestamp").alias("date"), F.when(F.is_valid_utf8(value), value).alias("text"))

    def fix(rows: DataFrame) -> DataFrame:
        path = f"{new_run_dir(spark, 'drift')}/walked"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    return drift.keys_by_day(bodies.unionByName(values), fix)


def late_rows_report(spark: SparkSession, tables_dir: str, min_lag: timedelta = timedelta(hours=1)) -> DataFrame:
    """Good messages whose own time lags the broker time by more than ``min_lag``."""
    _start(spark)
    return msg.late_rows(msg.with_decoded(tables.messages(spark, tables_dir)), min_lag)


def message_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed observations encoded as messages and decoded back; those that cannot be decoded go to a quarantine table."""
    _start(spark)
    out = new_run_dir(spark, "message-round-trip")
    values = msg.encode(tables.spread(_typed_observations(spark, tables_dir)))
    as_messages = values.select(
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.col("value").cast("binary").alias("value"),
    )
    # Only the quarantine needs the message itself.
    checked = msg.with_decoded(as_messages).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    checked.write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    msg.rejected(checked).write.parquet(f"{out}/quarantine")
    return msg.decoded(checked).select(*schemas.OBSERVATION_COLUMNS)


# ---------------------------------------------------------------- streams

def _stations_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bounded_broadcast(tables.stations(spark, tables_dir))


def streaming_normalise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads normalised as a stream (checkpointed); the kept observations read back."""
    _start(spark)
    out = new_run_dir(spark, "stream-normalise")
    sn.normalise_available(
        spark, tables.stream_table(spark, tables_dir, "payloads", schemas.PAYLOADS), _stations_side(spark, tables_dir),
        f"{out}/checkpoint", f"{out}/quarantine", kept_root=f"{out}/kept", topic=Topic(path=f"{out}/topic"),
    )
    return sn.read_kept(spark, f"{out}/kept")


def fused_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads landed straight into the date-partitioned raw table; the landed table read back."""
    _start(spark)
    out = new_run_dir(spark, "fused-ingest")
    sn.normalise_available(
        spark, tables.stream_table(spark, tables_dir, "payloads", schemas.PAYLOADS), _stations_side(spark, tables_dir),
        f"{out}/checkpoint", f"{out}/quarantine", raw_root=f"{out}/raw",
    )
    return ld.read_landed(spark, f"{out}/raw")


def _land_topic(spark: SparkSession, tables_dir: str) -> str:
    out = new_run_dir(spark, "landing")
    ld.land_available(spark, tables.stream_table(spark, tables_dir, "messages", schemas.MESSAGES),
                      f"{out}/raw", f"{out}/quarantine", f"{out}/checkpoint")
    return out


def continuous_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic landed as a stream into the raw table, each row under its own date; read back."""
    _start(spark)
    return ld.read_landed(spark, f"{_land_topic(spark, tables_dir)}/raw")


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages read, landed and rejected by a landing run, in total."""
    _start(spark)
    out = _land_topic(spark, tables_dir)
    return ld.total_counts(ld.batch_counts(spark, f"{out}/raw", f"{out}/quarantine"))


def _panes(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    out = new_run_dir(spark, name)
    stream = tables.stream_table(spark, tables_dir, "observations", schemas.RAW_TEXT)
    wn.run_windows(spark, stream, f"{out}/panes", f"{out}/checkpoint")
    return wn.read_panes(spark, f"{out}/panes")


def streaming_city_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and one-hour event-time window, computed from the raw table read as a stream."""
    _start(spark)
    return wn.from_panes(_panes(spark, tables_dir, "stream-hourly"))


def streaming_sliding_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, 24-hour windows sliding every hour, from the raw table read as a stream."""
    _start(spark)
    return wn.from_panes(_panes(spark, tables_dir, "stream-sliding"), hours=24).drop("avg_humidity", "avg_wind_speed")


def streaming_alerts(spark: SparkSession, tables_dir: str, k: float = 2.0) -> DataFrame:
    """Alerts for topic messages whose temperature is an outlier against the stored city baseline."""
    _start(spark)
    out = new_run_dir(spark, "alerts")
    baseline = an.temperature_baseline(tables.observations(spark, tables_dir)).filter(F.col("city").isNotNull())
    baseline.write.parquet(f"{out}/baseline")
    stored = bounded_broadcast(spark.read.parquet(f"{out}/baseline"))
    stream = tables.stream_table(spark, tables_dir, "messages", schemas.MESSAGES)
    al.run_alerts(spark, al.alerts(stream, stored, k), f"{out}/alerts", f"{out}/checkpoint")
    return al.read_alerts(spark, f"{out}/alerts")


# ---------------------------------------------------------------- the raw table on files

def raw_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole raw table with its declared types and stored partition values."""
    _start(spark)
    return _typed_observations(spark, tables_dir)


def raw_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table written as date-partitioned JSON Lines and read back with the declared schema."""
    _start(spark)
    root = f"{new_run_dir(spark, 'raw-round-trip')}/raw"
    storage.write_as_stored(tables.observations(spark, tables_dir), root)
    return ob.typed(raw_io.read_raw(spark, root))


def raw_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table written as JSON Lines and read back with its schema inferred from the text."""
    _start(spark)
    root = f"{new_run_dir(spark, 'raw-inference')}/raw"
    storage.write_as_stored(tables.observations(spark, tables_dir), root)
    return raw_io.infer_raw(spark, root)


def partitioned_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows appended to an empty table under the date of their own timestamp, read back."""
    _start(spark)
    root = f"{new_run_dir(spark, 'append')}/raw"
    storage.append_by_own_date(tables.observations(spark, tables_dir), root)
    return ob.typed(raw_io.read_raw(spark, root))


def partition_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw-table file path computed from each row's own time."""
    _start(spark)
    obs = _typed_observations(spark, tables_dir)
    keyed = obs.select(tf.partition_path("timestamp").alias("path"), *tf.date_parts("timestamp"),
                       tf.hour_of_day("timestamp").alias("hour"))
    return keyed.groupBy("path", "year", "month", "day", "hour").agg(F.count(F.lit(1)).alias("row_count"))


def partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored days and the hours in them that hold data, newest first."""
    _start(spark)
    obs = _typed_observations(spark, tables_dir).withColumn("hour", tf.hour_of_day("timestamp"))
    return obs.groupBy("year", "month", "day", "hour").agg(F.count(F.lit(1)).alias("row_count")).orderBy(
        F.col("year").desc(), F.col("month").desc(), F.col("day").desc(), F.col("hour").desc())


def raw_compaction(spark: SparkSession, tables_dir: str, as_of=None, keep_days: int = 30) -> DataFrame:
    """Old raw day folders archived as compressed Parquet and removed from the raw table; the archive read back."""
    _start(spark)
    run = new_run_dir(spark, "compaction")
    owner = OwnedFolder(run)
    raw_root = owner.claim(f"{run}/raw")
    storage.write_as_stored(tables.observations(spark, tables_dir), raw_root)
    done = storage.compact(spark, raw_root, owner, f"{run}/archive", resolve_as_of(spark, as_of), keep_days)
    return storage.read_archive(spark, done.archive_root)


# ---------------------------------------------------------------- end to end

def payloads_to_city_statistics(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Payloads normalised and published, landed by their own date, and summarised by a refresh."""
    _start(spark)
    n, out = _normalised(spark, tables_dir, True)
    raw_root = f"{out}/raw"
    ingest.land(n.kept, raw_root)
    results = f"{out}/results"
    refresh.run_refresh(spark, raw_io.read_raw(spark, raw_root), results, resolve_as_of(spark, as_of))
    return refresh.read_results(spark, results, required=False)["city_statistics"]


def current_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest reading of every place, kept up to date by the topic read as a stream."""
    _start(spark)
    out = new_run_dir(spark, "current")
    cu.update_available(spark, tables.stream_table(spark, tables_dir, "messages", schemas.MESSAGES),
                        f"{out}/current", f"{out}/quarantine", f"{out}/checkpoint")
    return cu.read_current(spark, f"{out}/current")


def rebuild_days(spark: SparkSession, tables_dir: str, first_day: date = date(2025, 2, 10),
                 last_day: date = date(2025, 2, 12)) -> DataFrame:
    """Damaged days of the raw table replaced by what captured payloads say; the days of the rebuilt table."""
    _start(spark)
    out = new_run_dir(spark, "rebuild")
    storage.write_as_stored(tables.observations(spark, tables_dir), f"{out}/raw")
    storage.rebuild_days(spark, f"{out}/raw", tables.payloads(spark, tables_dir, spread_rows=False), tables.stations(spark, tables_dir),
                         first_day, last_day, f"{out}/payloads")
    return st.stored_days(raw_io.read_raw(spark, f"{out}/raw"))


def trained_forecast(spark: SparkSession, tables_dir: str, split: datetime | str = "2025-03-25T00:00:00") -> DataFrame:
    """Hourly temperatures from ``split`` on beside the forecasts of a model that learnt from readings before it."""
    _start(spark)
    obs = _typed_observations(spark, tables_dir)
    model = f"{new_run_dir(spark, 'forecast')}/model"
    fc.train(obs, split).write.parquet(model)
    found = fc.judge(obs, spark.read.parquet(model), split)
    fc.log_errors(found)
    return found.select("city", "forecast_time", "actual_temperature", "predicted_temperature")


def ingest_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages read, landed and rejected per topic partition and day, kept up to date while landing runs."""
    _start(spark)
    out = new_run_dir(spark, "progress")
    ld.land_available(spark, tables.stream_table(spark, tables_dir, "messages", schemas.MESSAGES),
                      f"{out}/raw", f"{out}/quarantine", f"{out}/checkpoint", progress_root=f"{out}/progress")
    return ld.read_progress(spark, f"{out}/progress")


def deduplicated_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic landed with every observation stored once, however late its copies arrive; read back."""
    _start(spark)
    out = new_run_dir(spark, "landing-once")
    ld.land_available(spark, tables.stream_table(spark, tables_dir, "messages", schemas.MESSAGES),
                      f"{out}/raw", f"{out}/quarantine", f"{out}/checkpoint", seen_root=f"{out}/seen")
    return ld.read_landed(spark, f"{out}/raw")


def reading_before_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fetch of a listed station, the station's latest earlier stored reading and its age."""
    _start(spark)
    places = bounded_broadcast(tables.stations(spark, tables_dir))
    fetches = tables.payloads(spark, tables_dir, spread_rows=False).drop("body").dropDuplicates(["payload_id"])
    fetches = fetches.join(places.select("station_id"), "station_id", "left_semi").select("payload_id", "station_id", "fetched_at", "status")
    return asof.reading_before(fetches, asof.station_readings(_typed_observations(spark, tables_dir), places))


def robust_anomalies(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    """Temperature outliers judged by median and median absolute deviation, which spikes can't inflate."""
    _start(spark)
    obs = _typed_observations(spark, tables_dir)
    return an.robust_anomalies(obs, an.median_baseline(obs, bounded_broadcast), k)


# ---------------------------------------------------------------- places, stations and their days

def _collected_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with their time zone and interval; those without settings are left out."""
    return tables.stations(spark, tables_dir).join(tables.read_table(spark, tables_dir, "station_settings"), "station_id")


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings received against those expected per station and UTC date, silent dates included."""
    _start(spark)
    return climate.station_coverage(_typed_observations(spark, tables_dir), _collected_stations(spark, tables_dir))


def local_daily_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High, low and mean temperature per station for days that start at local midnight."""
    _start(spark)
    return climate.local_daily_climate(_typed_observations(spark, tables_dir), bounded_broadcast(_collected_stations(spark, tables_dir)))


def rainfall_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain and snow amounts per place and UTC date, each clock hour counted once."""
    _start(spark)
    return climate.rainfall_totals(_typed_observations(spark, tables_dir))


def restated_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily figures that late messages changed: as known at midnight and in full."""
    _start(spark)
    return climate.restated_days(msg.with_decoded(tables.messages(spark, tables_dir)))


def curated_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean observation table: no copies, stations resolved, impossible readings quarantined."""
    _start(spark)
    return curation.curate(_typed_observations(spark, tables_dir), tables.stations(spark, tables_dir), new_run_dir(spark, "curated")).table


def alert_episodes(spark: SparkSession, tables_dir: str, max_gap: timedelta = timedelta(hours=6)) -> DataFrame:
    """Temperature outliers combined into episodes; a notification text is written for each."""
    _start(spark)
    obs = _typed_observations(spark, tables_dir)
    out = new_run_dir(spark, "episodes")
    found = episodes.alert_episodes(obs, _baseline_of(obs), max_gap=max_gap)
    found.write.parquet(f"{out}/episodes")
    found = spark.read.schema(found.schema).parquet(f"{out}/episodes")
    save_result(found.select("city", "episode_start", episodes.notification().alias("text")), f"{out}/notifications")
    return found
