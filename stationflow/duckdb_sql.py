"""DuckDB SQL that states what the jobs return, for checking them on small tables.

Each constant is one query over views named after the tables (observations,
stations, payloads, messages). Instants are UTC; the run instant is the jobs'
default (2025-04-01 00:00:00 UTC), so the 24-hour cutoff is 2025-03-31.
Means are exact: values become integer millionths, are summed as HUGEINT and
rounded half away from zero with integer division.
"""

from __future__ import annotations


def _mean(col: str, places: int = 2) -> str:
    """Exact mean of the non-null values of ``col``, rounded half away from zero."""
    units = f"sum(CAST(round({col} * 1000000) AS HUGEINT))"
    div = 10 ** (6 - places)
    return (f"CASE WHEN count({col}) = 0 THEN NULL ELSE CAST(sign({units}) * "
            f"((2 * abs({units}) + {div} * count({col})) // (2 * {div} * count({col}))) AS DOUBLE) / {10 ** places} END")


AS_OF = "TIMESTAMP '2025-04-01 00:00:00'"
CUTOFF = "TIMESTAMP '2025-03-31 00:00:00'"

# The observations with the timestamp text read as an instant.
_TYPED = "(SELECT try_cast(timestamp AS TIMESTAMP) AS ts, * EXCLUDE (timestamp) FROM observations)"
# The refresh's rows: own timestamp at or after the cutoff.
_RECENT = f"(SELECT * FROM {_TYPED} WHERE ts >= {CUTOFF})"

_FIELDS = ("city, latitude, longitude, temperature, feels_like, humidity, pressure, visibility, wind_speed, "
           "wind_direction, cloudiness, rainfall, snowfall, weather_main, weather_description")
_ORDER_REST = ", ".join(f"{c} ASC NULLS LAST" for c in _FIELDS.split(", "))


def _city_statistics(source: str) -> str:
    return f"""
SELECT city, count(*) AS record_count,
  {_mean('temperature')} AS avg_temperature,
  round(min(temperature), 2) AS min_temperature,
  round(max(temperature), 2) AS max_temperature,
  round(stddev_samp(temperature), 2) AS stddev_temperature,
  {_mean('humidity')} AS avg_humidity,
  {_mean('wind_speed')} AS avg_wind_speed,
  {_mean('rainfall', 4)} AS total_rainfall,
  {_mean('pressure')} AS avg_pressure,
  {AS_OF} AS computation_time
FROM {source} GROUP BY city"""


def _hourly_trends(source: str) -> str:
    return f"""
SELECT city, strftime(ts, '%H') AS hour, count(*) AS record_count,
  {_mean('temperature')} AS avg_temperature,
  {_mean('humidity')} AS avg_humidity,
  {_mean('wind_speed')} AS avg_wind_speed
FROM {source} GROUP BY city, hour ORDER BY city, hour"""


def _anomalies(source: str, k: int, extra_key: str = "") -> str:
    keys = "city" + (f", {extra_key}" if extra_key else "")
    on = " AND ".join(f"r.{c} = b.{c}" for c in keys.split(", "))
    return f"""
WITH r AS (SELECT * {', CAST(ts AS DATE) AS date' if extra_key == 'date' else ''} FROM {source}),
b AS (SELECT {keys}, avg(temperature) AS mean_temp, stddev_samp(temperature) AS std_temp FROM r GROUP BY {keys})
SELECT {'r.date, ' if extra_key == 'date' else ''}r.ts AS timestamp, r.city, r.temperature, b.mean_temp, b.std_temp,
  r.weather_main, r.weather_description
FROM r JOIN b ON {on}
WHERE abs(r.temperature - b.mean_temp) > {k} * b.std_temp"""


CITY_STATISTICS_SQL = _city_statistics("observations")
HOURLY_TRENDS_SQL = _hourly_trends(_TYPED)
ANOMALY_BASELINE_SQL = """
SELECT city, avg(temperature) AS mean_temp, stddev_samp(temperature) AS std_temp FROM observations GROUP BY city"""
ANOMALY_FLAGS_SQL = f"""
WITH b AS (SELECT city, avg(temperature) AS mean_temp, stddev_samp(temperature) AS std_temp
           FROM observations WHERE city IS NOT NULL GROUP BY city)
SELECT o.ts AS timestamp, o.city, o.temperature, b.mean_temp, b.std_temp,
  coalesce(abs(o.temperature - b.mean_temp) > 3 * b.std_temp, false) AS is_anomaly
FROM {_TYPED} o LEFT JOIN b ON o.city = b.city"""
ANOMALIES_2SIGMA_SQL = _anomalies(_TYPED, 2) + " ORDER BY timestamp DESC, city"
ANOMALIES_3SIGMA_SQL = _anomalies(_TYPED, 3) + " ORDER BY timestamp DESC, city"
DAILY_ANOMALIES_SQL = _anomalies(_TYPED, 2, "date")
LOOKBACK_24H_SQL = f"""
SELECT ts AS timestamp, {_FIELDS}, year, month, day FROM {_TYPED} WHERE ts >= {CUTOFF}"""
LOOKBACK_24H_PRUNED_SQL = LOOKBACK_24H_SQL + " AND make_date(year, month, day) >= DATE '2025-03-31'"
ANALYTICS_REFRESH_SQL = _city_statistics(_RECENT)
REFRESH_HOURLY_TRENDS_SQL = _hourly_trends(_RECENT)
REFRESH_ANOMALIES_SQL = _anomalies(_RECENT, 2) + " ORDER BY timestamp DESC, city"

_WINDOW_MEASURES = f"""count(*) AS record_count,
  {_mean('temperature')} AS avg_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
  {_mean('humidity')} AS avg_humidity, {_mean('wind_speed')} AS avg_wind_speed"""
CALENDAR_HOURLY_STATISTICS_SQL = f"""
SELECT city, date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
  {_WINDOW_MEASURES}
FROM {_TYPED} GROUP BY city, date_trunc('hour', ts)"""
# A row without an instant belongs to no event-time window.
STREAMING_CITY_STATISTICS_SQL = CALENDAR_HOURLY_STATISTICS_SQL.replace("GROUP BY", "WHERE ts IS NOT NULL GROUP BY")
STREAMING_SLIDING_STATISTICS_SQL = f"""
WITH r AS (SELECT city, temperature, date_trunc('hour', ts) - INTERVAL (h) HOUR AS window_start
           FROM {_TYPED}, range(24) t(h) WHERE ts IS NOT NULL)
SELECT city, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS record_count,
  {_mean('temperature')} AS avg_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM r GROUP BY city, window_start"""
DAILY_CITY_STATISTICS_SQL = f"""
SELECT city, CAST(ts AS DATE) AS date, count(*) AS record_count,
  {_mean('temperature')} AS avg_temperature,
  round(min(temperature), 2) AS min_temperature, round(max(temperature), 2) AS max_temperature,
  round(stddev_samp(temperature), 2) AS stddev_temperature,
  {_mean('humidity')} AS avg_humidity, {_mean('wind_speed')} AS avg_wind_speed,
  {_mean('rainfall', 4)} AS total_rainfall, {_mean('pressure')} AS avg_pressure
FROM {_TYPED} GROUP BY city, CAST(ts AS DATE)"""
SEASONAL_PATTERNS_SQL = f"""
SELECT city, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS record_count,
  {_mean('temperature')} AS avg_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
  {_mean('rainfall', 4)} AS avg_rainfall, {_mean('snowfall', 4)} AS avg_snowfall
FROM (SELECT * EXCLUDE (year, month) FROM {_TYPED}) GROUP BY city, year(ts), month(ts)"""
DATA_QUALITY_REPORT_SQL = f"""
SELECT city, count(*) AS record_count,
  count(*) FILTER (WHERE temperature IS NULL) AS temperature_nulls,
  count(*) FILTER (WHERE temperature < -50 OR temperature > 60) AS temperature_out_of_range,
  count(*) FILTER (WHERE humidity < 0 OR humidity > 100) AS humidity_out_of_range,
  count(*) FILTER (WHERE pressure < 950 OR pressure > 1050) AS pressure_out_of_range,
  count(*) FILTER (WHERE make_date(year, month, day) IS DISTINCT FROM CAST(ts AS DATE)) AS misfiled_rows
FROM {_TYPED} GROUP BY city"""
MISSED_CYCLES_SQL = f"""
WITH d AS (SELECT DISTINCT city, ts FROM {_TYPED} WHERE city IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT city, lag(ts) OVER (PARTITION BY city ORDER BY ts) AS gap_start, ts AS gap_end FROM d)
SELECT city, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM p WHERE gap_end - gap_start > INTERVAL 6 HOUR"""
REPEATED_ROWS_SQL = """
SELECT *, count(*) AS copies FROM observations GROUP BY ALL HAVING count(*) > 1"""
STATION_ENRICHMENT_SQL = """
SELECT p.payload_id, p.station_id, timezone('UTC', p.fetched_at) AS fetched_at, p.status,
  s.name AS city, s.lat AS latitude, s.lon AS longitude
FROM payloads p JOIN stations s ON p.station_id = s.station_id"""

_LATEST = """(SELECT * FROM observations WHERE (year, month, day) = (
  SELECT max((year, month, day)) FROM observations))"""
LATEST_DAY_OBSERVATIONS_SQL = f"""
SELECT try_cast(timestamp AS TIMESTAMP) AS timestamp, {_FIELDS}, year, month, day FROM {_LATEST}"""


def _recent(source: str, n: int) -> str:
    return f"""
SELECT try_cast(timestamp AS TIMESTAMP) AS timestamp, {_FIELDS} FROM {source}
ORDER BY try_cast(timestamp AS TIMESTAMP) DESC NULLS LAST, {_ORDER_REST} LIMIT {n}"""


RECENT_OBSERVATIONS_SQL = _recent(_LATEST, 100)
RECENT_OBSERVATIONS_ANY_DAY_SQL = _recent("observations", 100)
OBSERVATION_PREVIEW_SQL = f"SELECT city, temperature, humidity, timestamp FROM ({_recent(_LATEST, 20)})"
OBSERVATION_PAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ts DESC NULLS LAST, {_ORDER_REST}) AS BIGINT) AS position,
  ts AS timestamp, {_FIELDS}
FROM {_TYPED} QUALIFY position <= 100"""
ANOMALY_FEED_SQL = f"""
SELECT timestamp, city, temperature, mean_temp, weather_main, weather_description FROM ({_anomalies(_RECENT, 2)})
ORDER BY timestamp DESC, city, temperature LIMIT 10"""
STATISTICS_SUMMARY_SQL = f"""
SELECT city, {_mean('temperature')} AS avg_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
  {_mean('humidity')} AS avg_humidity, count(*) AS record_count
FROM {_RECENT} GROUP BY city"""
HUMIDITY_SERIES_SQL = f"""
SELECT coalesce(city, 'Unknown') AS city, coalesce({_mean('humidity')}, 0) AS avg_humidity FROM {_RECENT} GROUP BY city"""
TEMPERATURE_SERIES_SQL = f"""
WITH t AS (SELECT city, strftime(ts, '%H') AS hour, coalesce({_mean('temperature')}, 0) AS temp
           FROM {_RECENT} GROUP BY city, strftime(ts, '%H'))
SELECT coalesce(city, 'Unknown') AS city, list(hour ORDER BY hour) AS hours, list(temp ORDER BY hour) AS temps
FROM t GROUP BY city"""
REPORT_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM {_RECENT}) AS data_points,
       (SELECT count(*) FROM ({_anomalies(_RECENT, 2)})) AS anomaly_count"""
RESULT_ROUND_TRIP_SQL = f"""
SELECT 'city_statistics' AS table_name, count(*) AS row_count FROM ({_city_statistics(_RECENT)})
UNION ALL SELECT 'hourly_trends', count(*) FROM ({_hourly_trends(_RECENT)})
UNION ALL SELECT 'anomalies', count(*) FROM ({_anomalies(_RECENT, 2)})"""
PARTITION_PATHS_SQL = f"""
SELECT strftime(ts, 'raw/year=%Y/month=%m/day=%d/weather_%H00.jsonl') AS path,
  CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
  strftime(ts, '%H') AS hour, count(*) AS row_count
FROM {_TYPED} GROUP BY ALL"""
PARTITION_INVENTORY_SQL = f"""
SELECT year, month, day, strftime(ts, '%H') AS hour, count(*) AS row_count FROM {_TYPED}
GROUP BY ALL ORDER BY year DESC, month DESC, day DESC, hour DESC"""
RAW_SCAN_SQL = f"SELECT ts AS timestamp, {_FIELDS}, year, month, day FROM {_TYPED}"
RAW_ROUND_TRIP_SQL = RAW_SCAN_SQL
PARTITIONED_APPEND_SQL = f"""
SELECT ts AS timestamp, {_FIELDS}, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
  CAST(day(ts) AS INTEGER) AS day FROM {_TYPED}"""
RAW_COMPACTION_SQL = RAW_SCAN_SQL + " WHERE make_date(year, month, day) < DATE '2025-03-02'"
TEMPERATURE_TREND_SQL = f"""
WITH r AS (SELECT city, temperature AS y,
             (epoch_us(ts) - epoch_us(TIMESTAMP '2025-01-01 00:00:00')) / 86400000000.0 AS x
           FROM {_TYPED} WHERE city IS NOT NULL)
SELECT city, regr_count(y, x) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM r GROUP BY city HAVING regr_count(y, x) > 0"""
TEMPERATURE_FORECAST_SQL = f"""
WITH r AS (SELECT city, temperature AS y,
             (epoch_us(ts) - epoch_us(TIMESTAMP '2025-01-01 00:00:00')) / 86400000000.0 AS x
           FROM {_TYPED} WHERE city IS NOT NULL AND ts < {AS_OF}),
f AS (SELECT city, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM r GROUP BY city)
SELECT city, {AS_OF} + INTERVAL (h) HOUR AS forecast_time,
  intercept + slope * ((epoch_us({AS_OF} + INTERVAL (h) HOUR) - epoch_us(TIMESTAMP '2025-01-01 00:00:00')) / 86400000000.0)
    AS predicted_temperature
FROM f, range(1, 25) t(h) WHERE slope IS NOT NULL"""


# ---------------------------------------------------------------- payloads

def _num(path: str, sql_type: str = "DOUBLE") -> str:
    return f"TRY_CAST(json_extract_string(body, '{path}') AS {sql_type})"


def _precipitation(section: str) -> str:
    path = f'$.{section}."1h"'
    return f"CASE WHEN json_type(body, '{path}') IS NULL THEN 0.0 ELSE {_num(path)} END"


_SECTIONS_NULL = " OR ".join(f"json_type(body, '$.{s}') = 'NULL'" for s in
                             ("main", "wind", "clouds", "rain", "snow", "weather"))
_PAYLOAD_REASON = f"""CASE
    WHEN status IS NULL THEN 'no_response'
    WHEN status >= 400 THEN 'http_error'
    WHEN body IS NULL OR NOT json_valid(body) THEN 'unparsable'
    WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
    WHEN {_SECTIONS_NULL} THEN 'null_section'
    WHEN json_type(body, '$.weather') = 'ARRAY' AND json_array_length(body, '$.weather') = 0 THEN 'empty_weather'
  END"""
_BODY_FIELDS = f"""{_num('$.main.temp')} AS temperature, {_num('$.main.feels_like')} AS feels_like,
  {_num('$.main.humidity', 'BIGINT')} AS humidity, {_num('$.main.pressure')} AS pressure,
  {_num('$.visibility', 'BIGINT')} AS visibility, {_num('$.wind.speed')} AS wind_speed,
  {_num('$.wind.deg', 'BIGINT')} AS wind_direction, {_num('$.clouds.all', 'BIGINT')} AS cloudiness,
  {_precipitation('rain')} AS rainfall, {_precipitation('snow')} AS snowfall,
  json_extract_string(body, '$.weather[0].main') AS weather_main,
  json_extract_string(body, '$.weather[0].description') AS weather_description"""
_CLASSIFIED = f"""(SELECT p.*, s.name, s.lat, s.lon, {_PAYLOAD_REASON} AS reason
  FROM payloads p JOIN stations s ON p.station_id = s.station_id)"""

FLATTEN_PAYLOADS_SQL = f"""
SELECT payload_id, {_BODY_FIELDS} FROM (SELECT *, {_PAYLOAD_REASON} AS reason FROM payloads) WHERE reason IS NULL"""
REJECTED_PAYLOADS_SQL = f"""
SELECT payload_id, station_id, timezone('UTC', fetched_at) AS fetched_at, status, reason
FROM {_CLASSIFIED} WHERE reason IS NOT NULL"""
_KEPT = f"""
SELECT payload_id, timezone('UTC', fetched_at) AS timestamp, name AS city, lat AS latitude, lon AS longitude,
  {_BODY_FIELDS}
FROM {_CLASSIFIED} WHERE reason IS NULL"""
NORMALISE_AND_PUBLISH_SQL = _KEPT
STREAMING_NORMALISE_SQL = _KEPT
FUSED_INGEST_SQL = f"""
SELECT * EXCLUDE (payload_id), CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month,
  CAST(day(timestamp) AS INTEGER) AS day FROM ({_KEPT})"""
PAYLOADS_TO_CITY_STATISTICS_SQL = _city_statistics(
    f"(SELECT * FROM ({_KEPT}) WHERE timestamp >= {CUTOFF})")

# ---------------------------------------------------------------- messages

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
_STRING_KEYS = ("city", "weather_main", "weather_description")
_DOUBLE_KEYS = ("latitude", "longitude", "temperature", "feels_like", "pressure", "wind_speed", "rainfall", "snowfall")
_LONG_KEYS = ("humidity", "visibility", "wind_direction", "cloudiness")


def _key_ok(key: str, kind: str) -> str:
    t = f"json_type(j, '$.{key}')"
    if kind == "string":
        ok = f"{t} = 'VARCHAR'"
    elif kind == "double":
        ok = f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    else:
        v = f"CAST(json_extract(j, '$.{key}') AS DOUBLE)"
        ok = f"({t} IN ('BIGINT', 'UBIGINT') OR ({t} = 'DOUBLE' AND {v} = floor({v})))"
    return f"({t} IS NULL OR {t} = 'NULL' OR {ok})"


_FIELDS_OK = " AND ".join(
    [_key_ok(k, "string") for k in _STRING_KEYS] + [_key_ok(k, "double") for k in _DOUBLE_KEYS]
    + [_key_ok(k, "long") for k in _LONG_KEYS])
_TS_TEXT = "CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END"
_EVENT_TIME = (f"CASE WHEN regexp_full_match({_TS_TEXT}, '{_ISO}') THEN timezone('UTC', TRY_CAST("
               f"CASE WHEN regexp_matches({_TS_TEXT}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {_TS_TEXT} "
               f"ELSE {_TS_TEXT} || 'Z' END AS TIMESTAMPTZ)) END")
_CHECKED = f"""(
  SELECT *, CASE
      WHEN value IS NOT NULL AND t IS NULL THEN 'invalid_utf8'
      WHEN j IS NULL THEN 'not_json'
      WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
      WHEN event_time IS NULL THEN 'bad_timestamp'
      WHEN NOT ({_FIELDS_OK}) THEN 'bad_field'
    END AS reason
  FROM (SELECT *, {_EVENT_TIME} AS event_time FROM (
    SELECT *, CASE WHEN json_valid(t) THEN t END AS j FROM (
      SELECT partition, "offset", timezone('UTC', timestamp) AS broker_time, value, TRY(decode(value)) AS t
      FROM messages))))"""
_DECODED_FIELDS = ", ".join(
    [f"json_extract_string(j, '$.{k}') AS {k}" if k in _STRING_KEYS else
     f"CAST(json_extract(j, '$.{k}') AS {'BIGINT' if k in _LONG_KEYS else 'DOUBLE'}) AS {k}"
     for k in _FIELDS.split(", ")])
DECODE_MESSAGES_SQL = f"""
SELECT partition, "offset", event_time AS timestamp, {_DECODED_FIELDS} FROM {_CHECKED} WHERE reason IS NULL"""
REJECTED_MESSAGES_SQL = f"""
SELECT partition, "offset", broker_time AS timestamp, value, reason FROM {_CHECKED} WHERE reason IS NOT NULL"""
CONTINUOUS_LANDING_SQL = f"""
SELECT event_time AS timestamp, {_DECODED_FIELDS}, CAST(year(event_time) AS INTEGER) AS year,
  CAST(month(event_time) AS INTEGER) AS month, CAST(day(event_time) AS INTEGER) AS day
FROM {_CHECKED} WHERE reason IS NULL"""
INGEST_COUNTS_SQL = f"""
SELECT count(*) AS input_rows, count(*) FILTER (WHERE reason IS NULL) AS landed_rows,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_rows FROM {_CHECKED}"""
LATE_ROWS_REPORT_SQL = f"""
SELECT partition, "offset", broker_time, event_time, json_extract_string(j, '$.city') AS city,
  (epoch_us(broker_time) - epoch_us(event_time)) / 1000000.0 AS lag_seconds
FROM {_CHECKED} WHERE reason IS NULL AND epoch_us(broker_time) - epoch_us(event_time) > 3600000000"""
STREAMING_ALERTS_SQL = f"""
WITH b AS (SELECT city, avg(temperature) AS mean_temp, stddev_samp(temperature) AS std_temp
           FROM observations WHERE city IS NOT NULL GROUP BY city),
m AS (SELECT partition, "offset", event_time AS timestamp, {_DECODED_FIELDS} FROM {_CHECKED} WHERE reason IS NULL)
SELECT m.partition, m."offset", m.timestamp, m.city, m.temperature, b.mean_temp, b.std_temp
FROM m JOIN b ON m.city = b.city WHERE abs(m.temperature - b.mean_temp) > 2 * b.std_temp"""
# A row without a timestamp encodes to a message the decoder rejects.
MESSAGE_ROUND_TRIP_SQL = f"SELECT ts AS timestamp, {_FIELDS} FROM {_TYPED} WHERE ts IS NOT NULL"
REPEATED_PAYLOADS_SQL = """
SELECT payload_id, any_value(station_id) AS station_id, timezone('UTC', any_value(fetched_at)) AS fetched_at,
  count(*) AS copies
FROM payloads GROUP BY payload_id HAVING count(*) > 1"""
UNLISTED_STATIONS_SQL = """
SELECT station_id, count(*) AS payload_count, timezone('UTC', min(fetched_at)) AS first_fetched_at,
  timezone('UTC', max(fetched_at)) AS last_fetched_at
FROM payloads WHERE station_id NOT IN (SELECT station_id FROM stations) GROUP BY station_id"""
DAILY_COVERAGE_SQL = f"""
SELECT city, CAST(ts AS DATE) AS date, count(*) AS record_count, count(DISTINCT hour(ts)) AS hours_covered
FROM {_TYPED} WHERE city IS NOT NULL AND ts IS NOT NULL GROUP BY city, CAST(ts AS DATE)"""

_AT_PLACE = "o.city = s.name AND o.latitude = s.lat AND o.longitude = s.lon"
STATION_COVERAGE_SQL = f"""
WITH o AS {_TYPED},
days AS (SELECT CAST(unnest(generate_series(CAST(min(ts) AS DATE), CAST(max(ts) AS DATE), INTERVAL 1 DAY)) AS DATE) AS date FROM o),
got AS (SELECT s.station_id, CAST(ts AS DATE) AS date, count(DISTINCT ts) AS n FROM o JOIN stations s ON {_AT_PLACE} WHERE ts IS NOT NULL GROUP BY ALL)
SELECT s.station_id, days.date, s.name AS city, coalesce(got.n, 0) AS readings, 86400 // interval_seconds AS expected,
  coalesce(got.n, 0) / nullif(86400 // interval_seconds, 0) AS coverage
FROM stations s JOIN station_settings USING (station_id) CROSS JOIN days
LEFT JOIN got ON got.station_id = s.station_id AND got.date = days.date"""
LOCAL_DAILY_CLIMATE_SQL = f"""
WITH o AS {_TYPED},
r AS (SELECT s.station_id, z.timezone AS tz, o.ts, o.temperature, CAST(timezone(z.timezone, timezone('UTC', o.ts)) AS DATE) AS local_date
      FROM o JOIN stations s ON {_AT_PLACE} JOIN station_settings z ON z.station_id = s.station_id WHERE ts IS NOT NULL),
x AS (SELECT station_id, local_date, max(temperature) AS high, min(temperature) AS low FROM r GROUP BY ALL)
SELECT r.station_id, r.local_date, timezone('UTC', timezone(any_value(tz), CAST(r.local_date AS TIMESTAMP))) AS day_start,
  date_diff('minute', timezone(any_value(tz), CAST(r.local_date AS TIMESTAMP)), timezone(any_value(tz), r.local_date + INTERVAL 1 DAY)) / 60 AS day_hours,
  count(*) AS record_count, any_value(high) AS high, min(ts) FILTER (temperature = high) AS high_at,
  any_value(low) AS low, min(ts) FILTER (temperature = low) AS low_at, {_mean('temperature')} AS avg_temperature
FROM r JOIN x ON r.station_id = x.station_id AND r.local_date = x.local_date GROUP BY r.station_id, r.local_date"""
RAINFALL_TOTALS_SQL = f"""
WITH h AS (SELECT city, latitude, longitude, date_trunc('hour', ts) AS hour,
             max((ts, rainfall)) FILTER (rainfall IS NOT NULL) AS rain, max((ts, snowfall)) FILTER (snowfall IS NOT NULL) AS snow
           FROM {_TYPED} WHERE ts IS NOT NULL AND city IS NOT NULL GROUP BY ALL)
SELECT city, latitude, longitude, CAST(hour AS DATE) AS date, sum(rain[2]) AS rain_mm, count(rain[2]) AS rain_hours,
  sum(snow[2]) AS snow_mm, count(snow[2]) AS snow_hours
FROM h GROUP BY city, latitude, longitude, CAST(hour AS DATE)"""
CURATED_OBSERVATIONS_SQL = f"""
WITH o AS (SELECT DISTINCT ts, {_FIELDS} FROM {_TYPED}),
s AS (SELECT name, lat, lon, min(station_id) AS station_id FROM stations GROUP BY ALL)
SELECT s.station_id, CAST(ts AS DATE) AS date, ts AS timestamp, {_FIELDS}
FROM o JOIN s ON {_AT_PLACE}
WHERE ts IS NOT NULL AND coalesce(temperature BETWEEN -50 AND 60, true) AND coalesce(humidity BETWEEN 0 AND 100, true)
  AND coalesce(pressure BETWEEN 950 AND 1050, true)"""
ALERT_EPISODES_SQL = f"""
WITH o AS {_TYPED},
b AS (SELECT city, avg(temperature) AS mean_temp, stddev_samp(temperature) AS std_temp FROM o GROUP BY city),
x AS (SELECT city, ts, mean_temp, abs(temperature - mean_temp) AS far FROM o JOIN b USING (city)
      WHERE ts IS NOT NULL AND abs(temperature - mean_temp) > 2 * std_temp),
n AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 6 HOUR THEN 0 ELSE 1 END AS opens FROM x WINDOW w AS (PARTITION BY city ORDER BY ts)),
e AS (SELECT *, sum(opens) OVER (PARTITION BY city ORDER BY ts) AS episode FROM n)
SELECT city, min(ts) AS episode_start, max(ts) AS episode_end, count(*) AS outlier_count, any_value(mean_temp) AS mean_temp, max(far) AS peak_deviation
FROM e GROUP BY city, episode"""
# What stays after refreshes as of 1 March, 1 April and, without any input, 1 June.
SCHEDULED_REFRESH_SQL = f"""
WITH r AS {_RECENT},
b AS (SELECT city, avg(temperature) AS mean_temp, stddev_samp(temperature) AS std_temp FROM r GROUP BY city)
SELECT r.city, count(*) AS record_count, {_mean('temperature')} AS avg_temperature, count(DISTINCT hour(ts)) AS trend_hours,
  count(*) FILTER (abs(temperature - mean_temp) > 2 * std_temp) AS anomaly_count, {AS_OF} AS computation_time
FROM r LEFT JOIN b ON r.city = b.city GROUP BY r.city"""
CURRENT_CONDITIONS_SQL = f"""
SELECT city, latitude, longitude, timestamp, temperature, feels_like, humidity, pressure, wind_speed, weather_main, weather_description
FROM ({DECODE_MESSAGES_SQL}) WHERE city IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, latitude, longitude ORDER BY timestamp DESC, partition DESC, "offset" DESC) = 1"""
REBUILD_DAYS_SQL = f"""
WITH kept AS (SELECT DISTINCT ON (payload_id) * FROM ({_KEPT}) WHERE CAST(timestamp AS DATE) BETWEEN DATE '2025-02-10' AND DATE '2025-02-12'),
new AS (SELECT CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month, CAST(day(timestamp) AS INTEGER) AS day, temperature FROM kept),
rebuilt AS (SELECT * FROM new UNION ALL SELECT year, month, day, temperature FROM observations
  WHERE (year, month, day) NOT IN (SELECT DISTINCT (year, month, day) FROM new))
SELECT year, month, day, count(*) AS row_count, {_mean('temperature')} AS avg_temperature FROM rebuilt GROUP BY year, month, day"""
INGEST_PROGRESS_SQL = f"""
SELECT partition, CAST(broker_time AS DATE) AS date, count(*) AS input_rows, count(*) FILTER (reason IS NULL) AS landed_rows,
  count(*) FILTER (reason IS NOT NULL) AS rejected_rows, max("offset") AS last_offset
FROM {_CHECKED} GROUP BY partition, date"""
DEDUPLICATED_LANDING_SQL = CONTINUOUS_LANDING_SQL.replace("SELECT event_time", "SELECT DISTINCT event_time", 1)
READING_BEFORE_FETCH_SQL = f"""
WITH f AS (SELECT DISTINCT ON (payload_id) payload_id, station_id, timezone('UTC', fetched_at) AS fetched_at, status
  FROM payloads WHERE station_id IN (SELECT station_id FROM stations)),
r AS (SELECT s.station_id, ts, temperature, humidity FROM {_TYPED} o JOIN stations s ON o.city = s.name AND o.latitude = s.lat AND o.longitude = s.lon
  WHERE ts IS NOT NULL QUALIFY row_number() OVER (PARTITION BY s.station_id, ts ORDER BY temperature DESC NULLS LAST, humidity DESC NULLS LAST) = 1)
SELECT f.*, r.ts AS reading_at, r.temperature, r.humidity, (epoch_us(f.fetched_at) - epoch_us(r.ts)) / 1000000.0 AS age_seconds
FROM f ASOF LEFT JOIN r ON f.station_id = r.station_id AND f.fetched_at > r.ts"""
# What two refreshes leave: the last one covers all landed messages from 31 March on.
TOPIC_TO_DASHBOARD_SQL = f"""
WITH r AS (SELECT *, strftime(timestamp, '%H') AS hour FROM ({CONTINUOUS_LANDING_SQL}) WHERE timestamp >= {CUTOFF}),
b AS (SELECT city, avg(temperature) AS mean_temp, stddev_samp(temperature) AS std_temp FROM r GROUP BY city)
SELECT r.city, hour, count(*) AS record_count, {_mean('temperature')} AS avg_temperature, {_mean('humidity')} AS avg_humidity,
  {_mean('wind_speed')} AS avg_wind_speed, count(*) FILTER (abs(temperature - mean_temp) > 2 * std_temp) AS anomaly_count
FROM r LEFT JOIN b ON r.city = b.city GROUP BY r.city, hour"""
# Rows of both deliveries from the day before noon of 31 March on.
INCREMENTAL_REFRESH_SQL = _city_statistics(f"(SELECT * FROM {_TYPED} WHERE ts >= TIMESTAMP '2025-03-30 12:00:00')").replace(
    AS_OF, "TIMESTAMP '2025-03-31 12:00:00'")
COMPLETE_HOURLY_SERIES_SQL = f"""
WITH h AS (SELECT city, latitude, longitude, date_trunc('hour', ts) AS hour, count(*) AS readings, avg(temperature) AS t FROM {_TYPED}
           WHERE city IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL),
n AS (SELECT *, lead(hour) OVER w AS next_hour, lead(t) OVER w AS next_t FROM h WINDOW w AS (PARTITION BY city, latitude, longitude ORDER BY hour)),
g AS (SELECT *, coalesce(date_diff('hour', hour, next_hour), 1) AS apart FROM n),
e AS (SELECT *, unnest(range(apart)) AS step FROM g)
SELECT city, latitude, longitude, hour + step * INTERVAL 1 HOUR AS hour_start, CASE WHEN step = 0 THEN readings ELSE 0 END AS readings,
  CASE WHEN step = 0 THEN t WHEN apart <= 7 THEN t + (next_t - t) * step / apart END AS temperature,
  CASE WHEN step = 0 THEN 'measured' WHEN apart <= 7 THEN 'filled' ELSE 'missing' END AS status
FROM e"""
_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _mended(key: str) -> str:
    """A known key after repair; null if it can't be repaired, or is null or absent."""
    text, kind = f"json_extract_string(j, '$.{key}')", f"json_type(j, '$.{key}')"
    if key in _STRING_KEYS:
        return f"CASE WHEN {kind} = 'VARCHAR' THEN {text} END"
    number = f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND regexp_full_match({text}, '{_NUMBER}') THEN {text} END"
    return f"TRY_CAST(round(TRY_CAST({number} AS DECIMAL(38, 19))) AS BIGINT)" if key in _LONG_KEYS else f"TRY_CAST({number} AS DOUBLE)"


_KEYS = _FIELDS.split(", ")
REPAIRED_MESSAGES_SQL = f"""
WITH r AS (SELECT partition, "offset", event_time AS timestamp, j, {', '.join(f'{_mended(k)} AS {k}' for k in _KEYS)}
           FROM {_CHECKED} WHERE reason = 'bad_field')
SELECT * EXCLUDE (j) FROM r WHERE {' AND '.join(f"({k} IS NOT NULL OR coalesce(json_type(j, '$.{k}'), 'NULL') = 'NULL')" for k in _KEYS)}"""
# Keys with a dot, bracket or quote of their own are not told apart.
SCHEMA_DRIFT_SQL = """
WITH d AS (SELECT 'payloads' AS source, CAST(fetched_at AS DATE) AS date, body AS t FROM (SELECT DISTINCT ON (payload_id) * FROM payloads WHERE status < 400)
  UNION ALL SELECT 'messages', CAST(timestamp AS DATE), TRY(decode(value)) FROM messages),
o AS (SELECT row_number() OVER () AS doc, source, date, CAST(t AS JSON) AS j FROM d WHERE json_valid(t) AND json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT'),
n AS (SELECT DISTINCT doc, source, date, regexp_replace(replace(substr(fullkey, 3), '"', ''), '\\[[0-9]+\\]', '[]', 'g') AS path,
  CASE type WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object'
    WHEN 'DOUBLE' THEN CASE WHEN CAST(atom AS DOUBLE) % 1 = 0 THEN 'integer' ELSE 'decimal' END ELSE 'integer' END AS json_type
  FROM o, json_tree(o.j) WHERE fullkey <> '$')
SELECT source, date, path, json_type, count(*) AS document_count FROM n GROUP BY ALL"""
