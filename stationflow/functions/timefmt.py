"""Instants: ISO-8601 parsing, UTC calendar parts, partition keys and cutoffs.

Parsing does not depend on the session time zone: text without an offset is
read as UTC. Calendar parts (hour, date) are taken in the session time zone,
which the jobs set to UTC (see ``stationflow.session.ensure_utc``).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time; seconds, their fraction and the offset are optional.
OFFSET = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)"
ISO_INSTANT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?" + OFFSET + r"?\z"
HAS_OFFSET = OFFSET + r"\z"

# Written form of an instant: six fraction digits, no offset (UTC).
ISO_MICROS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text) -> Column:
    """ISO-8601 text to TIMESTAMP; no offset means UTC; anything else is null."""
    t = _col(text)
    # Spark wants seconds before an offset.
    full = F.when(F.substring(t, 17, 1) == ":", t).otherwise(F.concat(F.substring(t, 1, 16), F.lit(":00"), F.substr(t, F.lit(17))))
    zoned = F.when(t.rlike(HAS_OFFSET), full).otherwise(F.concat(full, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT), F.try_to_timestamp(zoned))


def iso_text(ts) -> Column:
    """TIMESTAMP to ISO text with microseconds and no offset."""
    return F.date_format(_col(ts), ISO_MICROS_PATTERN)


def hour_of_day(ts) -> Column:
    """Two-digit hour, '00' to '23'."""
    return F.date_format(_col(ts), "HH")


def utc_date(ts) -> Column:
    return F.to_date(_col(ts))


def hour_start(ts) -> Column:
    """The instant truncated to its whole hour (epoch arithmetic, zone-free)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def date_parts(ts) -> list[Column]:
    """year, month, day of the instant's calendar date."""
    d = utc_date(ts)
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")]


def partition_path(ts, root: str = "raw") -> Column:
    """The raw-table file of an instant: root/year=YYYY/month=MM/day=DD/weather_HH00.jsonl."""
    t = _col(ts)
    path = F.format_string(
        f"{root}/year=%s/month=%s/day=%s/weather_%s00.jsonl",
        F.date_format(t, "yyyy"), F.date_format(t, "MM"), F.date_format(t, "dd"), F.date_format(t, "HH"),
    )
    return F.when(t.isNotNull(), path)


def days_since(ts, origin: datetime) -> Column:
    """Days from ``origin`` to the instant, with fraction."""
    return (F.unix_micros(_col(ts)) - F.lit(to_micros(origin))) / F.lit(86_400_000_000.0)


def as_utc(instant: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text (naive means UTC)."""
    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        return instant.replace(tzinfo=timezone.utc)
    return instant.astimezone(timezone.utc)


def to_micros(instant: datetime | str) -> int:
    i = as_utc(instant)
    delta = i - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant_lit(instant: datetime | str) -> Column:
    """A TIMESTAMP literal that is the same instant whatever the session zone."""
    return F.timestamp_micros(F.lit(to_micros(instant)))


def lookback_cutoff(as_of: datetime | str, window: timedelta = timedelta(days=1)) -> datetime:
    return as_utc(as_of) - window


def date_on_or_after(year: Column, month: Column, day: Column, first: date) -> Column:
    """(year, month, day) >= first, written on the columns so it prunes partitions."""
    y, m, d = first.year, first.month, first.day
    return (year > y) | ((year == y) & (month > m)) | ((year == y) & (month == m) & (day >= d))


def date_before(year: Column, month: Column, day: Column, first: date) -> Column:
    return ~date_on_or_after(year, month, day, first)


def iso_text_lower_bound(cutoff: datetime) -> str:
    """A text bound: every ISO string whose instant is >= cutoff sorts at or above it.

    Offsets shift the local date by at most one day, so the date one day
    before the cutoff is a safe prefix. It lets Parquet skip row groups on
    the stored timestamp text; the exact test on the parsed instant follows.
    """
    return (as_utc(cutoff) - timedelta(days=1)).strftime("%Y-%m-%d")
