"""Helpers for timestamps, UTC dates, date keys and date partition paths."""

from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_STRICT_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_LENIENT_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](?<fraction>\d+))?)?)?"
    r"(?<zone>Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input.

    Short forms are expanded first because Spark's cast would parse them in the session time zone.
    """
    expanded = F.regexp_replace(
        text, _LENIENT_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.${fraction}0${zone}"
    )
    expanded = F.regexp_replace(expanded, r"(?<=[T:])(?=[:.])", "00")
    expanded = F.regexp_replace(expanded, r"(\.\d+)\z", "$1Z")
    normalized = F.when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text).when(
        text.rlike(_LENIENT_TIMESTAMP_PATTERN), expanded
    )
    return normalized.try_cast("timestamp")


def time_bucket(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    width = F.lit(bucket_micros)
    return F.call_function("div", epoch_micros - F.pmod(epoch_micros, width), width)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, MICROS_PER_DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def date_key(day: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return F.year(day).cast("long") * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def date_from_key(key: Column) -> Column:
    return F.make_date(F.floor(key / 10_000), F.floor(key / 100) % 100, key % 100)


def calendar_attributes(day: Column) -> list[Column]:
    """Return the date dimension columns. ``week`` is the ISO week; ``year`` is the calendar year."""
    return [
        date_key(day).alias("date_key"),
        day.alias("full_date"),
        F.year(day).cast("long").alias("year"),
        F.quarter(day).cast("long").alias("quarter"),
        F.month(day).cast("long").alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.weekofyear(day).cast("long").alias("week"),
        F.dayofmonth(day).cast("long").alias("day"),
        F.date_format(day, "EEEE").alias("day_name"),
        (F.weekday(day) >= 5).alias("is_weekend"),
    ]


def date_partition_path(day: Column) -> Column:
    """Format a date as a YYYY/MM/DD partition path."""
    return F.translate(day.cast("string"), "-", "/")


def day_of_object_key(key: Column | str) -> Column:
    """Parse the date from an object key's YYYY/MM/DD/ prefix. Return null for any other key."""
    prefix = F.regexp_extract(key, r"\A((?!0000)\d{4}/\d\d/\d\d)/", 1)
    return F.translate(prefix, "/", "-").try_cast("date")


def day_literals(days: Iterable[date]) -> list[Column]:
    return [F.expr(f"DATE'{day.isoformat()}'") for day in sorted(set(days))]


def key_of_day(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def covering_date_range(days: Collection[date]) -> list[date]:
    """Return every date from the earliest to the latest of ``days``, inclusive."""
    return date_range(min(days), max(days)) if days else []
