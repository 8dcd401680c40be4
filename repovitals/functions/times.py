"""Strict timestamp parsing and date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_PLAIN_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN} {_TIME_PATTERN}\z"
_ISO_LOCAL_PATTERN = rf"{_DATE_PATTERN}[T ]{_TIME_PATTERN}(?:\.\d{{1,6}})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


@dataclass(frozen=True)
class Recency:
    """A lookback window starting ``days`` before ``as_of`` (exclusive), with no upper bound."""

    as_of: date = date(2022, 1, 1)
    days: int = 31

    @property
    def start(self) -> date:
        """The start date of the window, which begins at midnight UTC."""
        return self.as_of - timedelta(days=self.days)

    def covers(self, timestamp: Column) -> Column:
        """Return whether a timestamp falls within the window; null for null input."""
        return timestamp > F.lit(utc_midnight(self.start))


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), timezone.utc)


def plain_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC; null for any other format or an invalid timestamp."""
    return F.when(
        text.rlike(_PLAIN_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")


def iso_time(text: Column) -> Column:
    """Parse ISO 8601 with optional fractional seconds and offset (default UTC); null if invalid."""
    with_offset = F.when(
        text.rlike(rf"{_ISO_LOCAL_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_ISO_LOCAL_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return with_offset.try_cast("timestamp")


def epoch_or_zero(timestamp: Column) -> Column:
    """Return fractional epoch seconds; 0 for null and for timestamps before 1970."""
    return F.greatest(timestamp.cast("double"), F.lit(0.0))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.trunc(utc_day(timestamp), "month")
