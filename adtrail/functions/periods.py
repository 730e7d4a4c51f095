"""Report periods: inclusive local dates in a business time zone.

A time is in the period when its local date lies in [since, until]. The
filter is emitted as a half-open range on the raw UTC instant, from the local
midnights converted to UTC, so it reaches the Parquet scan as plain bounds
(a zone-shifted column would push down only IS NOT NULL).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_TZ = "Asia/Ho_Chi_Minh"
EARLIEST, LATEST = dt.date(1900, 1, 1), dt.date(9999, 12, 30)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Period:
    since: dt.date
    until: dt.date
    tz: str = REPORT_TZ

    @classmethod
    def from_bounds(cls, since: dt.date | str | None, until: dt.date | str | None) -> "Period | None":
        """The period between two bounds, either of which may be left open; None for no bound."""
        if since is None and until is None:
            return None
        return cls.of(since or EARLIEST, until or LATEST)

    @classmethod
    def of(cls, since: dt.date | str, until: dt.date | str, tz: str = REPORT_TZ) -> "Period":
        return cls(as_date(since), as_date(until), tz)

    def bounds(self) -> tuple[dt.datetime, dt.datetime]:
        """UTC instants [start, end) covering the local dates since..until."""
        zone = ZoneInfo(self.tz)
        start = dt.datetime.combine(self.since, dt.time(), zone).astimezone(dt.timezone.utc)
        end = dt.datetime.combine(self.until + dt.timedelta(days=1), dt.time(), zone).astimezone(dt.timezone.utc)
        return start, end

    def contains(self, ts: str | Column) -> Column:
        """True when the instant's local date is in the period; NULL times give NULL."""
        col = F.col(ts) if isinstance(ts, str) else ts
        start, end = self.bounds()
        return (col >= F.lit(start)) & (col < F.lit(end))

    def contains_date(self, day: str | Column) -> Column:
        """For stored dates compared as given, with no zone shift."""
        col = F.col(day) if isinstance(day, str) else day
        return col.between(F.lit(self.since), F.lit(self.until))


def local_day(ts: str | Column, tz: str = "UTC") -> Column:
    """The calendar date of a UTC instant in time zone `tz`."""
    col = F.col(ts) if isinstance(ts, str) else ts
    shifted = col if tz == "UTC" else F.from_utc_timestamp(col, tz)
    # Days are counted from the epoch, since a cast to date would use the session's time zone.
    return F.date_from_unix_date(F.floor(F.unix_seconds(shifted) / 86_400).cast("int"))


def utc_time(text: Column) -> Column:
    """An ISO-8601 text as an instant; without an offset it is in UTC whatever the session's time zone."""
    full = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(text, F.lit("T00:00:00Z"))).when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}[T ][\d:.]+$"), F.concat(text, F.lit("Z"))
    )
    return F.coalesce(full, text).try_cast("timestamp")
