"""Time ranges and time buckets.

All calculations use UTC regardless of the session time zone, and "now" is always passed as an
argument, so that reports are reproducible.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from dateutil.relativedelta import relativedelta
from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    trunc,
    unix_micros,
    unix_seconds,
)

from ledgerlight.functions.columns import ColumnOrName
from ledgerlight.functions.predicates import in_range

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
MONTH = relativedelta(months=1)
YEAR = relativedelta(years=1)

Duration = timedelta | relativedelta

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_CALENDAR_UNITS = {"day": DAY, "week": WEEK, "month": MONTH, "year": YEAR}


def utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO 8601 string to UTC. Naive values are assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


@dataclass(frozen=True)
class Period:
    """A time range that includes its start and, by default, its end. Either may be unbounded."""

    start: datetime | None = None
    end: datetime | None = None
    include_end: bool = True

    def __post_init__(self) -> None:
        for bound in ("start", "end"):
            if getattr(self, bound) is not None:
                object.__setattr__(self, bound, utc(getattr(self, bound)))
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"The period starts at {self.start}, after its end at {self.end}."
            )

    def __str__(self) -> str:
        start, end = (
            bound.isoformat() if bound else ".." for bound in (self.start, self.end)
        )
        return f"[{start}, {end}{']' if self.include_end else ')'}"

    @classmethod
    def last(cls, duration: Duration, now: datetime) -> Period:
        """Return the period of the given duration that ends at ``now``."""
        return cls(utc(now) - duration, now)

    @classmethod
    def since_start_of(cls, unit: str, now: datetime, back: int = 0) -> Period:
        """Return the period since the start of the day, week, month or year ``back`` units ago."""
        if unit not in _CALENDAR_UNITS:
            raise ValueError(
                f"Unknown unit {unit!r}; use one of {', '.join(_CALENDAR_UNITS)}."
            )
        reference_time = utc(now) - back * _CALENDAR_UNITS[unit]
        midnight = reference_time.replace(hour=0, minute=0, second=0, microsecond=0)
        start_by_unit = {
            "day": midnight,
            "week": midnight - midnight.weekday() * DAY,
            "month": midnight.replace(day=1),
            "year": midnight.replace(month=1, day=1),
        }
        return cls(start_by_unit[unit], now)

    @property
    def length(self) -> timedelta:
        """The duration from start to end."""
        start, end = self.bounds()
        return end - start

    def bounds(self) -> tuple[datetime, datetime]:
        """Return the start and end, raising ``ValueError`` if the period is unbounded."""
        if self.start is None or self.end is None:
            raise ValueError("This needs a period with both a start and an end.")
        return self.start, self.end

    def preceding(self) -> Period:
        """Return the period of equal length that ends just before this one starts."""
        start, _ = self.bounds()
        return Period(start - self.length, start, include_end=False)

    def bucket_numbers(self, width: timedelta) -> range:
        """Return the epoch-based indices of overlapping buckets, treating the end as exclusive."""
        start, end = self.bounds()
        return range((start - EPOCH) // width, (end - MICROSECOND - EPOCH) // width + 1)

    def covers(self, ts: ColumnOrName = "ts") -> Column:
        """Test whether a timestamp is within the period. Only ``ALL_TIME`` matches nulls."""
        upper_bound = {"lte" if self.include_end else "lt": self.end}
        return in_range(ts, gte=self.start, **upper_bound)


ALL_TIME = Period()


def bucket_start(ts: ColumnOrName, width: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned bucket."""
    if width <= timedelta(0):
        raise ValueError("A time bucket needs a positive width.")
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, width // MICROSECOND))


def utc_date(ts: ColumnOrName, unit: str = "day") -> Column:
    """Truncate a timestamp to the first date of its UTC day, week (from Monday), month or year."""
    if unit not in _CALENDAR_UNITS:
        raise ValueError(
            f"Unknown unit {unit!r}; use one of {', '.join(_CALENDAR_UNITS)}."
        )
    day = date_from_unix_date(floor(unix_seconds(ts) / (DAY / SECOND)).cast("int"))
    return day if unit == "day" else trunc(day, unit)


def elapsed_time(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta = SECOND
) -> Column:
    """Return the signed, fractional duration from start to end in the given unit."""
    return (unix_micros(end) - unix_micros(start)) / (unit / MICROSECOND)


def format_iso_millis(ts: ColumnOrName) -> Column:
    """Format a timestamp as a UTC ISO 8601 string, such as ``2024-01-05T09:30:00.000Z``."""
    # date_format always uses the session time zone, whereas to_csv accepts a timeZone option.
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}
    return to_csv(struct(ts), options)
