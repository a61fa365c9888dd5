"""Helpers for mixed-unit epoch timestamps, exchange local time and trading sessions.

Local time is represented as a date plus ``clock_ms``, the milliseconds since local midnight, so session filters
and time bucketing need only integer arithmetic.
"""

from dataclasses import dataclass
from collections.abc import Collection
from datetime import date, datetime, time, timedelta
from functools import reduce
from operator import or_
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from volmill.functions import ColumnOrName, to_column

EXCHANGE_ZONE = "America/New_York"
MINUTE_MS = 60_000
DAY_MS = 86_400_000

# Ticks per second of each epoch unit. Present-day epochs in these units have 10, 13, 16 and 19 digits.
TICKS_PER_SECOND = {"s": 1, "ms": 10**3, "us": 10**6, "ns": 10**9}
# Valid range of bar timestamps, in epoch milliseconds: 2000-01-01 to 2100-01-01.
EARLIEST_MS = 946_684_800_000
LATEST_MS = 4_102_444_800_000
# Epochs have had those digit counts since 2001-09-09.
EARLIEST_DETECTABLE_MS = 10**12


def int_div(value: ColumnOrName, divisor: int) -> Column:
    """Return the integer quotient. ``/`` casts to double, which loses precision on a nanosecond epoch."""
    return F.call_function("div", to_column(value), F.lit(divisor))


def _epoch_in_range(epoch: Column, unit: str, start_ms: int, end_ms: int) -> Column:
    ticks = TICKS_PER_SECOND[unit]
    return epoch.between(
        start_ms * ticks // 1000, ((min(end_ms, LATEST_MS) + 1) * ticks - 1) // 1000
    )


def _to_millis(epoch: Column, unit: str) -> Column:
    ticks = TICKS_PER_SECOND[unit]
    return int_div(epoch, ticks // 1000) if ticks > 1000 else epoch * (1000 // ticks)


def epoch_millis(epoch: ColumnOrName, unit: str | None = None) -> Column:
    """Convert an epoch to whole milliseconds, or null if out of range. ``unit`` is inferred from digit count if omitted."""
    if unit is not None and unit not in TICKS_PER_SECOND:
        raise ValueError(
            f"Unknown epoch unit {unit!r}; use one of {', '.join(TICKS_PER_SECOND)}"
        )
    units, earliest_ms = (
        ([unit], EARLIEST_MS) if unit else (TICKS_PER_SECOND, EARLIEST_DETECTABLE_MS)
    )
    epoch = to_column(epoch).cast("bigint")
    first, *rest = [
        (_epoch_in_range(epoch, u, earliest_ms, LATEST_MS), _to_millis(epoch, u))
        for u in units
    ]
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first))


def epoch_near_dates(epoch: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Return whether a raw epoch, in any unit, is within one day of the date range.

    The predicate compares the stored value, so Parquet statistics can be used to skip files for other dates.
    """
    origin = date(1970, 1, 1)
    bounds_ms = ((start_date - origin).days - 1) * DAY_MS, (
        (end_date - origin).days + 2
    ) * DAY_MS
    return reduce(
        or_,
        (
            _epoch_in_range(to_column(epoch), unit, *bounds_ms)
            for unit in TICKS_PER_SECOND
        ),
    )


def epoch_outside_dates(
    epoch_col: str, dates: Collection[date], zone: str = EXCHANGE_ZONE
) -> Column:
    """Return whether the raw epoch in ``epoch_col``, in any unit, falls outside all the given local dates.

    The predicate is a binary search tree of comparisons on the stored value. Parquet statistics can therefore be used
    to skip files for those dates, and even decades of dates need only about a dozen steps per row.
    """
    boundary_dates = set(dates) ^ {day + timedelta(1) for day in dates}
    midnights = [
        int(datetime.combine(day, time(), ZoneInfo(zone)).timestamp())
        for day in boundary_dates
    ]
    bounds = sorted(
        seconds * ticks for seconds in midnights for ticks in TICKS_PER_SECOND.values()
    )

    def build_predicate(low: int, high: int) -> str:
        if low == high:
            return str(low % 2 == 0)
        mid = (low + high) // 2
        left = build_predicate(low, mid)
        right = build_predicate(mid + 1, high)
        return f"({epoch_col} < {bounds[mid]} AND {left} OR {epoch_col} >= {bounds[mid]} AND {right})"

    return F.expr(build_predicate(0, len(bounds)))


def local_millis(epoch_ms: ColumnOrName, zone: str = EXCHANGE_ZONE) -> Column:
    """Return the wall-clock time in ``zone`` as milliseconds since local 1970-01-01 00:00."""
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(epoch_ms), zone))


def millis_to_date(millis: ColumnOrName) -> Column:
    """Convert milliseconds since 1970-01-01 00:00 to a date."""
    return F.date_from_unix_date(F.floor(to_column(millis) / DAY_MS).cast("int"))


def to_local_timestamp(day: ColumnOrName, clock_ms: ColumnOrName) -> Column:
    """Combine a date and a time of day into a ``timestamp_ntz``."""
    return to_column(day).cast("timestamp_ntz") + F.expr(
        "INTERVAL '0.001' SECOND"
    ) * to_column(clock_ms)


def bucket_start(
    clock_ms: ColumnOrName, minutes: Column | int, anchor_ms: Column | int
) -> Column:
    """Floor ``clock_ms`` to the start of its bucket. Buckets are ``minutes`` long and aligned to ``anchor_ms``."""
    clock_ms = to_column(clock_ms)
    return clock_ms - F.pmod(clock_ms - anchor_ms, F.lit(minutes) * MINUTE_MS)


def time_of_day_ms(hour: int, minute: int) -> int:
    """Convert a time of day to milliseconds since midnight."""
    return (hour * 60 + minute) * MINUTE_MS


@dataclass(frozen=True)
class Session:
    """A trading session in local time, with inclusive bounds and an anchor time for bucket alignment."""

    start_ms: int
    end_ms: int
    anchor_ms: int = 0

    def contains(self, clock_ms: ColumnOrName = "clock_ms") -> Column:
        """Return whether a time of day is within the session.

        ``clock_ms`` is referenced only once, because Spark inlines the time zone conversion at each use in a filter.
        """
        return (
            F.pmod(to_column(clock_ms) - self.start_ms, DAY_MS)
            <= self.end_ms - self.start_ms
        )


# Bars are labelled by start time, so the 09:29 bar ends at the market open and the 15:59 bar at the close.
ANCHORED_SESSION = Session(
    time_of_day_ms(9, 29), time_of_day_ms(15, 59), anchor_ms=time_of_day_ms(9, 29)
)
CLOCK_SESSION = Session(time_of_day_ms(9, 30), time_of_day_ms(16, 0))
CLOCK_SESSION_WITH_CLOSE = Session(time_of_day_ms(9, 30), time_of_day_ms(16, 1) - 1)
REGULAR_HOURS = Session(
    time_of_day_ms(9, 30), time_of_day_ms(16, 0) - 1, anchor_ms=time_of_day_ms(9, 30)
)
