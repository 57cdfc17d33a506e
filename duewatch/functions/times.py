"""UTC time arithmetic that doesn't depend on the session's time zone."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from duewatch.functions.numbers import ceil_div, floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

ZONED_ISO_8601 = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to epoch microseconds."""
    delta = value if isinstance(value, timedelta) else as_utc(value) - EPOCH
    return delta // timedelta(microseconds=1)


def to_millis(value: datetime | timedelta) -> int:
    """Convert a duration to milliseconds, or a datetime to epoch milliseconds, rounding down."""
    return to_micros(value) // 1000


def from_millis(epoch_ms: int) -> datetime:
    """Convert epoch milliseconds to a UTC datetime, clamped to years 1 to 9999."""
    return EPOCH + timedelta(
        milliseconds=min(
            max(epoch_ms, to_millis(datetime.min)), to_millis(datetime.max)
        )
    )


def start_of_day(dt: datetime) -> datetime:
    """Truncate a datetime to the start of its UTC day."""
    return as_utc(dt).replace(hour=0, minute=0, second=0, microsecond=0)


def instant(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(dt)))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration. Adding an interval would be affected by DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), to_micros(DAY)).cast("int")
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(utc_date(timestamp), "month")


def first_of_month(dt: datetime) -> date:
    return as_utc(dt).date().replace(day=1)


def parse_zoned_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp ending in `Z` or an offset, truncated to microseconds. Return null otherwise."""
    has_seconds = F.substring(text, 17, 1) == ":"
    with_seconds = F.when(has_seconds, text).otherwise(
        F.overlay(text, F.lit(":00"), 17, 0)
    )
    return F.when(text.rlike(ZONED_ISO_8601), with_seconds.try_cast("timestamp"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert decimal epoch seconds to a timestamp, truncated to microseconds. Return null outside years 1 to 9999."""
    in_range = seconds.between(
        to_micros(datetime.min) // 1_000_000, to_micros(datetime.max) // 1_000_000
    )
    return F.when(in_range, F.timestamp_seconds(F.floor(seconds, 6)))


def format_epoch_seconds(timestamp: Column | str) -> Column:
    """Format a timestamp as epoch seconds in plain notation with nine decimal places."""
    seconds = F.unix_micros(timestamp) * F.lit(Decimal("0.000001"))
    return F.concat(seconds.cast("string"), F.lit("000"))


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC without a zone suffix, e.g. `2024-03-06 00:00:35.877083`."""
    second_of_day = floor_div(
        F.pmod(F.unix_micros(timestamp), to_micros(DAY)), 1_000_000
    )
    time_parts = [
        floor_div(second_of_day, 3600),
        floor_div(second_of_day % 3600, 60),
        second_of_day % 60,
    ]
    micros = F.pmod(F.unix_micros(timestamp), 1_000_000)
    return F.concat(
        utc_date(timestamp).cast("string"),
        F.format_string(" %02d:%02d:%02d.%06d", *time_parts, micros),
    )


@dataclass(frozen=True)
class TimeGrid:
    """Evenly spaced timestamps from `first` to `last`. A slot is a zero-based index into the grid.

    Grid-based reports first aggregate their input to one row per key and slot, so the row count per key is
    bounded by the date range, even for hot keys.
    """

    first: datetime
    last: datetime
    step: timedelta = DAY

    def __post_init__(self) -> None:
        if self.step <= timedelta(0) or to_micros(self.last) < to_micros(self.first):
            raise ValueError(
                f"No instants lie from {self.first} to {self.last} in steps of {self.step}"
            )

    @property
    def size(self) -> int:
        return (to_micros(self.last) - to_micros(self.first)) // to_micros(
            self.step
        ) + 1

    @property
    def end(self) -> datetime:
        """The last timestamp on the grid, which is `last` unless that falls between two steps."""
        return as_utc(self.first) + (self.size - 1) * self.step

    @property
    def epoch_days(self) -> range:
        return range((as_utc(self.first) - EPOCH).days, (self.end - EPOCH).days + 1)

    def slot_from(self, timestamp: Column | str) -> Column:
        """Return the first slot at or after `timestamp`. The result may fall outside the grid on either side."""
        return ceil_div(
            F.unix_micros(timestamp) - to_micros(self.first), to_micros(self.step)
        )

    def slot_after(self, timestamp: Column | str) -> Column:
        """Return the first slot strictly after `timestamp`."""
        return (
            floor_div(
                F.unix_micros(timestamp) - to_micros(self.first), to_micros(self.step)
            )
            + 1
        )

    def time_of(self, slot: Column) -> Column:
        return F.timestamp_micros(
            slot.cast("long") * to_micros(self.step) + to_micros(self.first)
        )

    def each_slot(self) -> Column:
        """Return a generator column that explodes each row into one row per slot."""
        return F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(self.size - 1).cast("long"))
        )


def build_daily_grids(
    epoch_days: Iterable[int], max_gap: timedelta = DAY
) -> list[TimeGrid]:
    """Group epoch days into sorted, midnight-aligned daily grids. Days at most `max_gap` apart share a grid."""
    grids: list[TimeGrid] = []
    for midnight in (EPOCH + day * DAY for day in sorted(epoch_days)):
        first = (
            grids.pop().first
            if grids and midnight - grids[-1].last <= max_gap
            else midnight
        )
        grids.append(TimeGrid(first, midnight))
    return grids
