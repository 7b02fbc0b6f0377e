"""Date and market time helpers. All expressions are independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebell.settings import CLOSING_HOUR, MARKET_TIMEZONE

_DATE_KEY_PATTERN = r"^(?!0000)[0-9]{8}\z"
_DAY_MS = 86_400_000


def market_now() -> datetime:
    """Return the current market time as a naive datetime. Jobs read it once and pass it along."""
    return datetime.now(ZoneInfo(MARKET_TIMEZONE)).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def look_back_start(today: date, days_back: int) -> date:
    """Return the first day of the look-back window, which always includes yesterday."""
    return today - timedelta(days=max(days_back, 1))


def with_days_before(dates: Collection[date], days_back: int) -> list[date]:
    """Return the given dates and the ``days_back`` days before each, sorted and deduplicated."""
    ordinals = {
        day.toordinal() - offset for day in dates for offset in range(days_back + 1)
    }
    return [date.fromordinal(ordinal) for ordinal in sorted(ordinals) if ordinal > 0]


def is_date_in(column: str, dates: Collection[date | str]) -> Column:
    """Build an ``IN`` filter on a date column, in a form that supports predicate pushdown."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(dates))
    return F.expr(f"{column} IN ({literals})") if dates else F.lit(False)


def is_date_key_in(column: str, dates: Collection[date]) -> Column:
    """Build an ``IN`` filter on a ``yyyyMMdd`` column, in a form that supports predicate pushdown."""
    literals = ", ".join(f"'{day}'".replace("-", "") for day in sorted(dates))
    return F.expr(f"{column} IN ({literals})") if dates else F.lit(False)


def date_key(day: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return F.replace(day.cast("string"), F.lit("-"))


def parse_date_key(key: Column) -> Column:
    """Parse a ``yyyyMMdd`` string as a date, returning null for invalid input."""
    iso_date = F.concat_ws("-", key.substr(1, 4), key.substr(5, 2), key.substr(7, 2))
    return F.when(key.rlike(_DATE_KEY_PATTERN), iso_date.try_cast("date"))


def is_weekday(day: Column) -> Column:
    return F.weekday(day) < 5


def closing_time(day: Column) -> Column:
    """Return the local market close timestamp for a date."""
    return day.cast("timestamp_ntz") + F.expr(f"INTERVAL {CLOSING_HOUR} HOURS")


def next_timestamp(timestamp: Column) -> Column:
    """Add one microsecond, Spark's smallest timestamp increment."""
    return timestamp + F.expr("INTERVAL 1 MICROSECOND")


def exchange_local_time(epoch_ms: Column, timezone: str = MARKET_TIMEZONE) -> Column:
    """Convert epoch milliseconds to local time in a time zone, accounting for daylight saving."""
    utc_timestamp = (
        timestamp_ntz_literal(datetime(1970, 1, 1))
        + F.expr("INTERVAL 1 MILLISECOND") * epoch_ms
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc_timestamp)


def utc_day(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_ms / _DAY_MS).cast("int"))


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))
