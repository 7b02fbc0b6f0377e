"""Trading calendar shared by all exchanges: Monday to Friday, excluding bank holidays."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import date_key, date_literal, is_weekday
from closebell.functions.log_ids import db_extraction_id, file_extraction_id

DAY_COLUMN = "extraction_date"


def date_spine(df: DataFrame, today: date, days_back: int) -> DataFrame:
    """Repeat each row per look-back date, ``lvl`` days before today. Always includes yesterday."""
    day_offsets = F.explode(F.sequence(F.lit(1), F.lit(max(days_back, 1))))
    return df.withColumn("lvl", day_offsets).withColumn(
        DAY_COLUMN, F.date_sub(date_literal(today), "lvl")
    )


def with_holiday_flag(
    df: DataFrame, holidays: DataFrame, date_column: str = DAY_COLUMN
) -> DataFrame:
    """Add ``is_holiday`` for a date column."""
    holiday_flags = _holiday_dates(holidays, date_column).withColumn(
        "is_holiday", F.lit(True)
    )
    return df.join(holiday_flags, date_column, "left").fillna(False, ["is_holiday"])


def filter_weekdays(df: DataFrame, date_column: str = DAY_COLUMN) -> DataFrame:
    return df.filter(is_weekday(F.col(date_column)))


def exclude_holidays(
    df: DataFrame,
    holidays: DataFrame,
    date_column: str = DAY_COLUMN,
    strict: bool = False,
) -> DataFrame:
    """Drop rows whose date is a holiday.

    Null holiday dates are ignored by default. With ``strict``, SQL ``NOT IN`` semantics apply, so
    a null holiday date filters out every row.
    """
    if strict:
        return df.filter(
            ~F.col(date_column).isin(holidays.select(F.to_date("se_bank_holiday")))
        )
    return df.join(_holiday_dates(holidays, date_column), date_column, "left_anti")


def filter_trading_days(
    df: DataFrame, holidays: DataFrame, date_column: str = DAY_COLUMN
) -> DataFrame:
    return exclude_holidays(filter_weekdays(df, date_column), holidays, date_column)


def build_exchange_days(
    exchanges: DataFrame,
    holidays: DataFrame,
    today: date,
    days_back: int,
    *extra_columns: str
) -> DataFrame:
    """Return each exchange's trading days in the look-back window, with their log ids."""
    trading_days = filter_trading_days(
        date_spine(exchanges, today, days_back), holidays
    )
    return with_log_id(trading_days, *extra_columns)


def build_exchange_days_for_today(
    exchanges: DataFrame, holidays: DataFrame, today: date
) -> DataFrame:
    """Return today's row and log id for each exchange, or no rows on a non-trading day."""
    return with_log_id(
        filter_trading_days(
            exchanges.withColumn(DAY_COLUMN, date_literal(today)), holidays
        )
    )


def with_log_id(days: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``se``, ``extraction_date`` and any extra columns, and add ``file_extraction_id``."""
    log_id = file_extraction_id(date_key(F.col(DAY_COLUMN)), F.col("se"))
    return days.select(
        "se", DAY_COLUMN, *extra_columns, log_id.alias("file_extraction_id")
    )


def trading_calendar(
    exchanges: DataFrame, holidays: DataFrame, today: date, days_back: int
) -> DataFrame:
    """Return one row per exchange and calendar day in the look-back window, with both log ids."""
    days = with_log_id(date_spine(exchanges, today, days_back), "lvl")
    return with_holiday_flag(days, holidays).select(
        "se",
        "lvl",
        DAY_COLUMN,
        F.dayofweek(DAY_COLUMN).alias("day_of_week"),
        "is_holiday",
        (is_weekday(F.col(DAY_COLUMN)) & ~F.col("is_holiday")).alias("is_trading_day"),
        "file_extraction_id",
        db_extraction_id(F.col(DAY_COLUMN)).alias("db_extraction_id"),
    )


def _holiday_dates(holidays: DataFrame, date_column: str) -> DataFrame:
    dates = (
        holidays.select(F.to_date("se_bank_holiday").alias(date_column))
        .dropna()
        .distinct()
    )
    # Safe to broadcast: at most one row per calendar date, however large the holiday table is.
    return F.broadcast(dates)
