"""Performance metrics per listing: returns, volatility, OHLCV bars and maximum drawdown."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.prices import ratio_sort_key, relative_change
from closebell.operators.series import (
    listing_date_window,
    daily_returns,
    listing_quotes,
    listing_series,
)
from closebell.operators.trailing import so_far
from closebell.tables import LISTING, QUOTE_KEY

TRADING_DAYS_PER_YEAR = 252


def returns_and_volatility(history: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute each listing's daily returns and their annualised rolling standard deviation."""
    rolling_stddev = F.stddev_samp("daily_return").over(
        listing_date_window().rowsBetween(1 - window_size, 0)
    )
    annualised_volatility = rolling_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)
    has_full_window = F.row_number().over(listing_date_window()) >= window_size
    return daily_returns(history).select(
        *QUOTE_KEY,
        "close",
        "prev_close",
        F.datediff("eod_date", "prev_date").alias("gap_days"),
        "daily_return",
        F.when(has_full_window, annualised_volatility).alias(
            f"volatility_{window_size}"
        ),
    )


def period_bars(
    history: DataFrame, grains: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Aggregate quotes into OHLCV bars for every grain, using a single shuffle."""

    def date_if_not_null(price_col: str) -> Column:
        return F.when(F.col(price_col).isNotNull(), F.col("eod_date"))

    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("eod_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        listing_quotes(history)
        .select("*", F.inline(F.array(*periods)))
        .groupBy(*LISTING, "grain", "period_start")
        .agg(
            F.min_by("open", date_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", date_if_not_null("close")).alias("close"),
            F.try_sum("volume").alias("volume"),
            F.count("*").alias("quoted_days"),
        )
    )


def max_drawdown(history: DataFrame) -> DataFrame:
    """Return each listing's maximum drawdown (the earliest if tied) and its recovery date."""
    close = F.col("close")
    day = F.col("eod_date")
    peak = F.col("peak")
    worst_drawdown = F.col("worst")
    drawdown = F.when(
        close < peak, F.struct(ratio_sort_key(close, peak), day, close, peak)
    )
    is_at_or_above_peak = close >= worst_drawdown["peak"]
    listings = (
        listing_series(history)
        .withColumn("peak", F.max(close).over(so_far(listing_date_window())))
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy(*LISTING)))
        .filter(is_at_or_above_peak)
        .groupBy(*LISTING, "worst")
        .agg(
            F.min(day).alias("peak_date"),
            F.min(F.when(day > worst_drawdown["eod_date"], day)).alias("recovery_date"),
        )
    )
    return listings.select(
        *LISTING,
        (-relative_change(worst_drawdown["close"], worst_drawdown["peak"])).alias(
            "max_drawdown"
        ),
        "peak_date",
        worst_drawdown["peak"].alias("peak_close"),
        worst_drawdown["eod_date"].alias("trough_date"),
        worst_drawdown["close"].alias("trough_close"),
        "recovery_date",
    )
