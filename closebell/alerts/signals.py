"""Technical signals computed from each listing's recent prices and volumes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.numbers import PRICE
from closebell.operators.series import (
    listing_date_window,
    listing_quotes,
    listing_series,
    collect_series_arrays,
)
from closebell.operators.trailing import (
    MergeableAggregate,
    last_n_total,
    so_far,
    with_trailing_days,
)
from closebell.tables import LISTING, QUOTE_KEY

_STOP_ALERTS_TYPE = (
    f"array<struct<eod_date date, close {PRICE}, peak_close {PRICE}, peak_date date>>"
)


def average_cross_alerts(
    history: DataFrame, fast: int = 20, slow: int = 50
) -> DataFrame:
    """Find crossovers, where the fast moving average starts or stops being above the slow one."""
    fast_sum = F.col("fast_sum")
    slow_sum = F.col("slow_sum")
    is_fast_above = F.col("is_high")
    return (
        listing_series(history)
        .withColumn("total", F.sum("close").over(so_far(listing_date_window())))
        .withColumn("quote_no", F.row_number().over(listing_date_window()))
        .withColumn(
            "fast_sum", last_n_total(F.col("total"), fast, listing_date_window())
        )
        .withColumn(
            "slow_sum", last_n_total(F.col("total"), slow, listing_date_window())
        )
        .filter(F.col("quote_no") >= slow)
        .withColumn("is_high", fast_sum * slow > slow_sum * fast)
        .withColumn("was_high", F.lag(is_fast_above).over(listing_date_window()))
        .filter(is_fast_above != F.col("was_high"))
        .select(
            *QUOTE_KEY,
            F.when(is_fast_above, "up").otherwise("down").alias("direction"),
            (fast_sum.cast("double") / fast).alias(f"avg_{fast}"),
            (slow_sum.cast("double") / slow).alias(f"avg_{slow}"),
        )
    )


def year_extreme_alerts(
    history: DataFrame, lookback_days: int = 364, min_quotes: int = 200
) -> DataFrame:
    """Return new closing highs and lows over the lookback window, with the previous extreme."""
    close = F.col("close")
    prev_high = F.col("top")
    negated_prev_low = F.col("bottom")
    # Negate the low so both extremes use max, which breaks ties on close by the latest date.
    extreme_aggs = {
        "top": MergeableAggregate(F.struct(close, "eod_date"), F.max, F.greatest),
        "bottom": MergeableAggregate(
            F.struct((-close).alias("close"), "eod_date"), F.max, F.greatest
        ),
    }
    has_min_quotes = (
        F.datediff(
            "eod_date", F.lag("eod_date", min_quotes).over(listing_date_window())
        )
        <= lookback_days
    )
    # The trailing aggregates sort every quote twice: in its own block and in the next.
    series = listing_series(history, row_cost=2).select(
        *QUOTE_KEY, close, has_min_quotes.alias("has_enough")
    )
    quotes = with_trailing_days(
        series, LISTING, lookback_days, extreme_aggs, include_current=False
    )
    is_high = close > prev_high["close"]
    is_low = -close > negated_prev_low["close"]
    prev_extreme = F.when(is_high, prev_high).otherwise(negated_prev_low)
    return quotes.filter(F.col("has_enough") & (is_high | is_low)).select(
        *QUOTE_KEY,
        F.when(is_high, "high").otherwise("low").alias("kind"),
        close,
        F.abs(prev_extreme["close"]).alias("prev_extreme"),
        prev_extreme["eod_date"].alias("prev_extreme_date"),
    )


def volume_spike_alerts(
    history: DataFrame, factor: int = 5, window_size: int = 20
) -> DataFrame:
    """Return quotes with at least ``factor`` times the trailing median of positive volumes."""
    volume = F.col("volume")
    prev_volumes = F.col("earlier")
    lag_cols = {
        f"lag_{offset}": F.lag(volume, offset).over(listing_date_window())
        for offset in range(1, window_size + 1)
    }
    # A spike requires at least half of the previous volumes to be at most volume / factor.
    # Prefiltering on that count avoids the array sort for most rows.
    cutoff = F.call_function("div", volume, F.lit(factor))
    num_within_cutoff = sum((F.col(name) <= cutoff).cast("int") for name in lag_cols)
    twice_median = (
        prev_volumes[(window_size - 1) // 2].cast("decimal(20)")
        + prev_volumes[window_size // 2]
    )
    median = twice_median.cast("double") / 2
    return (
        listing_quotes(history)
        .filter(volume > 0)
        .withColumns(lag_cols)
        .filter(num_within_cutoff * 2 >= window_size)
        .withColumn("earlier", F.sort_array(F.array(*lag_cols)))
        .filter(volume.cast("decimal(20)") * 2 >= twice_median * factor)
        .select(
            *QUOTE_KEY,
            volume,
            median.alias("usual_volume"),
            (volume / median).alias("ratio"),
        )
    )


def trailing_stop_alerts(history: DataFrame, stop_pct: int = 15) -> DataFrame:
    """Find drops of at least ``stop_pct`` from the peak close since the listing's previous alert.

    Each alert resets the peak, which a window function cannot express. This instead folds over the
    listing's series array, which has at most one quote per calendar date.
    """

    def build_state(peak: Column, alerts: Column) -> Column:
        return F.struct(peak.alias("peak"), alerts.alias("alerts"))

    def update_state(state: Column, quote: Column) -> Column:
        peak, alerts = state["peak"], state["alerts"]
        alert = F.struct(
            quote["eod_date"], quote["close"], peak["close"], peak["eod_date"]
        )
        is_triggered = quote["close"] * 100 <= peak["close"] * (100 - stop_pct)
        return (
            F.when(quote["close"] > peak["close"], build_state(quote, alerts))
            .when(
                is_triggered,
                build_state(
                    quote, F.concat(alerts, F.array(alert).cast(_STOP_ALERTS_TYPE))
                ),
            )
            .otherwise(state)
        )

    listings = collect_series_arrays(listing_series(history))
    initial_state = build_state(F.col("series")[0], F.array().cast(_STOP_ALERTS_TYPE))
    alerts = F.aggregate("series", initial_state, update_state)["alerts"]
    return listings.select(
        *LISTING, F.posexplode(alerts).alias("place", "alert")
    ).select(
        *LISTING,
        "alert.eod_date",
        (F.col("place") + 1).alias("alert_no"),
        "alert.close",
        "alert.peak_close",
        "alert.peak_date",
    )
