"""Classification of move alerts as real moves or data artefacts, before anyone is notified.

An alert is sent when its quote is the listing's latest, so most checks use same-day data: the
quote's low-high range, the symbol's other exchanges and the size of the move. If classification
depends on later quotes, the cause is ``unconfirmed`` until they arrive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.alerts.incremental import USUAL_GAP_DAYS
from closebell.functions.dates import closing_time
from closebell.functions.prices import differs_by, moved_by
from closebell.history.splits import with_split_ratio
from closebell.operators.series import (
    listing_date_window,
    listing_series,
    with_previous_close,
)
from closebell.operators.skew import Groups
from closebell.settings import MOVE_ALERT_PERCENT
from closebell.sources.scratch import materialize
from closebell.tables import QUOTE_KEY

# A jump by this factor is treated as a feed error if it reverts within BAD_PRICE_QUOTES quotes.
BAD_PRICE_FACTOR = 3
BAD_PRICE_QUOTES = 2
# A jump by this factor is also a feed error if most of the symbol's other exchanges did not move.
ISOLATED_JUMP_FACTOR = 1.5

_SECURITY_DAY_KEY = ["symbol", "eod_date"]


def classify_alerts(
    history: DataFrame, threshold_pct: float = MOVE_ALERT_PERCENT
) -> DataFrame:
    """Label each move alert with its most likely ``cause``; only ``market`` is an ordinary move."""
    series = with_split_ratio(with_previous_close(listing_series(history)))
    classified = _with_listing_level_cause(series, threshold_pct).select(
        *QUOTE_KEY, "close", "prev_close", "cause"
    )
    quotes = materialize(classified.filter(F.col("prev_close").isNotNull()))
    # The alerting exchange is among those that moved, so a tie means that most others did not.
    is_stable_elsewhere = F.count_if(~moved_by(threshold_pct)) >= F.count_if(
        moved_by(threshold_pct)
    )
    security_days = quotes.groupBy(*_SECURITY_DAY_KEY).agg(
        is_stable_elsewhere.alias("calm_elsewhere")
    )
    alerts = quotes.filter(moved_by(threshold_pct))
    is_isolated_jump = F.col("calm_elsewhere") & _differs_by_factor(
        F.col("close"), F.col("prev_close"), ISOLATED_JUMP_FACTOR
    )
    can_reclassify = F.col("cause").isin("unconfirmed", "unfinished_day", "market")
    cause = F.when(is_isolated_jump & can_reclassify, "bad_price").otherwise(
        F.col("cause")
    )
    joined = Groups.measure(alerts, _SECURITY_DAY_KEY).join(
        alerts, security_days, ["se"]
    )
    return joined.select(*QUOTE_KEY, "close", "prev_close", cause.alias("cause"))


def _with_listing_level_cause(series: DataFrame, threshold_pct: float) -> DataFrame:
    """Add a provisional ``cause`` column based only on the listing's own quotes."""
    close = F.col("close")
    is_bad_price = F.col("is_bad")
    low, high = F.col("low"), F.col("high")
    clamped_close = F.when(
        (low > 0) & (low <= high), F.greatest(low, F.least(close, high))
    )
    lacks_lookahead = _close_at(BAD_PRICE_QUOTES).isNull()
    is_unconfirmed_jump = lacks_lookahead & _differs_by_factor(
        close, F.col("prev_close"), BAD_PRICE_FACTOR
    )
    cause = (
        F.when(F.col("split_ratio") != 1, "split")
        .when(is_bad_price, "bad_price")
        .when(F.lag(is_bad_price).over(listing_date_window()), "after_bad_price")
        .when(F.col("may_be_split") | is_unconfirmed_jump, "unconfirmed")
        .when(F.datediff("eod_date", "prev_date") > USUAL_GAP_DAYS, "after_gap")
        .when(F.col("load_date") < closing_time(F.col("eod_date")), "unfinished_day")
        .otherwise("market")
    )
    flagged = series.withColumn(
        "is_bad",
        differs_by(close, clamped_close, threshold_pct) | _is_transient_spike(),
    )
    return flagged.withColumn("cause", cause)


def _is_transient_spike() -> Column:
    """Check whether the close is in a short run far above or below the closes on both sides."""
    close, spike_conditions = F.col("close"), []
    for lag_offset in range(1, BAD_PRICE_QUOTES + 1):
        for lead_offset in range(1, BAD_PRICE_QUOTES + 2 - lag_offset):
            close_before = _close_at(-lag_offset)
            close_after = _close_at(lead_offset)
            is_outlier = _differs_by_factor(
                close, close_before, BAD_PRICE_FACTOR
            ) & _differs_by_factor(close, close_after, BAD_PRICE_FACTOR)
            spike_conditions.append(
                is_outlier & ((close > close_before) == (close > close_after))
            )
    return F.greatest(*spike_conditions)


def _close_at(offset: int) -> Column:
    return F.lead("close", offset).over(listing_date_window())


def _differs_by_factor(first: Column, second: Column, factor: float) -> Column:
    return (first >= second * factor) | (second >= first * factor)
