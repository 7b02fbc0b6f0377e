"""Historical analysis of price move alerts: corrections caused by reloads, and backtesting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.prices import differs_by, moved_by
from closebell.operators.series import (
    listing_date_window,
    collapse_by_listing,
    listing_series,
    with_previous_close,
)
from closebell.operators.trailing import before
from closebell.settings import MOVE_ALERT_PERCENT
from closebell.tables import QUOTE_KEY


def alert_corrections(
    history: DataFrame, threshold_pct: float = MOVE_ALERT_PERCENT
) -> DataFrame:
    """Return the move alerts that differ between each quote's first and latest load."""

    def build_alert(close: Column) -> Column:
        valid_close = F.when(close > 0, close)
        prev_close = F.last(valid_close, ignorenulls=True).over(
            before(listing_date_window())
        )
        prices = F.struct(valid_close.alias("close"), prev_close.alias("prev_close"))
        return F.when(differs_by(valid_close, prev_close, threshold_pct), prices)

    def get_first_and_latest_close(loads: DataFrame) -> DataFrame:
        return loads.groupBy(*QUOTE_KEY).agg(
            F.min_by("close", "load_date").alias("old"),
            F.max_by("close", "load_date").alias("new"),
        )

    closes = collapse_by_listing(history, get_first_and_latest_close)
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(new.isNull(), "withdrawn")
        .when(old.isNull(), "added")
        .otherwise("amended")
    )
    price_cols = [
        F.col(version)[field].alias(f"{version}_{field}")
        for version in ("old", "new")
        for field in ("close", "prev_close")
    ]
    return (
        closes.withColumns({"old": build_alert(old), "new": build_alert(new)})
        .filter(~old.eqNullSafe(new))
        .select(*QUOTE_KEY, action.alias("action"), *price_cols)
    )


def alert_backtest(
    history: DataFrame,
    thresholds_pct: Sequence[int] = (5, 10, 20),
    horizons: Sequence[int] = (1, 5, 20),
) -> DataFrame:
    """Count how often moves continued, per exchange, threshold, direction and horizon in quotes."""
    close = F.col("close")
    later_close = F.col("later_close")
    forward_closes = F.array(
        *(F.lead(close, horizon).over(listing_date_window()) for horizon in horizons)
    )
    is_up = close > F.col("prev_close")
    return (
        with_previous_close(listing_series(history))
        .withColumn("ahead", F.map_from_arrays(F.lit(list(horizons)), forward_closes))
        .filter(moved_by(min(thresholds_pct)))
        .withColumn("threshold_pct", F.explode(F.lit(list(thresholds_pct))))
        .filter(moved_by(F.col("threshold_pct")))
        .withColumn("direction", F.when(is_up, "up").otherwise("down"))
        .select("*", F.explode("ahead").alias("horizon", "later_close"))
        .groupBy("se", "threshold_pct", "direction", "horizon")
        .agg(
            F.count("*").alias("alerts"),
            F.count(later_close).alias("outcomes"),
            F.count_if(
                F.when(is_up, later_close > close).otherwise(later_close < close)
            ).alias("continued"),
            F.avg(later_close.cast("double") / close.cast("double")).alias(
                "mean_growth"
            ),
        )
    )
