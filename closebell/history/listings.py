"""Listing lifecycles and forward-filled daily closing prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.control.calendar import filter_trading_days
from closebell.operators.series import listing_date_window, listing_series
from closebell.operators.skew import Groups
from closebell.tables import LISTING, QUOTE_KEY

DELISTED_AFTER_DAYS = 10


def listing_lifecycle(history: DataFrame) -> DataFrame:
    """Return each listing's first and last quote dates, skipped days, and new and delisted flags.

    Only dates on which the exchange has quotes are counted, so an outage penalises no listing.
    """
    quote_keys = history.select(*QUOTE_KEY).distinct()
    lifecycles = quote_keys.groupBy(*LISTING).agg(
        F.min("eod_date").alias("first_date"),
        F.max("eod_date").alias("last_date"),
        F.count("*").alias("quoted_days"),
    )
    # collect_set is bounded by the number of calendar dates, regardless of the exchange's row count.
    calendars = quote_keys.groupBy("se").agg(
        F.sort_array(F.collect_set("eod_date")).alias("dates")
    )
    first_pos, last_pos = (
        F.array_position("dates", F.col(name)) for name in ("first_date", "last_date")
    )
    exchange_groups = Groups.measure(history, ["se"])
    return exchange_groups.join(lifecycles, calendars, ["symbol"]).select(
        *lifecycles.columns,
        (last_pos - first_pos + 1 - F.col("quoted_days")).alias("skipped_days"),
        (first_pos > 1).alias("is_new"),
        (F.size("dates") - last_pos >= DELISTED_AFTER_DAYS).alias("is_delisted"),
    )


def quote_gap_fill(history: DataFrame, holidays: DataFrame) -> DataFrame:
    """Forward-fill each close over the trading days until the listing's next quote."""
    days_until_next = F.datediff(
        F.lead("eod_date").over(listing_date_window()), "eod_date"
    )
    source_quotes = listing_series(history).select(
        *LISTING,
        "close",
        F.col("eod_date").alias("source_date"),
        F.coalesce(days_until_next, F.lit(1)).alias("lasts"),
    )
    exploded = source_quotes.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1))
    )
    daily_quotes = exploded.withColumn("eod_date", F.date_add("source_date", "age"))
    return filter_trading_days(daily_quotes, holidays, "eod_date").select(
        *QUOTE_KEY, "close", "source_date", (F.col("age") > 0).alias("is_filled")
    )
