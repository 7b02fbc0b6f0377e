"""Approximate queries on the quote history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from closebell.sketches import lookalikes, summaries
from closebell.sources.store import Store, read_table
from closebell.tables import HISTORY


def approx_distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and listing counts from stored sketches instead of raw quotes.

    Returns one row per date, with counts for that day and for the 180-day window ending on it,
    accurate to about 1%.
    """
    sketches = Store.scratch(spark)[summaries.DAILY_SKETCHES]
    sketches.overwrite(summaries.daily_sketches(read_table(spark, data_dir, HISTORY)))
    return summaries.estimate_trailing_distinct(sketches.read())


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily return percentiles for each exchange.

    Returns one row per exchange and selected percentile, from the 1st to the 99th.
    """
    return summaries.approx_return_quantiles(read_table(spark, data_dir, HISTORY))


def approx_frequent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently loaded symbols in each month.

    Returns one row per month and symbol with roughly 0.1% or more of that month's loaded rows.
    """
    return summaries.approx_frequent_symbols(read_table(spark, data_dir, HISTORY))


def approx_similar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates, aliases and trackers across all exchanges.

    Returns at most one row per listing, identifying a listing with a different symbol whose returns
    have a cosine similarity of at least 0.9 with its own.
    """
    return lookalikes.approx_similar_listings(read_table(spark, data_dir, HISTORY))
