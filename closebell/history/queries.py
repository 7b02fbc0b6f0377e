"""Queries on the quote history in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.history import listings, revisions, splits, upkeep
from closebell.operators.series import current_quotes
from closebell.payloads.parsing import (
    get_latest_responses,
    quote_project,
    filter_unapplied,
    valid_responses,
)
from closebell.settings import EXPORT_DAY
from closebell.sources.store import Store, read_table, read_tables
from closebell.tables import APPLIED_FETCHES, HISTORY, HOLIDAYS, PAYLOADS, QUOTE_KEY

DEFAULT_AS_OF_TIME = datetime(2023, 12, 1, 12)


def quotes_as_known(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return a point-in-time view of the quotes, to reproduce the data behind a past decision.

    One row per quote loaded by ``as_of``, with its values at that time, the time it next changed
    and whether those values are still current.
    """
    return revisions.quotes_as_known(read_table(spark, data_dir, HISTORY), as_of)


def quote_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often final quotes were restated.

    One row per quote that differs between two post-close loads, with its first and last close and
    whether it reverted to its original values.
    """
    return revisions.quote_restatements(read_table(spark, data_dir, HISTORY))


def quote_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge unapplied snapshots into a table of current quotes and return the change feed.

    One row per ``insert``, ``update`` or ``delete``. A snapshot replaces its whole exchange-day,
    so symbols missing from it are deleted.
    """
    store = Store.scratch(spark)
    store[upkeep.MERGED_QUOTES].overwrite(
        current_quotes(read_table(spark, data_dir, HISTORY))
    )
    snapshots = get_latest_responses(
        valid_responses(read_table(spark, data_dir, PAYLOADS))
    )
    new_quotes = quote_project(
        filter_unapplied(snapshots, read_table(spark, data_dir, APPLIED_FETCHES))
    )
    return upkeep.merge_quotes(store, new_quotes)


def history_compaction(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """Compact the history without changing any current quote, and return the remaining rows.

    Removes duplicates, and superseded intraday loads for dates before the look-back window. The
    result is partitioned by month.
    """
    store = Store.scratch(spark, data_dir)
    upkeep.compact_history(store, today)
    return store[HISTORY].read()


def listing_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each listing's lifecycle to detect new listings and delistings.

    One row per listing. A listing counts as delisted once it is missing from its exchange's last
    ten quoted days.
    """
    return listings.listing_lifecycle(read_table(spark, data_dir, HISTORY))


def quote_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled price series for valuations and charts.

    One row per listing and trading day between its first and last close. Missing closes are
    forward-filled, with the original quote's date in ``source_date``.
    """
    return listings.quote_gap_fill(*read_tables(spark, data_dir, HISTORY, HOLIDAYS))


def split_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust prices for share splits, which the feed does not report.

    One row per series quote, with prices and volume restated in current shares, the split detected
    on that day, if any, and the split-adjusted return. ``may_be_split`` flags a jump too recent to
    confirm.
    """
    return splits.split_adjusted_history(read_table(spark, data_dir, HISTORY))
