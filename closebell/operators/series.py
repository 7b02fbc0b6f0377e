"""Derive current quotes and per-listing price series from the append-only history.

After reloads and duplicates are removed, a listing has at most one row per calendar date, so a
window partitioned by listing is safe at any scale.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebell.functions.prices import relative_change
from closebell.operators.skew import Groups
from closebell.tables import LISTING, QUOTE_KEY, VALUES


def listing_date_window(listing_cols: Sequence[str] = LISTING) -> WindowSpec:
    """Return a window partitioned by listing and ordered by date."""
    return Window.partitionBy(*listing_cols).orderBy("eod_date")


def latest_value_aggregates() -> list[Column]:
    """Return aggregates for the five values and ``load_date`` of a group's latest row.

    Nulls are preserved. Rows with equal ``load_date`` are duplicates, so each column can be
    aggregated independently. That lets Spark use a hash aggregate rather than a sort aggregate
    and prune unused columns.
    """
    value_aggs = [F.max_by(name, "load_date").alias(name) for name in VALUES]
    return [*value_aggs, F.max("load_date").alias("load_date")]


def values_struct(struct_col: str | None = None) -> Column:
    """Pack the five values of the row or ``struct_col`` into a struct for null-safe comparison."""
    prefix = f"{struct_col}." if struct_col else ""
    return F.struct(*(F.col(prefix + name) for name in VALUES))


def current_quotes(history: DataFrame) -> DataFrame:
    """Return the most recently loaded quote for each listing and date."""
    return history.groupBy(*QUOTE_KEY).agg(*latest_value_aggregates())


def price_series(history: DataFrame) -> DataFrame:
    """Return the current quotes with a positive close."""
    return current_quotes(history).filter(F.col("close") > 0)


def collapse_by_listing(
    history: DataFrame, deduplicate: Callable[[DataFrame], DataFrame], row_cost: int = 1
) -> DataFrame:
    """Deduplicate a stored history by date, into small partitions that hold whole listings.

    One shuffle by listing covers both steps. If a listing has too many rows for one task,
    deduplication runs first, at the cost of a second shuffle. ``row_cost`` is the number of rows
    each quote expands to downstream.
    """
    listing_groups = Groups.measure(history, LISTING, row_cost)
    if listing_groups.crowded:
        return listing_groups.partitioned(deduplicate(history))
    return deduplicate(listing_groups.partitioned(history))


def listing_quotes(history: DataFrame, row_cost: int = 1) -> DataFrame:
    """Return the current quotes, partitioned for per-listing processing."""
    return collapse_by_listing(history, current_quotes, row_cost)


def listing_series(history: DataFrame, row_cost: int = 1) -> DataFrame:
    """Return the ``listing_quotes`` with a positive close."""
    return listing_quotes(history, row_cost).filter(F.col("close") > 0)


def with_previous_close(
    series: DataFrame, listing_cols: Sequence[str] = LISTING
) -> DataFrame:
    """Add ``prev_close`` and ``prev_date``, null for a listing's first quote."""
    return series.withColumns(
        {
            "prev_close": F.lag("close").over(listing_date_window(listing_cols)),
            "prev_date": F.lag("eod_date").over(listing_date_window(listing_cols)),
        }
    )


def daily_returns(history: DataFrame) -> DataFrame:
    """Return each listing's series with previous close and ``daily_return``, minus its first row."""
    return returns_from_series(listing_series(history))


def returns_from_series(series: DataFrame) -> DataFrame:
    """Compute ``daily_returns`` from a price series that the caller has already partitioned."""
    lagged = with_previous_close(series).filter(F.col("prev_close").isNotNull())
    return lagged.withColumn(
        "daily_return", relative_change(F.col("close"), F.col("prev_close"))
    )


def collect_series_arrays(series: DataFrame) -> DataFrame:
    """Collect each listing's ``eod_date`` and ``close`` into a date-sorted ``series`` array."""
    sorted_quotes = F.sort_array(F.collect_list(F.struct("eod_date", "close")))
    return series.groupBy(*LISTING).agg(sorted_quotes.alias("series"))
