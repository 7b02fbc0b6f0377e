"""Recursive indicators: exponential moving average (EMA) and relative strength index (RSI).

Each value depends on the previous one, which a window function cannot express. Spark collects each
listing's series into an array, with at most one quote per calendar date, and pandas computes the
recurrence over whole Arrow batches of listings.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.operators.series import listing_series, collect_series_arrays
from closebell.tables import LISTING


def compute_trend_indicators(
    history: DataFrame, ema_spans: Sequence[int] = (12, 26), rsi_span: int = 14
) -> DataFrame:
    """Compute ``ema_n`` for each span and ``rsi_n`` from the close, for every series quote."""
    closes = F.col("series.close").cast("array<double>")
    indicators = [
        exponential_average(closes, span).alias(f"ema_{span}") for span in ema_spans
    ]
    indicators.append(relative_strength(closes, rsi_span).alias(f"rsi_{rsi_span}"))
    listings = collect_series_arrays(listing_series(history)).select(
        *LISTING, "series.eod_date", *indicators
    )
    return listings.select(
        *LISTING, F.inline(F.arrays_zip(*listings.drop(*LISTING).columns))
    )


def exponential_average(closes: Column, span: int) -> Column:
    """Return the exponential moving average of an array, seeded with its first element."""

    def compute_ema(series: pa.Array) -> pa.Array:
        values, listing_ids = _flatten(series)
        return _unflatten_like(
            series, _ewma_by_listing(values, listing_ids, 2 / (span + 1))
        )

    return F.arrow_udf(compute_ema, "array<double>")(closes)


def relative_strength(closes: Column, span: int) -> Column:
    """Return Wilder's RSI, null for the first ``span`` elements and until the close first moves."""

    def compute_rsi(series: pa.Array) -> pa.Array:
        values, listing_ids = _flatten(series)
        changes = values.groupby(listing_ids).diff()
        avg_gain = _wilder_average(changes.clip(lower=0), listing_ids, span)
        avg_loss = _wilder_average((-changes).clip(lower=0), listing_ids, span)
        return _unflatten_like(series, 100 * avg_gain / (avg_gain + avg_loss))

    return F.arrow_udf(compute_rsi, "array<double>")(closes)


def _wilder_average(
    changes: pd.Series, listing_ids: np.ndarray, span: int
) -> pd.Series:
    """Apply Wilder's smoothing per listing, seeded with the mean of its first ``span`` changes."""
    position = changes.groupby(listing_ids).cumcount()
    initial_mean = (changes.groupby(listing_ids).cumsum() / span).where(
        position == span
    )
    return _ewma_by_listing(
        changes.where(position > span, initial_mean), listing_ids, 1 / span
    )


def _ewma_by_listing(
    values: pd.Series, listing_ids: np.ndarray, alpha: float
) -> pd.Series:
    return (
        values.groupby(listing_ids).ewm(alpha=alpha, adjust=False).mean().droplevel(0)
    )


def _flatten(series: pa.ListArray) -> tuple[pd.Series, np.ndarray]:
    listing_ids = np.repeat(np.arange(len(series)), series.value_lengths().to_numpy())
    return pd.Series(series.flatten().to_numpy()), listing_ids


def _unflatten_like(series: pa.ListArray, values: pd.Series) -> pa.ListArray:
    offsets = series.offsets.to_numpy()
    return pa.ListArray.from_arrays(offsets - offsets[0], pa.Array.from_pandas(values))
