"""Distinct counts, quantiles and heavy hitters, using sketches that merge before the shuffle."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import date_literal
from closebell.operators.series import daily_returns, price_series, returns_from_series
from closebell.operators.skew import Groups
from closebell.operators.trailing import MergeableAggregate, with_trailing_days
from closebell.settings import LOOK_BACK_DAYS
from closebell.tables import LISTING, TableSpec

DAILY_SKETCHES = TableSpec(
    "daily_sketches", {"eod_date": "date", "symbols": "binary", "listings": "binary"}
)
_DISTINCT_COUNT_KEYS = {"symbols": ["symbol"], "listings": LISTING}
# 2^14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5_000


def daily_sketches(history: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the symbols and listings for each date."""
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*columns), _HLL_BITS).alias(name)
        for name, columns in _DISTINCT_COUNT_KEYS.items()
    ]
    return history.groupBy("eod_date").agg(*sketches)


def estimate_distinct_between(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """Estimate distinct ``symbols`` and ``listings`` in a date range without scanning quotes."""
    in_range = sketches.filter(
        F.col("eod_date").between(date_literal(start), date_literal(end))
    )
    return in_range.agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_KEYS
        )
    )


def estimate_trailing_distinct(
    sketches: DataFrame, days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Estimate distinct symbols and listings per date and over a window of ``days`` ending on it."""
    unions = {
        f"{name}_{days}d": MergeableAggregate(
            F.col(name), F.hll_union_agg, _union_sketches
        )
        for name in _DISTINCT_COUNT_KEYS
    }
    merged = with_trailing_days(sketches, [], days, unions, include_current=True)
    estimates = (
        F.hll_sketch_estimate(name).alias(name)
        for name in [*_DISTINCT_COUNT_KEYS, *unions]
    )
    return merged.select("eod_date", *estimates)


def approx_return_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of each exchange's daily returns.

    A sketch of a few thousand returns is no smaller than its input, so rows are partitioned by
    exchange. A typical exchange is aggregated in one task; a skewed one is split into large slices
    whose sketches are then merged.
    """
    quantiles = [percentile / 100 for percentile in percentiles]

    def estimate_quantiles(groups: Groups, quotes: DataFrame) -> DataFrame:
        if groups.crowded:
            returns = groups.in_slices(daily_returns(quotes), ["symbol"])
        else:
            returns = returns_from_series(price_series(groups.partitioned(quotes)))
        return returns.groupBy("se").agg(
            F.count("*").alias("return_count"),
            F.percentile_approx("daily_return", quantiles, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )

    exchanges = Groups.measure(history, ["se"]).apply(estimate_quantiles, history)
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates"))
    estimates = exchanges.select(
        "se", "return_count", by_percentile.alias("pct", "estimate")
    )
    return estimates.select("se", "pct", "return_count", "estimate")


def approx_frequent_symbols(history: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find symbols that account for at least ``min_share`` of a month's loaded rows, in one pass.

    The frequent-items sketch has an error below ``3.5 / num_counters`` of the row count, and is
    sized to make that bound 10% of ``min_share``. Filtering at 90% of ``min_share`` therefore
    misses no qualifying symbol and reports none below 80% of ``min_share``.
    """
    num_counters = round(35 / min_share)
    num_candidates = round(1.25 / min_share)
    top_k = F.call_function(
        "approx_top_k", "symbol", F.lit(num_candidates), F.lit(num_counters)
    )
    months = history.groupBy(
        F.trunc(F.to_date("load_date"), "month").alias("month_start")
    ).agg(top_k.alias("top"), F.count("*").alias("month_rows"))
    estimates = F.inline("top").alias("symbol", "estimated_rows")
    return months.select("month_start", estimates, "month_rows").filter(
        F.col("estimated_rows") >= F.col("month_rows") * 0.9 * min_share
    )


def _union_sketches(newer: Column, older: Column) -> Column:
    # A union over zero rows yields an empty sketch with fewer buckets; merging it loses precision.
    return F.when(
        F.hll_sketch_estimate(older) > 0, F.hll_union(newer, older)
    ).otherwise(newer)
