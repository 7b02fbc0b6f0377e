"""Trailing aggregates whose cost does not grow with the window length.

Spark recomputes a sliding frame for every row. These operators use only running aggregates.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate over a column, with a function to merge two non-null partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def so_far(window: WindowSpec) -> WindowSpec:
    """Return the window frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def last_n_total(running_total: Column, n: int, window: WindowSpec) -> Column:
    """Derive the sum of the last ``n`` rows, or all rows if fewer, from a running total."""
    return running_total - F.coalesce(F.lag(running_total, n).over(window), F.lit(0))


def with_trailing_days(
    df: DataFrame,
    keys: Sequence[str],
    span: int,
    aggregates: Mapping[str, MergeableAggregate],
    include_current: bool,
) -> DataFrame:
    """Add aggregates over the ``span`` calendar days that end on or just before ``eod_date``.

    There must be at most one row per key and date. Dates are bucketed into blocks of ``span``
    days, so every window is a suffix of one block plus a prefix of the next. Each row is replicated
    into the following block, and a window partition never holds more than two blocks.
    """
    epoch_day = F.unix_date("eod_date")
    is_replica = F.col("_lent")
    # A replica is exactly one span older than the original row at the same block offset.
    tiebreaker = ~is_replica if include_current else is_replica
    bucketed = df.withColumn(
        "_lent", F.explode(F.array(F.lit(False), F.lit(True)))
    ).withColumns(
        {
            "_block": F.floor(epoch_day / span) + is_replica.cast("int"),
            "_place": F.pmod(epoch_day, F.lit(span)) * 2 + tiebreaker.cast("int"),
        }
    )
    block_window = Window.partitionBy(*keys, "_block")
    prefix_window = (so_far if include_current else before)(
        block_window.orderBy("_place")
    )
    suffix_window = so_far(block_window.orderBy(F.desc("_place")))

    def trailing_expr(spec: MergeableAggregate) -> Column:
        prefix_agg = spec.aggregate(F.when(~is_replica, spec.value)).over(prefix_window)
        suffix_agg = spec.aggregate(F.when(is_replica, spec.value)).over(suffix_window)
        return F.coalesce(spec.merge(prefix_agg, suffix_agg), prefix_agg, suffix_agg)

    result = bucketed.withColumns(
        {name: trailing_expr(spec) for name, spec in aggregates.items()}
    )
    return result.filter(~is_replica).drop("_lent", "_block", "_place")
