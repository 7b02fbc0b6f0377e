"""Exact percentiles for groups of any size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.operators.skew import Groups


def nearest_rank_percentiles(
    df: DataFrame,
    groups: Groups,
    value_col: str,
    percents: Mapping[str, int],
    *extra_aggs: Column
) -> DataFrame:
    """Return each group's row count, ``group_total``, and a column for each named percentile.

    Percentile p is the value at rank ceiling(size * p / 100) in ascending order, with its type
    preserved. Rows are pre-aggregated into value counts, and no group is held in memory.
    ``extra_aggs`` are evaluated on those value counts, i.e. on ``value_col`` and ``count``.
    """

    def percentile_expr(percent: int) -> Column:
        reaches_rank = F.col("position") * 100 >= F.col("group_total") * percent
        return F.min(F.when(reaches_rank, F.col(value_col)))

    def compute_percentiles(subset_groups: Groups, subset_df: DataFrame) -> DataFrame:
        counts = (
            subset_groups.gathered(subset_df)
            .groupBy(*subset_groups.keys, value_col)
            .count()
        )
        aggs = [
            percentile_expr(percent).alias(name) for name, percent in percents.items()
        ]
        return (
            subset_groups.with_position(counts, value_col, F.col("count"))
            .groupBy(*subset_groups.keys)
            .agg(F.max("group_total").alias("group_total"), *aggs, *extra_aggs)
        )

    return groups.apply(compute_percentiles, df)
