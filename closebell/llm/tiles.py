"""Joins and aggregations for heavily skewed keys, where one key may hold a third of a table.

Rows to be compared are grouped into tiles: pairs of bounded-length arrays that a task processes
with matrix operations. Row pairs are never materialized as rows. Inputs need the key columns and
an ``item`` column, whose values must be unique within each key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.operators.skew import Groups
from closebell.sources.scratch import materialize


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table, salting the keys that are skewed in ``df``. Reads ``df`` twice.

    The lookup is materialized first, so Spark knows its size and broadcasts it only if it is small.
    """
    return Groups.measure(df, keys).join(df, materialize(lookup_df), [salt_by], how)


def blocks(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Partition each key's rows into ``items`` arrays of up to roughly ``size`` elements."""
    assigned_df = _with_block_counts(df, keys, size).withColumn(
        "block", _block(keys, "blocks")
    )
    return _collect_tiles(assigned_df, [*keys, "block"], items=F.lit(True))


def build_self_join_tiles(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Build ``left`` and ``right`` arrays so that each pair of rows of a key is in one tile."""
    own, other = F.col("own"), F.col("other")
    assigned_df = (
        _with_block_counts(df, keys, size)
        .withColumn("own", _block(keys, "blocks"))
        .withColumn("other", _explode_range(F.col("blocks")))
        .withColumns({"row": F.least(own, other), "column": F.greatest(own, other)})
    )
    return _collect_tiles(
        assigned_df, [*keys, "row", "column"], left=own <= other, right=own >= other
    )


def build_join_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Build ``left`` and ``right`` arrays so that each pair with equal join keys is in one tile."""
    is_left = F.col("is_left")
    own = F.col("own")
    other = F.col("other")
    combined_df = left.select(*keys, "item", F.lit(True).alias("is_left")).union(
        right.select(*keys, "item", F.lit(False))
    )
    grid_sizes_df = combined_df.groupBy(*keys).agg(
        F.ceil(F.count_if(is_left) / size).alias("rows"),
        F.ceil(F.count_if(~is_left) / size).alias("columns"),
    )
    assigned_df = (
        salted_join(
            combined_df, grid_sizes_df.filter("rows > 0 AND columns > 0"), keys, "item"
        )
        .withColumn("own", _block(keys, _choose_column(is_left, "rows", "columns")))
        .withColumn("other", _explode_range(_choose_column(is_left, "columns", "rows")))
        .withColumn("row", F.when(is_left, own).otherwise(other))
        .withColumn("column", F.when(is_left, other).otherwise(own))
    )
    return _collect_tiles(
        assigned_df, [*keys, "row", "column"], left=is_left, right=~is_left
    )


def _with_block_counts(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    counts_df = df.groupBy(*keys).agg(F.ceil(F.count("*") / size).alias("blocks"))
    return salted_join(df, counts_df.filter("blocks > 1"), keys, "item", "left").fillna(
        1, "blocks"
    )


def _block(keys: Sequence[str], num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64(*keys, "item"), num_blocks).cast("int")


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count.cast("int") - 1))


def _choose_column(condition: Column, if_true: str, if_false: str) -> Column:
    return F.when(condition, F.col(if_true)).otherwise(F.col(if_false))


def _collect_tiles(
    df: DataFrame, tile_keys: Sequence[str], **filters: Column
) -> DataFrame:
    """Collect items per tile. Repartitions, as the join would leave a key's tiles in one task."""
    aggs = (
        F.collect_list(F.when(cond, F.col("item"))).alias(name)
        for name, cond in filters.items()
    )
    return df.repartition(*tile_keys).groupBy(*tile_keys).agg(*aggs).select(*filters)
