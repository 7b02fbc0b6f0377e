"""Per-listing return vectors for matrix operations within a task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.prices import relative_change
from closebell.operators.series import listing_series, with_previous_close
from closebell.operators.skew import Groups
from closebell.tables import LISTING

# Minimum number of returns needed for a meaningful estimate of how a listing moves.
MIN_RETURNS = 60
# Approximate number of vectors a task holds in one dense matrix.
BLOCK_SIZE = 1024


def build_return_vectors(history: DataFrame) -> DataFrame:
    """Build one row per listing with a price series, holding its ``returns`` and epoch ``days``.

    Both arrays are in the same order and hold at most one entry per calendar date.
    """
    daily_return = relative_change(F.col("close"), F.col("prev_close"))
    entry = F.struct(
        F.unix_date("eod_date").alias("days"), daily_return.alias("returns")
    )
    entries = F.collect_list(F.when(F.col("prev_close").isNotNull(), entry))
    by_listing = with_previous_close(listing_series(history)).groupBy(*LISTING)
    aggregated = by_listing.agg(entries.alias("entries"))
    return aggregated.select(*LISTING, "entries.days", "entries.returns")


def collect_day_axis(vectors: DataFrame) -> np.ndarray:
    """Collect the sorted distinct days that have a return. The size is bounded by the calendar."""
    days = vectors.select(F.explode("days")).distinct().collect()
    return np.array(sorted(day for (day,) in days), dtype=np.int32)


def with_blocks(vectors: DataFrame, keys: Sequence[str], block_size: int) -> DataFrame:
    """Split each group into ``blocks`` blocks of about ``block_size``; add each row's ``block``."""
    return assign_blocks(vectors, keys, find_large_groups(vectors, keys, block_size))


def find_large_groups(
    vectors: DataFrame, keys: Sequence[str], block_size: int
) -> DataFrame:
    """Return the groups that exceed one block, with the number of ``blocks`` each needs."""
    num_blocks = F.ceil(F.count("*") / block_size).cast("int").alias("blocks")
    return vectors.groupBy(*keys).agg(num_blocks).filter(F.col("blocks") > 1)


def assign_blocks(
    vectors: DataFrame, keys: Sequence[str], large_groups: DataFrame
) -> DataFrame:
    """Add ``blocks`` and each row's ``block``, given the output of ``find_large_groups``."""
    groups = Groups.measure(vectors, keys, row_cost=MIN_RETURNS)
    joined = groups.join(vectors, large_groups, LISTING, "left")
    block_id = F.pmod(F.xxhash64(*keys, *LISTING), F.col("blocks")).cast("int")
    return joined.fillna(1, ["blocks"]).withColumn("block", block_id)


def local_day_axis(*tables: pa.Table) -> np.ndarray:
    """Return the sorted distinct days of the vectors in a task."""
    return np.unique(
        np.concatenate([pc.list_flatten(tbl["days"]).to_numpy() for tbl in tables])
    )


def dense(
    vectors: pa.Table | pa.RecordBatch, axis: np.ndarray, missing: float = 0.0
) -> np.ndarray:
    """Convert a task's vectors to a dense matrix with one column per day in ``axis``."""
    matrix = np.full((vectors.num_rows, len(axis)), missing)
    rows = np.repeat(
        np.arange(vectors.num_rows), pc.list_value_length(vectors["days"]).to_numpy()
    )
    columns = np.searchsorted(axis, pc.list_flatten(vectors["days"]).to_numpy())
    matrix[rows, columns] = pc.list_flatten(vectors["returns"]).to_numpy()
    return matrix


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's Arrow batches into chunks small enough to convert to dense matrices."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_SIZE):
            yield batch.slice(start, BLOCK_SIZE)
