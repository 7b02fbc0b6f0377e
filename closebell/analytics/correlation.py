"""Listings of one exchange whose returns move almost as one.

Each pair's correlation is taken over just the dates that both have, so no index can rule a pair out
beforehand. Instead of joining listings into pairs, each exchange is cut into blocks, and every two
blocks meet in one task. A listing is shuffled once per block, so blocks are as large as a task's
memory allows. The task cuts them into strips of listings that started at about the same time, and
multiplies the strips that have enough dates in common. Only pairs that qualify ever become rows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.components import connected_components, find_local_roots
from closebell.operators.skew import Groups
from closebell.operators.vectors import (
    MIN_RETURNS,
    local_day_axis,
    assign_blocks,
    dense,
    find_large_groups,
    build_return_vectors,
)
from closebell.sources.scratch import materialize
from closebell.tables import LISTING

# Sums of squares lose digits, so the screen lets near misses through to the exact computation.
_PREFILTER_TOLERANCE = 1e-9
_RETURNS_PER_BLOCK = 4_000_000
# This many returns in a vector take about the memory of one quote row.
_RETURNS_PER_ROW = 8
_PAIR_BATCH_SIZE = 4096


class CorrelatedPairs(NamedTuple):
    """Qualifying pairs in a task, by their rows' places in symbol order."""

    first: np.ndarray
    second: np.ndarray
    common_days: np.ndarray
    correlation: np.ndarray


@dataclass(frozen=True)
class PairSearchConfig:
    """When two listings count as linked, and how many of them make a block and a strip.

    Without a ``block_size``, it follows from the data and the number of cores.
    """

    min_correlation: float = 0.9
    min_common_days: int = MIN_RETURNS
    block_size: int | None = None
    strip_size: int = 768


def find_correlated_pairs(
    history: DataFrame, search: PairSearchConfig = PairSearchConfig()
) -> DataFrame:
    """Every linked pair of listings on an exchange, with its Pearson correlation."""

    def pair_rows(tile: pa.Table, pairs: CorrelatedPairs) -> dict:
        return {
            "se": tile["se"].take(pairs.first),
            "symbol_a": tile["symbol"].take(pairs.first),
            "symbol_b": tile["symbol"].take(pairs.second),
            "common_days": pairs.common_days,
            "correlation": pairs.correlation,
        }

    schema = "se string, symbol_a string, symbol_b string, common_days bigint, correlation double"
    return _search_tiles(
        materialize(build_return_vectors(history)), search, pair_rows, schema
    )


def find_comovement_groups(
    history: DataFrame, search: PairSearchConfig = PairSearchConfig()
) -> DataFrame:
    """Every listing's group, that is all listings it is chained to by links, and the group's size.

    A task passes on one edge per linked listing rather than per link, so even a crowd of identical
    listings gives few rows.
    """

    def spanning_edges(tile: pa.Table, pairs: CorrelatedPairs) -> dict:
        roots = find_local_roots(tile.num_rows, pairs.first, pairs.second)
        linked = np.flatnonzero(roots != np.arange(tile.num_rows))
        return {
            "se": tile["se"].take(linked),
            "node": tile["symbol"].take(linked),
            "parent": tile["symbol"].take(roots[linked]),
        }

    vectors = materialize(build_return_vectors(history))
    edges = _search_tiles(
        vectors, search, spanning_edges, "se string, node string, parent string"
    )
    followers = connected_components(edges, ["se"]).toDF(*LISTING, "group_symbol")
    group_key = ["se", "group_symbol"]
    sizes = followers.groupBy(*group_key).agg((F.count("*") + 1).alias("group_size"))
    members = vectors.join(followers, LISTING, "left").select(
        *LISTING, F.coalesce("group_symbol", "symbol").alias("group_symbol")
    )
    sized = Groups.measure(followers, group_key).join(
        members, sizes, ["symbol"], "left"
    )
    return sized.fillna(1).select(*LISTING, "group_symbol", "group_size")


def _search_tiles(
    vectors: DataFrame,
    search: PairSearchConfig,
    report: Callable[[pa.Table, CorrelatedPairs], dict],
    schema: str,
) -> DataFrame:
    """Search each tile, that is each two strips of an exchange, and ``report`` on its pairs."""

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, left, right in _iter_tiles(pa.Table.from_batches(batches), search):
            yield from pa.table(
                report(tile, _find_pairs_in_tile(tile, left, right, search))
            ).to_batches()

    eligible = vectors.filter(F.size("days") >= search.min_common_days)
    block_size = search.block_size or max(
        _choose_block_size(eligible), search.strip_size
    )
    size = _count_shuffled_returns(eligible, block_size) // _RETURNS_PER_ROW
    # Once stored, the large exchanges are known to be few, so joining them shuffles no vector.
    large = materialize(find_large_groups(eligible, ["se"], block_size))
    # A task holds the copies that it makes, so they are made in as many tasks as search them.
    blocked = Groups(LISTING, size=size).partitioned(
        assign_blocks(eligible, ["se"], large)
    )
    copies = (
        blocked.withColumn("first_day", F.array_min("days"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    meetings = Groups(["se", "low", "high"], size=size)
    return (
        meetings.partitioned(copies)
        .groupBy(*meetings.keys)
        .applyInArrow(search_blocks, schema)
    )


def _count_shuffled_returns(vectors: DataFrame, block_size: int) -> int:
    """How many returns the search shuffles: each of them once per block of its exchange."""
    copied = F.sum(F.size("days")) * F.ceil(F.count("*") / block_size)
    exchanges = vectors.groupBy("se").agg(copied.alias("copied"))
    return exchanges.agg(F.sum("copied")).first()[0] or 0


def _choose_block_size(vectors: DataFrame) -> int:
    """As many listings as fit a task, unless the largest exchange would then leave cores idle."""
    exchanges = (
        vectors.groupBy("se").agg(F.count("*"), F.avg(F.size("days"))).drop("se")
    )
    listings, length = exchanges.agg(F.max(F.struct("*"))).first()[0] or (0, 1)
    blocks = math.sqrt(4 * vectors.sparkSession.sparkContext.defaultParallelism)
    return int(min(_RETURNS_PER_BLOCK / length, listings / blocks))


def _iter_tiles(
    blocks: pa.Table, search: PairSearchConfig
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Each two strips that could hold a pair, in symbol order, with the places of either's rows."""

    def strips(block: pa.Scalar) -> list[tuple[pa.Table, np.ndarray]]:
        rows = blocks.filter(pc.equal(blocks["block"], block)).sort_by("first_day")
        parts = (
            rows.slice(at, search.strip_size)
            for at in range(0, len(rows), search.strip_size)
        )
        return [(part, local_day_axis(part)) for part in parts]

    low, high = blocks["low"][0], blocks["high"][0]
    if low == high:
        meetings = combinations_with_replacement(strips(low), 2)
    else:
        meetings = product(strips(low), strips(high))
    for (left, left_days), (right, right_days) in meetings:
        if len(np.intersect1d(left_days, right_days)) >= search.min_common_days:
            both = left if left is right else pa.concat_tables([left, right])
            order = pc.sort_indices(both["symbol"])
            places = np.argsort(order.to_numpy())
            yield both.take(order), places[: len(left)], places[-len(right) :]


def _find_pairs_in_tile(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, search: PairSearchConfig
) -> CorrelatedPairs:
    returns = dense(tile, local_day_axis(tile), missing=np.nan)
    promising = _prefilter_pairs(returns[left], returns[right], search)
    rows, columns = np.nonzero(
        np.triu(promising, 1) if len(left) == len(tile) else promising
    )
    first, second = np.sort([left[rows], right[columns]], axis=0)

    common_days = np.empty(len(first), np.int64)
    correlation = np.empty(len(first))
    for start in range(0, len(first), _PAIR_BATCH_SIZE):
        part = slice(start, start + _PAIR_BATCH_SIZE)
        common_days[part], correlation[part] = _pearson(
            returns[first[part]], returns[second[part]]
        )
    linked = correlation >= search.min_correlation
    return CorrelatedPairs(
        first[linked], second[linked], common_days[linked], correlation[linked]
    )


def _prefilter_pairs(
    left: np.ndarray, right: np.ndarray, search: PairSearchConfig
) -> np.ndarray:
    """Which rows of ``left`` may be linked to which of ``right``, from sums over common days."""
    has_x = 1.0 - np.isnan(left)
    has_y = 1.0 - np.isnan(right).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    days = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    squares_x = days * (x**2 @ has_y)
    squares_y = days * (has_x @ y**2)
    covariance = (
        days * (x @ y)
        - sum_x * sum_y
        + _PREFILTER_TOLERANCE * np.sqrt(squares_x * squares_y)
    )
    variance_x = np.maximum(squares_x * (1 - _PREFILTER_TOLERANCE) - sum_x**2, 0)
    variance_y = np.maximum(squares_y * (1 - _PREFILTER_TOLERANCE) - sum_y**2, 0)
    strong = covariance > search.min_correlation * np.sqrt(variance_x * variance_y)
    return strong & (days >= search.min_common_days)


def _pearson(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row by row, the days in common and the correlation over them; NaN if a side is constant."""
    common = ~np.isnan(x + y)

    def centred(values: np.ndarray) -> np.ndarray:
        # Shifting by one of the values first makes a constant row exactly zero.
        shifted = values - values.max(
            axis=1, where=common, initial=-np.inf, keepdims=True
        )
        return np.where(
            common, shifted - shifted.mean(axis=1, where=common, keepdims=True), 0
        )

    dx, dy = centred(x), centred(y)
    with np.errstate(invalid="ignore"):
        correlation = (dx * dy).sum(axis=1) / np.sqrt(
            (dx**2).sum(axis=1) * (dy**2).sum(axis=1)
        )
    return common.sum(axis=1), np.minimum(correlation, 1)
