"""Test that price series jobs use more partitions, not larger ones, as the history grows."""

import re
from datetime import date

import numpy as np
import pytest
from closebell.analytics import correlation, market
from closebell.models.factor import market_factor
from closebell.models.large_move import large_move_model
from closebell.operators.series import listing_series
from closebell.operators.skew import ROWS_PER_PARTITION_SETTING
from closebell.sketches import summaries
from closebell.sources.store import Store
from tests.builders import make_skew_session, make_history, collect_sorted
from tests.matrices import prices_from
from tests.shuffles import get_shuffle_partitionings

LISTINGS, DAYS = 24, 70
MARCH = date(2023, 3, 15)
SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"


def scratch(df):
    return Store.scratch(df.sparkSession)


def make_random_walk_history(spark, rows_per_partition: int, rows_per_task: int = 1000):
    session = make_skew_session(spark, rows_per_task)
    session.conf.set(ROWS_PER_PARTITION_SETTING, rows_per_partition)
    returns = np.random.default_rng(0).normal(0, 0.04, (LISTINGS, DAYS))
    closes = {("X", f"S{i}"): prices_from(row) for i, row in enumerate(returns)}
    return make_history(session, closes)


@pytest.mark.parametrize("rows_per_task", [10, 1000])
def test_small_partitions_give_same_series_with_or_without_skew(spark, rows_per_task):
    series = listing_series(make_random_walk_history(spark, DAYS, rows_per_task))
    assert series.rdd.getNumPartitions() >= LISTINGS
    assert collect_sorted(series) == collect_sorted(
        listing_series(make_random_walk_history(spark, 10**9))
    )


def test_top_movers_partition_count_scales_with_history(spark):
    movers = market.top_movers(make_random_walk_history(spark, DAYS))
    assert movers.rdd.getNumPartitions() >= LISTINGS


def test_top_movers_are_unchanged_by_skew_handling(spark):
    def collect_movers(rows_per_task: int) -> list:
        large = make_random_walk_history(spark, 10 * DAYS, rows_per_task)
        small = large.filter("symbol IN ('S1', 'S2')").replace("X", "Y", "se")
        return collect_sorted(market.top_movers(large.union(small)))

    skewed = collect_movers(10)
    assert {row[0] for row in skewed} == {"X", "Y"}
    assert skewed == collect_movers(1000)


def test_quantiles_of_unskewed_exchanges_need_no_extra_shuffle(spark):
    quantiles = summaries.approx_return_quantiles(
        make_random_walk_history(spark, DAYS, 10_000)
    )
    assert len(get_shuffle_partitionings(quantiles)) == 1
    assert quantiles.rdd.getNumPartitions() > LISTINGS // 2


def test_quantiles_are_unchanged_by_skew_handling(spark):
    def collect_quantiles(rows_per_task: int) -> list:
        large = make_random_walk_history(spark, 10 * DAYS, rows_per_task)
        small = large.filter("symbol IN ('S1', 'S2')").replace("X", "Y", "se")
        return collect_sorted(summaries.approx_return_quantiles(large.union(small)))

    unskewed = collect_quantiles(10_000)
    counts = {se: count for se, _, count, _ in unskewed}
    assert counts == {"X": LISTINGS * (DAYS - 1), "Y": 2 * (DAYS - 1)}
    assert collect_quantiles(1000) == collect_quantiles(50) == unskewed


def test_pair_search_partition_count_scales_with_replication(spark):
    def find_pairs(rows_per_partition: int, block_size: int):
        config = correlation.PairSearchConfig(
            min_correlation=0.1, block_size=block_size
        )
        return correlation.find_correlated_pairs(
            make_random_walk_history(spark, rows_per_partition), config
        )

    coarse = find_pairs(DAYS, LISTINGS // 2)
    fine = find_pairs(DAYS, LISTINGS // 4)
    assert (coarse.rdd.getNumPartitions(), fine.rdd.getNumPartitions()) == (6, 12)
    expected = collect_sorted(find_pairs(10**9, LISTINGS).drop("correlation"))
    assert expected and collect_sorted(fine.drop("correlation")) == expected


def test_comovement_groups_are_independent_of_edge_partitioning(spark, monkeypatch):
    partition_counts = []
    original_components = correlation.connected_components

    def components_spy(edges, scope):
        partition_counts.append(edges.rdd.getNumPartitions())
        return original_components(edges, scope)

    def collect_groups(rows_per_partition: int) -> list:
        config = correlation.PairSearchConfig(
            min_correlation=0.28, block_size=LISTINGS // 4
        )
        history = make_random_walk_history(spark, rows_per_partition)
        return collect_sorted(correlation.find_comovement_groups(history, config))

    monkeypatch.setattr(correlation, "connected_components", components_spy)
    actual = collect_groups(DAYS)
    assert partition_counts == [12] and max(size for *_, size in actual) > 1
    assert actual == collect_groups(10**9)


@pytest.mark.parametrize("blocks, partitions", [(2, 6), (4, 12)])
def test_replication_and_pair_search_use_same_partition_count(
    spark, blocks, partitions
):
    config = correlation.PairSearchConfig(block_size=LISTINGS // blocks)
    pairs = correlation.find_correlated_pairs(
        make_random_walk_history(spark, DAYS), config
    )
    search_shuffle, replication_shuffle, *_ = (
        re.sub(r"#\d+", "", shuffle) for shuffle in get_shuffle_partitionings(pairs)
    )
    assert search_shuffle.startswith(f"hashpartitioning(se, low, high, {partitions})")
    assert replication_shuffle.startswith(f"hashpartitioning(se, symbol, {partitions})")


def test_high_partition_count_reduces_input_split_size(spark, tmp_path):
    path = str(tmp_path / "history")
    make_random_walk_history(spark, DAYS).repartition(LISTINGS).write.parquet(path)

    def read_series(rows_per_partition: int) -> tuple[int, list]:
        history = make_random_walk_history(
            spark, rows_per_partition
        ).sparkSession.read.parquet(path)
        series = listing_series(history)
        return history.rdd.getNumPartitions(), collect_sorted(series)

    (baseline_splits, expected), (splits, series) = read_series(DAYS), read_series(8)
    assert splits > 2 * baseline_splits
    assert series == expected


@pytest.mark.parametrize("rows_per_partition, chosen", [(8, "64m"), (DAYS, None)])
def test_split_size_is_unchanged_if_configured_or_history_is_small(
    spark, rows_per_partition, chosen
):
    history = make_random_walk_history(spark, rows_per_partition)
    if chosen:
        history.sparkSession.conf.set(SPLIT_SIZE_SETTING, chosen)
    listing_series(history)
    assert history.sparkSession.conf.get(SPLIT_SIZE_SETTING, None) == chosen
