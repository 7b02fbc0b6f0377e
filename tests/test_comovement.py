"""Check correlated pairs, comovement groups and similar listings against dense brute force."""

from itertools import combinations

import numpy as np
import pytest

from closebell.analytics.correlation import (
    PairSearchConfig,
    find_comovement_groups,
    find_correlated_pairs,
)
from closebell.sketches.lookalikes import approx_similar_listings, choose_lsh_params
from closebell.sources.store import read_table
from closebell.tables import HISTORY
from tests.builders import make_history, collect_sorted
from tests.matrices import clipped_vectors, prices_from, returns_by_date

CHAIN_SYMBOLS = [f"C{number:02}" for number in np.random.default_rng(0).permutation(14)]
SEARCH_CONFIGS = [
    PairSearchConfig(),
    PairSearchConfig(block_size=4),
    PairSearchConfig(block_size=12, strip_size=2),
]


@pytest.fixture(scope="module")
def history(spark):
    """Build a price history with a chain of listings in which only neighbours correlate.

    Also includes listings with gaps, outliers and trading halts.
    """
    rng = np.random.default_rng(1)
    factor_a, factor_b, shared_returns = rng.normal(0, 0.02, (3, 150))
    closes = {
        ("X", symbol): prices_from(
            np.cos(step / 3) * factor_a + np.sin(step / 3) * factor_b
        )
        for step, symbol in enumerate(CHAIN_SYMBOLS)
    }
    prices = list(prices_from(shared_returns))
    closes["X", "EARLY"] = prices[:100]
    closes["X", "SIXTY"] = (
        [None] * 39 + prices[39:100] + list(prices_from(rng.normal(0, 0.3, 9)))
    )
    closes["X", "TOO_FEW"] = [None] * 40 + prices[40:]
    closes["X", "OUTLIER"] = prices[:120] + [10**12]
    closes["X", "HALTED"] = closes["X", "HALTED_TOO"] = [5] * 150
    closes["X", "YOUNG"] = [1]
    closes["Y", "EARLY"] = prices
    return make_history(spark, closes)


@pytest.mark.parametrize("search", SEARCH_CONFIGS)
def test_correlated_pairs_match_brute_force_for_any_block_size(history, search):
    returns = returns_by_date(history)["X"]
    correlations = returns.corr(min_periods=60)
    expected = [
        (
            a,
            b,
            len(returns[[a, b]].dropna()),
            pytest.approx(correlations[a][b], abs=1e-12),
        )
        for a, b in combinations(returns.columns, 2)
        if correlations[a][b] >= 0.9
    ]
    actual = collect_sorted(find_correlated_pairs(history, search).drop("se"))
    assert actual == expected
    assert ("EARLY", "SIXTY", 60) in [row[:3] for row in actual]


@pytest.mark.parametrize("search", SEARCH_CONFIGS)
def test_comovement_groups_are_transitive_across_blocks(history, search):
    groups_df = find_comovement_groups(history, search).filter("se = 'X'")
    assert {symbol: tuple(group) for _, symbol, *group in groups_df.collect()} == {
        **dict.fromkeys(CHAIN_SYMBOLS, ("C00", 14)),
        **dict.fromkeys(["EARLY", "OUTLIER", "SIXTY"], ("EARLY", 3)),
        **{
            symbol: (symbol, 1)
            for symbol in ["HALTED", "HALTED_TOO", "TOO_FEW", "YOUNG"]
        },
    }


def assert_finds_similar_listings(history_df, **options):
    vectors = clipped_vectors(history_df)
    unit_vectors = vectors / np.sqrt((vectors**2).sum())
    cosines = unit_vectors.T @ unit_vectors
    symbols = np.array([symbol for _, symbol in cosines.columns])
    expected_count = ((cosines >= 0.9) & (symbols[:, None] != symbols)).any().sum()

    matches = approx_similar_listings(history_df, **options).collect()
    assert len({row[:2] for row in matches}) == len(matches) >= 0.9 * expected_count > 0
    for se, symbol, match_se, match_symbol, similarity in matches:
        assert symbol != match_symbol and similarity >= 0.9
        assert similarity == pytest.approx(
            cosines[se, symbol][match_se, match_symbol], abs=1e-10
        )


def test_finds_similar_listings_in_sample_data(spark, data_root):
    assert_finds_similar_listings(read_table(spark, f"{data_root}/sf0.01", HISTORY))


def test_finds_near_threshold_matches_with_small_buckets(spark):
    rng = np.random.default_rng(2)
    closes = {}
    for i in range(60):
        base_returns, noise = rng.normal(0, 0.02, (2, 80))
        closes["X", f"A{i}"] = prices_from(base_returns)
        closes["Y", f"B{i}"] = prices_from(base_returns + 0.42 * noise)
    assert_finds_similar_listings(make_history(spark, closes), block_size=8)


def test_listings_of_cross_listed_symbol_match_single_tracker(spark):
    rng = np.random.default_rng(3)
    prices = prices_from(rng.normal(0, 0.02, 70))
    closes = {(f"E{i}", "WIDE"): prices for i in range(60)}
    closes |= {("X", "TRACKER"): prices * 2, ("X", "HALTED"): [5] * 70}
    assert_finds_similar_listings(make_history(spark, closes), block_size=8)


def test_lsh_hashing_cost_grows_sublinearly_with_listing_count():
    small_cost, large_cost = (
        choose_lsh_params(num_listings, 0.9, 512)[0] for num_listings in (10**5, 10**8)
    )
    assert small_cost < large_cost < 6 * small_cost
