"""Tests that return vectors are fetched only for listings with similar LSH signatures."""

import numpy as np

from closebell.sketches import lookalikes
from tests.builders import make_history, collect_sorted
from tests.matrices import prices_from


def test_skewed_bucket_compares_vectors_only_for_similar_signatures(spark, monkeypatch):
    compared_symbols = set()
    original_match = lookalikes._match_across

    def match_spy(probes_df, targets_df, *args):
        compared_symbols.update(
            symbol
            for (symbol,) in collect_sorted(probes_df.union(targets_df), "symbol")
        )
        return original_match(probes_df, targets_df, *args)

    monkeypatch.setattr(lookalikes, "_match_across", match_spy)
    shared_prices, *unrelated_prices = map(
        prices_from, np.random.default_rng(4).normal(0, 0.02, (61, 70))
    )
    closes = {("X", f"S{i}"): prices for i, prices in enumerate(unrelated_prices)}
    closes |= {(f"E{i}", "WIDE"): shared_prices for i in range(40)}
    closes["X", "TRACKER"] = shared_prices * 2
    matches_df = lookalikes.approx_similar_listings(
        make_history(spark, closes), block_size=8
    )
    assert collect_sorted(matches_df, "match_symbol") == [("TRACKER",)] * 40 + [
        ("WIDE",)
    ]
    assert compared_symbols == {"WIDE", "TRACKER"}
