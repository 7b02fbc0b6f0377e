"""Test per-series alerts and analytics at rule boundaries and at the limits of the price type."""

from datetime import date

import numpy as np
import pytest

from closebell.alerts import signals
from closebell.alerts.triage import classify_alerts
from closebell.analytics import market, performance
from closebell.history import upkeep
from closebell.history.splits import split_adjusted_history
from closebell.operators.series import current_quotes
from closebell.tables import HISTORY
from tests.builders import (
    at,
    make_df,
    make_history,
    jan,
    price,
    quote,
    collect_sorted,
    weekdays,
)


def test_movers_are_ranked_by_exact_ratio_and_then_by_symbol(spark):
    closes = {
        ("X", "A"): ["99999999999998", "99999999999999"],
        ("X", "B"): ["99999999999997", "99999999999998"],
        ("X", "C"): ["0.1", "0.3"],
        ("X", "D"): ["1", "3"],
    }
    ranked = collect_sorted(
        market.top_movers(make_history(spark, closes)), "place", "symbol"
    )
    assert ranked == [(1, "C"), (2, "D"), (3, "B"), (4, "A")]


def test_max_drawdown_reports_earliest_on_tie(spark):
    closes = {("X", "A"): ["0.3", "0.3", "0.1", "0.3", 3, 1], ("X", "RISING"): [1, 2]}
    (drawdown,) = performance.max_drawdown(make_history(spark, closes)).collect()
    assert [
        drawdown[name].day for name in ("peak_date", "trough_date", "recovery_date")
    ] == [2, 4, 5]


def test_trailing_stop_resets_after_each_alert(spark):
    history = make_history(
        spark, {("X", "A"): [100, 100, "85.0001", 85, 80, 90, None, "76.5", 1]}
    )
    assert collect_sorted(
        signals.trailing_stop_alerts(history), "alert_no", "close", "peak_close"
    ) == [
        (1, 85, 100),
        (2, price("76.5"), 90),
        (3, 1, price("76.5")),
    ]


def test_equal_moving_averages_are_not_a_crossover(spark):
    history = make_history(spark, {("X", "A"): ["0.1"] * 5 + ["0.1001"] * 5})
    crossovers = signals.average_cross_alerts(history, fast=2, slow=3)
    assert [row.direction for row in crossovers.orderBy("eod_date").collect()] == [
        "up",
        "down",
    ]


def test_volume_spike_threshold_is_exact_near_bigint_max(spark):
    baseline = (2**63 - 1) // 5
    rows = [
        quote(jan(day), 1, symbol, volume=volume)
        for symbol, last_volume in [("AT", baseline * 5), ("UNDER", baseline * 5 - 1)]
        for day, volume in enumerate([baseline] * 20 + [last_volume], start=1)
    ]
    assert collect_sorted(
        signals.volume_spike_alerts(make_df(spark, HISTORY, rows)), "symbol"
    ) == [("AT",)]


def test_merge_replaces_whole_exchange_days_and_is_idempotent(spark, store):
    existing = [quote(jan(2), 1, "A"), quote(jan(2), 1, "B"), quote(jan(3), 1, "B")]
    store[upkeep.MERGED_QUOTES].append(make_df(spark, HISTORY, existing))
    incoming = make_df(
        spark, HISTORY, [quote(jan(2), 2, "A"), quote(jan(2), None, "C")]
    )
    changes = [
        collect_sorted(upkeep.merge_quotes(store, incoming), "symbol", "action")
        for _ in range(2)
    ]
    assert changes == [[("A", "update"), ("B", "delete"), ("C", "insert")], []]
    merged = collect_sorted(
        store[upkeep.MERGED_QUOTES].read(), "eod_date", "symbol", "close"
    )
    assert merged == [(jan(2), "A", 2), (jan(2), "C", None), (jan(3), "B", 1)]


def test_compaction_preserves_current_quotes_and_is_idempotent(store, data_root):
    store.adopt(f"{data_root}/sf0.001")
    original = store[HISTORY].read()
    upkeep.compact_history(store, jan(17))
    compacted = store[HISTORY].read()
    upkeep.compact_history(store, jan(17))
    assert compacted.count() < original.distinct().count()
    assert collect_sorted(current_quotes(compacted)) == collect_sorted(
        current_quotes(original)
    )
    assert collect_sorted(store[HISTORY].read()) == collect_sorted(compacted)


def test_compaction_can_be_limited_to_selected_partitions(spark, store):
    february = date(2024, 2, 1)
    store[HISTORY].append(
        make_df(spark, HISTORY, [quote(jan(2), 1), quote(february, 2)] * 2)
    )
    upkeep.compact_history(store, february, only=[jan(31)])
    assert collect_sorted(store[HISTORY].read(), "close") == [(1,), (2,), (2,)]


def test_distinguishes_splits_from_bad_prices_and_crashes(spark):
    closes = {
        ("X", "TWICE"): [60] * 6 + [20] * 6 + [200] * 6,
        ("X", "TYPO"): [10] * 6 + [100, 100] + [10] * 6,
        ("X", "CRASH"): [100] * 6 + [65] * 6,
        ("X", "RESUMED"): [100] * 6 + [None] * 20 + [50] * 6,
        ("X", "TOO_NEW"): [100] * 6 + [50, 50],
    }
    adjusted = split_adjusted_history(make_history(spark, closes))
    splits = collect_sorted(
        adjusted.filter("split_ratio != 1"), "symbol", "split_ratio"
    )
    assert splits == [("TWICE", 0.1), ("TWICE", 3)]
    for row in adjusted.filter("symbol = 'TWICE'").collect():
        assert row.adjusted_close == pytest.approx(200)
        assert row.adjusted_close * row.adjusted_volume == pytest.approx(
            float(row.close) * 100
        )
        assert (row.adjusted_return or 0) == pytest.approx(0)


def test_detects_simple_split_ratios_and_ignores_crashes(spark):
    ratios = {
        "A": 3 / 2,
        "B": 7,
        "C": 1 / 12,
        "D": 1 / 30,
        "E": 1 / 250,
        "CRASH": 1 / 0.56,
    }
    noise = np.exp(np.random.default_rng(7).normal(0, 0.01, 40).cumsum())
    closes = {
        (se, symbol): 840 * path / np.where(np.arange(40) < 20, 1, ratio)
        for symbol, ratio in ratios.items()
        for se, path in [("STILL", 1), ("NOISY", noise)]
    }
    splits = split_adjusted_history(make_history(spark, closes)).filter(
        "split_ratio != 1"
    )
    expected = [(symbol, pytest.approx(ratios[symbol])) for symbol in "AABBCCDDEE"]
    assert collect_sorted(splits, "symbol", "split_ratio") == expected


def test_small_split_ratio_requires_sustained_volume_change(spark):
    volumes = {
        "SPLIT": [400] * 6 + [500] * 6,
        "BAD_DAY": [400] * 6 + [3000, 900] + [400] * 4,
    }
    rows = [
        quote(day, close, symbol, volume=volume)
        for symbol, daily_volumes in volumes.items()
        for day, close, volume in zip(
            weekdays(jan(1), 12), [100] * 6 + [80] * 6, daily_volumes
        )
    ]
    splits = split_adjusted_history(make_df(spark, HISTORY, rows)).filter(
        "split_ratio != 1"
    )
    assert collect_sorted(splits, "symbol", "split_ratio") == [("SPLIT", 1.25)]


def test_detects_injected_splits_in_noisy_series(spark):
    rng = np.random.default_rng(5)
    closes, injected = {}, set()
    for i in range(120):
        series = 500 * np.exp(rng.normal(0, 0.03, 60).cumsum())
        if i % 2:
            ratio = rng.choice([2, 3, 5, 0.1])
            series[rng.integers(10, 50) :] /= ratio
            injected.add((f"S{i}", ratio))
        else:
            series[rng.integers(60)] *= 10
        closes["X", f"S{i}"] = series
    splits = split_adjusted_history(make_history(spark, closes)).filter(
        "split_ratio != 1"
    )
    detected = set(collect_sorted(splits, "symbol", "split_ratio"))
    assert detected <= injected and len(detected) >= 0.95 * len(injected)


def test_triage_classifies_cause_of_each_move_alert(spark):
    closes = {
        ("X", "SPLIT"): [60] * 4 + [30] * 4,
        ("X", "TYPO"): [10, 100, 10],
        ("X", "RESUMED"): [10] + [None] * 9 + [12],
        ("X", "REAL"): [10, 12, 10],
    }
    intraday = [
        quote(jan(2), 10, "OPEN"),
        quote(jan(3), 12, "OPEN", loaded=at(jan(3), 12)),
    ]
    history = make_history(spark, closes).union(make_df(spark, HISTORY, intraday))
    assert collect_sorted(classify_alerts(history), "symbol", "cause") == [
        ("OPEN", "unfinished_day"),
        ("REAL", "market"),
        ("REAL", "market"),
        ("RESUMED", "after_gap"),
        ("SPLIT", "split"),
        ("TYPO", "after_bad_price"),
        ("TYPO", "bad_price"),
    ]


def test_triage_does_not_classify_artefacts_as_market_moves_on_latest_date(spark):
    closes = {
        ("X", "SPLIT"): [60] * 5 + [30],
        ("X", "TENFOLD"): [10] * 5 + [100],
        ("X", "ODD_FACTOR"): [10] * 5 + [63.7],
        ("X", "OFF_RANGE"): [10] * 5,
        ("X", "LONE"): [10] * 5 + [17],
        ("Y", "LONE"): [10] * 6,
        ("X", "CRASH"): [100] * 5 + [56],
        ("Y", "CRASH"): [100] * 5 + [57],
    }
    out_of_range = {**quote(date(2023, 1, 9), 10, "OFF_RANGE"), "close": price(13)}
    history = make_history(spark, closes).union(make_df(spark, HISTORY, [out_of_range]))
    assert collect_sorted(classify_alerts(history), "symbol", "cause") == [
        ("CRASH", "market"),
        ("CRASH", "market"),
        ("LONE", "bad_price"),
        ("ODD_FACTOR", "unconfirmed"),
        ("OFF_RANGE", "bad_price"),
        ("SPLIT", "unconfirmed"),
        ("TENFOLD", "unconfirmed"),
    ]


def test_spike_reverting_after_two_quotes_is_classified_as_bad_price(spark):
    causes = classify_alerts(
        make_history(spark, {("X", "A"): [10] * 4 + [100, 101] + [10] * 4})
    )
    assert collect_sorted(causes, "close", "cause") == [
        (10, "after_bad_price"),
        (100, "bad_price"),
    ]
