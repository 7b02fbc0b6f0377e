"""Test model accuracy on holdout quotes and against exact reference solutions."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from closebell.models import clusters, factor, large_move, volume
from closebell.models.queries import HOLDOUT_FROM
from closebell.sources.store import read_table
from closebell.tables import HISTORY, LISTING, PRICES, QUOTE_KEY, VALUES
from tests.builders import at, make_history, collect_sorted
from tests.matrices import clipped_vectors, prices_from, returns_by_date


@pytest.fixture(scope="module")
def history(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", HISTORY)


def exact_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_large_move_auc_is_comparable_to_volatility_baseline(
    spark, store, data_root, scale
):
    history = read_table(spark, f"{data_root}/{scale}", HISTORY)
    scored = large_move.large_move_model(store, history, HOLDOUT_FROM).toPandas()
    volatility = returns_by_date(history).apply(
        lambda returns: returns.dropna().abs().rolling(20).mean().shift()
    )
    baseline = scored.apply(
        lambda row: volatility[row.se, row.symbol][row.eod_date], axis=1
    )
    auc = exact_auc(scored.probability, scored.moved)
    assert len(scored) == volatility[volatility.index >= HOLDOUT_FROM].count().sum()
    assert auc >= exact_auc(baseline, scored.moved) - 0.02
    assert scored.probability.mean() == pytest.approx(scored.moved.mean(), abs=0.05)
    metrics = collect_sorted(store[large_move.LARGE_MOVE.metrics_table].read())
    assert metrics == [("area_under_roc", pytest.approx(auc, abs=1e-3), True)]


@pytest.mark.parametrize("holdout_from", [date(2020, 1, 1), date(2023, 2, 15)])
def test_models_handle_empty_or_constant_training_data(spark, store, holdout_from):
    history = make_history(spark, {("X", "A"): [10] * 50})
    probabilities = (
        large_move.large_move_model(store, history, holdout_from).toPandas().probability
    )
    assert len(probabilities) and probabilities.between(0, 0.01).all()
    forecasts = volume.volume_forecast(store, history, holdout_from).toPandas()
    assert list(forecasts.predicted_log_volume) == pytest.approx(
        list(forecasts.log_volume)
    )
    for model in (large_move.LARGE_MOVE, volume.VOLUME_FORECAST):
        for table in (model.weights_table, model.metrics_table):
            assert set(collect_sorted(store[table].read(), "is_learnt")) == {
                (holdout_from.year == 2023,)
            }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_volume_forecast_outperforms_naive_baselines(spark, store, data_root, scale):
    history = read_table(spark, f"{data_root}/{scale}", HISTORY)
    forecasts = volume.volume_forecast(store, history, HOLDOUT_FROM).toPandas()
    latest = (
        history.toPandas()
        .sort_values("load_date")
        .drop_duplicates(QUOTE_KEY, keep="last")
    )
    traded = latest[latest.volume > 0].sort_values(QUOTE_KEY)
    actual = np.log(traded.volume)
    by_listing = actual.groupby([traded.se, traded.symbol])
    mean_20 = by_listing.transform(lambda values: values.rolling(20).mean().shift())
    holdout_mask = mean_20.notna() & (traded.eod_date >= HOLDOUT_FROM)
    errors = {
        "rmse": forecasts.predicted_log_volume - forecasts.log_volume,
        "rmse_of_previous": (by_listing.shift() - actual)[holdout_mask],
        "rmse_of_mean_20": (mean_20 - actual)[holdout_mask],
    }
    rmse_scores = {name: np.sqrt((error**2).mean()) for name, error in errors.items()}
    assert len(forecasts) == holdout_mask.sum()
    assert min(rmse_scores, key=rmse_scores.get) == "rmse"
    metrics_df = store[volume.VOLUME_FORECAST.metrics_table].read()
    assert dict(collect_sorted(metrics_df, "name", "value")) == pytest.approx(
        rmse_scores
    )


@pytest.mark.parametrize(
    ("examples", "model"),
    [
        (large_move.move_examples, large_move.LARGE_MOVE),
        (volume.volume_examples, volume.VOLUME_FORECAST),
    ],
)
def test_features_do_not_leak_current_or_future_quotes(history, examples, model):
    multiplier = F.when(F.expr("eod_date >= DATE '2023-11-01'"), 3).otherwise(1)
    perturbed_df = history.withColumns(
        {name: F.col(name) * multiplier for name in VALUES}
    )
    before, after = (
        collect_sorted(
            examples(df).where("eod_date = DATE '2023-11-01'"),
            *LISTING,
            *model.features,
        )
        for df in (history, perturbed_df)
    )
    assert before and before == after


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    groups = (points[labels == label] for label in np.unique(labels))
    return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)


def converged_labels(points: np.ndarray, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(100):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return labels


def test_cluster_inertia_is_close_to_best_kmeans_restart(store, history):
    profiles = clusters.build_listing_profiles(history)
    clusters.train_clusters(store, profiles)
    result = clusters.assign_clusters(store, profiles).toPandas()
    features = np.transpose(
        [np.log(result.mean_close), np.log1p(result.mean_volume), result.mean_move]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    min_inertia = min(
        compute_inertia(points, converged_labels(points, seed)) for seed in range(30)
    )
    assert set(result.cluster) == set(range(5))
    assert compute_inertia(points, result.cluster.to_numpy()) <= 1.1 * min_inertia


def test_identical_listings_share_one_cluster(spark, store):
    profiles = clusters.build_listing_profiles(
        make_history(spark, {("X", s): ["0.1"] * 21 for s in "ABC"})
    )
    clusters.train_clusters(store, profiles)
    assert (
        collect_sorted(clusters.assign_clusters(store, profiles), "cluster")
        == [(0,)] * 3
    )


@pytest.mark.parametrize("basis_cells", [factor.MAX_BASIS_CELLS, 10_000])
def test_exposures_match_a_singular_value_decomposition(store, history, basis_cells):
    vectors = clipped_vectors(history)
    expected = vectors.T @ np.linalg.svd(vectors).U[:, 0]
    expected *= np.sign(expected.sum())
    actual = factor.market_factor(store, history, basis_cells).collect()
    assert len(actual) == len(expected)
    for se, symbol, _, row_norm, exposure in actual:
        assert row_norm == pytest.approx(np.linalg.norm(vectors[se, symbol]))
        assert exposure == pytest.approx(expected[se, symbol], abs=1e-4 * row_norm)


@pytest.fixture(scope="module")
def two_factors(spark):
    """Build five years of history for listings driven by one of two nearly equally strong factors."""
    rng = np.random.default_rng(4)
    factor_a, factor_b = np.linalg.qr(rng.standard_normal((1300, 2))).Q.T
    returns = (
        [0.5 * factor_a] * 15
        + [0.4995 * factor_b] * 15
        + list(rng.normal(0, 0.03, (30, 1300)))
    )
    return make_history(
        spark, {("X", f"S{n}"): 1000 * prices_from(r) for n, r in enumerate(returns)}
    )


@pytest.mark.parametrize("basis_cells", [factor.MAX_BASIS_CELLS, 1])
def test_separates_nearly_equal_factors_over_long_history(
    store, two_factors, basis_cells
):
    test_exposures_match_a_singular_value_decomposition(store, two_factors, basis_cells)


def test_unconverged_factor_is_not_stored(store, two_factors, monkeypatch):
    monkeypatch.setattr(factor, "_MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        factor.market_factor(store, two_factors, basis_cells=1)
    assert store[factor.MARKET_FACTOR].version == 0
