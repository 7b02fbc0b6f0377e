"""Predict the probability that a listing's next close is a large move from its past volatility."""

from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import date_literal
from closebell.functions.prices import clip, moved_by
from closebell.models.features import with_lagged_means
from closebell.models.linear import INTERCEPT, LinearModel
from closebell.operators.series import daily_returns
from closebell.sources.scratch import materialize
from closebell.sources.store import Store
from closebell.tables import QUOTE_KEY

LARGE_MOVE_PERCENT = 5

# The features are logarithms of the listing's lagged mean absolute returns.
LARGE_MOVE = LinearModel(
    "large_move",
    "moved",
    {INTERCEPT: 7.5, "move_5": 0.0, "move_20": 2.5, "move_60": 0.0, "move_all": 0.0},
)
_VOLATILITY_FLOOR = 0.002
_ROC_BINS = 1_000


def move_examples(history: DataFrame) -> DataFrame:
    """Build the features and ``moved`` label for each quote after its listing's warm-up."""
    returns = daily_returns(history).select(
        *QUOTE_KEY,
        moved_by(LARGE_MOVE_PERCENT).alias("moved"),
        F.abs(clip(F.col("daily_return"))).alias("move"),
    )
    features = (
        F.log(F.col(name) + _VOLATILITY_FLOOR).alias(name)
        for name in LARGE_MOVE.features
    )
    return with_lagged_means(returns, "move", (5, 20, 60)).select(
        *QUOTE_KEY, "moved", *features
    )


def score_moves(store: Store, examples: DataFrame) -> DataFrame:
    """Predict each example's ``probability`` of a large move using the stored model."""
    probability = 1 / (1 + F.exp(-LARGE_MOVE.score(store)))
    return examples.select(*QUOTE_KEY, "moved", probability.alias("probability"))


def large_move_model(store: Store, history: DataFrame, holdout_from: date) -> DataFrame:
    """Train on quotes before ``holdout_from``, save the model, and score and evaluate the rest."""
    examples = materialize(move_examples(history))
    is_holdout = F.col("eod_date") >= date_literal(holdout_from)
    LARGE_MOVE.train(
        store, examples.filter(~is_holdout), LogisticRegression(regParam=1e-3, tol=1e-4)
    )
    scored = score_moves(store, examples.filter(is_holdout))
    LARGE_MOVE.report(store, {"area_under_roc": area_under_roc(scored)})
    return scored


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute ROC AUC from a fixed-size histogram to avoid a global sort."""
    bins = (
        scored.groupBy(F.floor(F.col("probability") * _ROC_BINS))
        .agg(F.count_if("moved"), F.count_if(~F.col("moved")))
        .collect()
    )
    _, positives, negatives = np.array(sorted(bins), dtype=float).reshape(-1, 3).T
    pairs = positives.sum() * negatives.sum()
    return (
        float(positives @ (negatives.cumsum() - negatives / 2) / pairs)
        if pairs
        else None
    )
