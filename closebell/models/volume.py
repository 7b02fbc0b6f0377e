"""Forecast each quote's volume as a baseline for volume alerts and partial load detection."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import date_literal
from closebell.models.features import with_lagged_means
from closebell.models.linear import INTERCEPT, LinearModel
from closebell.operators.series import listing_quotes
from closebell.sources.scratch import materialize
from closebell.sources.store import Store
from closebell.tables import QUOTE_KEY

_SPANS = (1, 2, 5, 20)
# One-hot encoded, with Monday as the reference category.
_WEEKDAYS = ("tuesday", "wednesday", "thursday", "friday")

VOLUME_FORECAST = LinearModel(
    "volume_forecast",
    "log_volume",
    {f"log_volume_{span}": 1 / len(_SPANS) for span in _SPANS}
    | dict.fromkeys([INTERCEPT, "log_volume_all", *_WEEKDAYS], 0.0),
)


def volume_examples(history: DataFrame) -> DataFrame:
    """Build the features and ``log_volume`` label for each traded quote after the warm-up."""
    traded = listing_quotes(history).filter(F.col("volume") > 0)
    volumes = traded.select(*QUOTE_KEY, F.log("volume").alias("log_volume"))
    weekday_dummies = {
        name: (F.weekday("eod_date") == index).cast("double")
        for index, name in enumerate(_WEEKDAYS, start=1)
    }
    return with_lagged_means(volumes, "log_volume", _SPANS).withColumns(weekday_dummies)


def volume_forecast(store: Store, history: DataFrame, holdout_from: date) -> DataFrame:
    """Train on quotes before ``holdout_from``, save the model and forecast the rest.

    RMSE is reported for the model and two naive baselines: the previous volume and the recent mean.
    """
    examples = materialize(volume_examples(history))
    is_holdout = F.col("eod_date") >= date_literal(holdout_from)
    one_pass_ridge = LinearRegression(solver="normal", regParam=1e-4)
    VOLUME_FORECAST.train(store, examples.filter(~is_holdout), one_pass_ridge)
    forecasts = examples.filter(is_holdout).withColumn(
        "predicted_log_volume", VOLUME_FORECAST.score(store)
    )
    metrics = forecasts.agg(
        _rmse("predicted_log_volume").alias("rmse"),
        _rmse("log_volume_1").alias("rmse_of_previous"),
        _rmse("log_volume_20").alias("rmse_of_mean_20"),
    )
    VOLUME_FORECAST.report(store, metrics.first().asDict())
    return forecasts.select(*QUOTE_KEY, "log_volume", "predicted_log_volume")


def _rmse(prediction_col: str) -> Column:
    return F.sqrt(F.avg((F.col(prediction_col) - F.col("log_volume")) ** 2))
