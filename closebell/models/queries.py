"""Queries that train models on a data directory's quote history, using a scratch store."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from closebell.models import clusters, factor, large_move, volume
from closebell.sources.scratch import materialize
from closebell.sources.store import Store, read_table
from closebell.tables import HISTORY

# Models are trained on data before this date and applied to the rest.
HOLDOUT_FROM = date(2023, 10, 1)


def large_move_model(
    spark: SparkSession, data_dir: str, split: date = HOLDOUT_FROM
) -> DataFrame:
    """Predict the probability of a 5% move using logistic regression.

    Returns one row per quote on or after the split date that has at least 20 prior returns, with
    the predicted probability and the actual outcome.
    """
    history = read_table(spark, data_dir, HISTORY)
    return large_move.large_move_model(Store.scratch(spark), history, split)


def volume_forecast(
    spark: SparkSession, data_dir: str, split: date = HOLDOUT_FROM
) -> DataFrame:
    """Forecast daily volume from each listing's prior days using linear regression.

    Returns one row per traded quote on or after the split date that has at least 20 prior traded
    quotes, with actual and forecast log volume.
    """
    return volume.volume_forecast(
        Store.scratch(spark), read_table(spark, data_dir, HISTORY), split
    )


def listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the listings into five peer groups using k-means.

    Returns one row per listing with at least 20 returns: its mean close, volume and absolute
    return, and its cluster.
    """
    store = Store.scratch(spark)
    profiles = materialize(
        clusters.build_listing_profiles(read_table(spark, data_dir, HISTORY))
    )
    clusters.train_clusters(store, profiles)
    return clusters.assign_clusters(store, profiles)


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate market-wide from idiosyncratic moves using the first principal component.

    Returns one row per listing with at least 60 returns. The ratio of ``exposure`` to ``row_norm``
    measures how closely the listing tracks the market.
    """
    return factor.market_factor(
        Store.scratch(spark), read_table(spark, data_dir, HISTORY)
    )
