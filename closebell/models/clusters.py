"""Cluster listings by price, volume and volatility, to support per-cluster alert thresholds."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.prices import clip, relative_change
from closebell.models.features import WARM_UP_ROWS
from closebell.operators.series import listing_series, with_previous_close
from closebell.sources.store import Store
from closebell.tables import LISTING, TableSpec

# One row per cluster: its centre in standardised feature space, and the scaling parameters.
CLUSTER_CENTRES = TableSpec(
    "cluster_centres",
    {
        "cluster": "int",
        **dict.fromkeys(["centre", "means", "deviations"], "array<double>"),
    },
)

# k-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 4
_MIN_STDDEV = 1e-12


def build_listing_profiles(history_df: DataFrame) -> DataFrame:
    """Compute the mean close, volume and absolute return for each listing with enough returns."""
    abs_return = F.abs(clip(relative_change(F.col("close"), F.col("prev_close"))))
    profiles_df = (
        with_previous_close(listing_series(history_df))
        .groupBy(*LISTING)
        .agg(
            F.avg(F.col("close").cast("double")).alias("mean_close"),
            F.avg(F.greatest("volume", F.lit(0))).alias("mean_volume"),
            F.avg(abs_return).alias("mean_move"),
            F.count("prev_close").alias("returns"),
        )
    )
    return profiles_df.filter(F.col("returns") >= WARM_UP_ROWS).drop("returns")


def train_clusters(store: Store, profiles_df: DataFrame, num_clusters: int = 5) -> None:
    """Fit k-means and store the cluster centres with the feature scaling parameters."""
    num_listings, means, stddevs = profiles_df.agg(
        F.count("*"),
        F.array(*map(F.avg, _feature_columns())),
        F.array(*map(F.stddev_pop, _feature_columns())),
    ).first()
    if not num_listings:
        return
    features = array_to_vector(F.array(*_standardise_features(means, stddevs)))
    best_model = _fit_best_model(
        profiles_df.select(features.alias("features")), num_clusters
    )
    centres = [
        {"cluster": cluster_id, "centre": centre, "means": means, "deviations": stddevs}
        for cluster_id, centre in enumerate(
            sorted(map(list, best_model.clusterCenters()))
        )
    ]
    store[CLUSTER_CENTRES].overwrite(
        store.spark.createDataFrame(pa.Table.from_pylist(centres))
    )


def assign_clusters(store: Store, profiles_df: DataFrame) -> DataFrame:
    """Assign each listing, including unseen ones, the ``cluster`` of the nearest stored centre."""
    candidates = []
    for cluster_id, centre, means, stddevs in store[CLUSTER_CENTRES].read().collect():
        features = _standardise_features(means, stddevs)
        distance = sum(
            (feature - coord) ** 2 for feature, coord in zip(features, centre)
        )
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(cluster_id).alias("cluster"))
        )
    nearest = (
        F.array_min(F.array(*candidates))["cluster"] if candidates else F.lit(None)
    )
    return profiles_df.withColumn("cluster", nearest.cast("int"))


def _feature_columns() -> list[Column]:
    return [F.log("mean_close"), F.log1p("mean_volume"), F.col("mean_move")]


def _standardise_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for feature, mean, stddev in zip(_feature_columns(), means, stddevs)
    ]


def _fit_best_model(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    @inheritable_thread_target(features_df.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, maxIter=30, tol=0.02).fit(features_df)

    with ThreadPoolExecutor(_NUM_RESTARTS) as pool:
        return min(
            pool.map(fit, range(_NUM_RESTARTS)),
            key=lambda model: model.summary.trainingCost,
        )
