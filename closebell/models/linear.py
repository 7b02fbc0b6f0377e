"""Linear models persisted as tables of weights."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import Predictor
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.sources.store import Store
from closebell.tables import TableSpec

logger = logging.getLogger(__name__)

INTERCEPT = "intercept"
# ``is_learnt`` is false for default weights, and for the metrics of a model that uses them.
_PARAMETER_TYPES = {"name": "string", "value": "double", "is_learnt": "boolean"}


@dataclass(frozen=True)
class LinearModel:
    """A linear model's name, label column and fallback weights for when there is no training data.

    The keys of ``default_weights``, other than the intercept, also define the feature columns.
    """

    name: str
    label: str
    default_weights: Mapping[str, float]

    @property
    def features(self) -> list[str]:
        return [name for name in self.default_weights if name != INTERCEPT]

    @property
    def weights_table(self) -> TableSpec:
        return TableSpec(f"{self.name}_weights", _PARAMETER_TYPES)

    @property
    def metrics_table(self) -> TableSpec:
        return TableSpec(f"{self.name}_metrics", _PARAMETER_TYPES)

    def train(self, store: Store, examples: DataFrame, estimator: Predictor) -> None:
        """Fit the estimator and save its weights. With no examples, save the flagged defaults."""
        if examples.isEmpty():
            logger.warning(
                "%s has nothing to learn from and keeps its default weights", self.name
            )
            _save_parameters(
                store, self.weights_table, self.default_weights, is_learnt=False
            )
            return
        assembler = VectorAssembler(inputCols=self.features, outputCol="features")
        labelled = examples.withColumn("label", F.col(self.label).cast("double"))
        model = estimator.fit(assembler.transform(labelled))
        weights = dict(
            zip([INTERCEPT, *self.features], [model.intercept, *model.coefficients])
        )
        _save_parameters(store, self.weights_table, weights, is_learnt=True)

    def score(self, store: Store) -> Column:
        """Build the linear predictor expression from the stored weights."""
        weights = dict(
            store[self.weights_table].read().select("name", "value").collect()
        )
        if not weights:
            raise LookupError(f"{self.name} has not been trained in {store.root}")
        intercept = F.lit(weights.pop(INTERCEPT))
        return sum(
            (F.col(name) * weight for name, weight in sorted(weights.items())),
            intercept,
        )

    def report(self, store: Store, metrics: Mapping[str, float | None]) -> None:
        """Log and save the model's evaluation metrics."""
        is_learnt = store[self.weights_table].read().first().is_learnt
        logger.info(
            "%s%s: %s", self.name, "" if is_learnt else " (default weights)", metrics
        )
        _save_parameters(store, self.metrics_table, metrics, is_learnt)


def _save_parameters(
    store: Store, table: TableSpec, params: Mapping[str, float | None], is_learnt: bool
) -> None:
    rows = pa.table(
        {"name": list(params), "value": pa.array(params.values(), pa.float64())}
    )
    store[table].overwrite(
        store.spark.createDataFrame(rows).withColumn("is_learnt", F.lit(is_learnt))
    )
