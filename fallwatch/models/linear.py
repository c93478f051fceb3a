"""Linear models fitted with MLlib and evaluated as native column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallwatch.models.storage import PersistenceMixin


def _impute_inputs(fallbacks: Mapping[str, float]) -> dict[str, Column]:
    return {
        name: F.coalesce(F.col(name).cast("double"), F.lit(value))
        for name, value in fallbacks.items()
    }


@dataclass(frozen=True)
class LinearModel(PersistenceMixin):
    """A linear model with an intercept, plus a weight and a null imputation value for each input column."""

    intercept: float
    weights: dict[str, float]
    fallbacks: dict[str, float]

    @classmethod
    def constant(cls, value: float) -> Self:
        return cls(value, {}, {})

    @classmethod
    def fit(
        cls,
        estimator: Predictor,
        examples: DataFrame,
        label: Column,
        fallbacks: Mapping[str, float],
    ) -> Self:
        features = array_to_vector(F.array(*_impute_inputs(fallbacks).values()))
        model = estimator.fit(
            examples.select(
                features.alias("features"), label.cast("double").alias("label")
            )
        )
        return cls(
            model.intercept,
            dict(zip(fallbacks, model.coefficients.toArray().tolist())),
            dict(fallbacks),
        )

    def output(self) -> Column:
        inputs = _impute_inputs(self.fallbacks)
        return sum(
            (inputs[name] * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
