"""A trained linear model: its weights with all that a prediction needs.

The model knows whether its first weight is an intercept and how features were
rescaled in training, so whoever loads it predicts as it was trained. Features
whose number differs from the model's make a job fail.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.vectors import sparse_dot, vector_dot

SCHEMA = ("terms array<string>, weights array<double>, has_intercept boolean, means array<double>, deviations array<double>")


class DivergenceError(ArithmeticError):
    """Weights became infinite or NaN."""


@dataclass(frozen=True)
class LinearModel:
    """``weights`` hold the intercept first if ``has_intercept``. ``terms`` name
    the features. With ``means`` and ``deviations``, a feature x counts as
    (x - mean) / deviation, and as 0 where the deviation is 0."""

    weights: Sequence[float]
    has_intercept: bool = False
    terms: Sequence[str] = ()
    means: Sequence[float] = ()
    deviations: Sequence[float] = ()

    def __post_init__(self) -> None:
        for name in ("weights", "means", "deviations"):
            object.__setattr__(self, name, tuple(map(float, getattr(self, name))))
        object.__setattr__(self, "terms", tuple(self.terms))
        if not all(map(math.isfinite, self.weights)):
            raise DivergenceError("the model's weights are not finite")
        for name in ("terms", "means", "deviations"):
            if getattr(self, name) and len(getattr(self, name)) != self.n_features:
                raise ValueError(f"{len(getattr(self, name))} {name} for {self.n_features} features")

    @property
    def n_features(self) -> int:
        return len(self.weights) - self.has_intercept

    def unscaled(self) -> tuple[float, list[float]]:
        """Intercept and weights for features that are not rescaled."""
        intercept = self.weights[0] if self.has_intercept else 0.0
        weights = list(self.weights[self.has_intercept:])
        if self.deviations:
            weights = [w / s if s else 0.0 for w, s in zip(weights, self.deviations)]
            intercept -= math.fsum(w * m for w, m in zip(weights, self.means))
        return intercept, weights

    def prediction(self, features: Column) -> Column:
        """The prediction for an array of features; NULL if it or a feature is
        NULL. Another number of features makes the job fail."""
        intercept, weights = self.unscaled()
        return self._checked(features, F.size(features), vector_dot(features, weights) + F.lit(intercept))

    def sparse_prediction(self, features: Column) -> Column:
        """The same for features from quarry.functions.vectors.sparse_vector."""
        intercept, weights = self.unscaled()
        return self._checked(features, features["size"], sparse_dot(features, weights) + F.lit(intercept))

    def _checked(self, features: Column, size: Column, prediction: Column) -> Column:
        wrong = F.raise_error(F.concat(size.cast("string"), F.lit(f" features for a model of {self.n_features}"))).cast("double")
        return F.when(features.isNull(), F.lit(None).cast("double")).when(size == self.n_features, prediction).otherwise(wrong)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new Parquet folder."""
        row = (list(self.terms), list(self.weights), self.has_intercept, list(self.means), list(self.deviations))
        spark.createDataFrame([row], SCHEMA).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> LinearModel:
    return LinearModel(**spark.read.schema(SCHEMA).parquet(path).first().asDict())


def predict(df: DataFrame, model: LinearModel, features: str = "features", out: str = "prediction") -> DataFrame:
    """Add ``out``: the model's prediction for each row."""
    return df.withColumn(out, model.prediction(F.col(features)))


def errors(df: DataFrame, model: LinearModel) -> DataFrame:
    """One row: n, mse and mae of the model over the rows (NULL if none)."""
    r = F.col("label") - F.col("prediction")
    return predict(df, model).agg(F.count(F.lit(1)).alias("n"), F.avg(r * r).alias("mse"), F.avg(F.abs(r)).alias("mae"))
