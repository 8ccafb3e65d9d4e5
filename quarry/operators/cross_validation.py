"""Cross-validation of batch gradient descent over folds of neighbouring rows.

Descent needs only sums over its training rows. One pass sums up each fold, and
the training rows of a fold are all rows less the fold, so the number of folds
adds no pass.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.linear_model import LinearModel
from quarry.operators.regression import NormalEquations, TrainingDataError, descend, normal_equations_by
from quarry.operators.scan import row_range


def fold_ranges(n: int, n_folds: int) -> list[tuple[int, int]]:
    """First and last position of each fold of ``n`` rows."""
    return [(k * n // n_folds, (k + 1) * n // n_folds - 1) for k in range(n_folds)]


def cross_validate(rows: DataFrame, pos: str, n_folds: int, path: str, learning_rate: float = 0.01, n_steps: int = 10_000) -> DataFrame:
    """Per fold: its range of positions, numbers of training and test rows, and
    the mean squared error over both, for a model trained on the other folds
    from all-ones weights without intercept.

    ``rows`` (pos, features, label) are stored and numbered from 0 by ``pos``.
    The prediction that each row gets from the model of its own fold is written
    to ``path``, one folder per fold. Fewer rows than folds make the job fail."""
    n = rows.count()
    if n < n_folds:
        raise TrainingDataError(f"{n} rows for {n_folds} folds")
    ranges = fold_ranges(n, n_folds)
    fold = sum((F.col(pos) >= first).cast("int") for first, _ in ranges[1:]) + F.lit(0)
    d = rows.select(F.size("features")).first()[0]
    parts = normal_equations_by(rows, d, fold.alias("fold"))
    total = NormalEquations(n, np.sum([part.g for part in parts.values()], axis=0), np.sum([part.b for part in parts.values()], axis=0))
    models = [LinearModel(descend(*total.without(parts[k,]), learning_rate, n_steps)) for k in range(n_folds)]

    held_out = [row_range(rows, pos, first, last).select(pos, F.lit(k).alias("fold"), "label", models[k].prediction(F.col("features")).alias("prediction"))
                for k, (first, last) in enumerate(ranges)]
    reduce(DataFrame.unionByName, held_out).write.partitionBy("fold").parquet(path)

    squares = [F.pow(F.col("label") - model.prediction(F.col("features")), F.lit(2)) for model in models]
    means = [F.avg(F.when(inside, square)) for k, square in enumerate(squares) for inside in (fold != k, fold == k)]
    errors = rows.agg(*means).first()
    found = [(k, first, last, n - parts[k,].n, parts[k,].n, errors[2 * k], errors[2 * k + 1]) for k, (first, last) in enumerate(ranges)]
    return rows.sparkSession.createDataFrame(
        found, "fold int, first_row long, last_row long, n_train long, n_test long, train_mse double, test_mse double")
