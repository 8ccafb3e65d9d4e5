"""Regression jobs over ``feature_rows`` (row_no, x1..x5) and ``label_rows``
(row_no, y), matched by key.

A training row pairs the features [x1, ..., x5] of a row_no with its label y.
Rows without a partner, or a repeated row_no, make a job fail. Positions
number rows by row_no from 0. The paired table is stored once per job under
the shared work folder and every later pass reads it.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
as views (DuckDB dialect); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.strings import parse_decimal
from quarry.functions.vectors import features_from_columns
from quarry.operators.cross_validation import cross_validate
from quarry.operators.linear_model import LinearModel, errors, predict
from quarry.operators.regression import (
    TrainingDataError, align_by_position, fit_gd, fit_sgd, generate_regression, least_squares, mae_by_epoch, mse_gradient,
    split_column, table_shape, training_rows, weights_frame,
)
from quarry.operators.scan import with_positions
from quarry.session import run_path
from quarry.sources.tables import read_table

FEATURES = ["x1", "x2", "x3", "x4", "x5"]
KEY = "row_no"
N_FEATURES = len(FEATURES)

# The fixed model the prediction and error reports evaluate.
GIVEN_WEIGHTS = [1.0, -0.5, 0.25, 2.0, 0.0]
# The same model with a bias first.
GIVEN_WEIGHTS_WITH_BIAS = [0.5, 1.0, -0.5, 0.25, 2.0, 0.0]
# Weights and seed of the generated table.
GENERATED_WEIGHTS = [1.5, 0.3, -0.7]
GENERATED_SEED = 42


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows")


def label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_rows")


def training(spark: SparkSession, data_dir: str, positions: bool = False) -> DataFrame:
    """(row_no, features, label), validated and stored; with ``positions``
    also the 0-based position ``pos`` in row_no order."""
    folder = "training_positions" if positions else "training"
    return training_rows(feature_rows(spark, data_dir), label_rows(spark, data_dir), KEY, FEATURES, "y",
                         run_path(spark, folder), positions=positions)


_TRAINING_SQL = """
training AS (SELECT f.row_no, [f.x1, f.x2, f.x3, f.x4, f.x5] AS features, l.y AS label,
                    row_number() OVER (ORDER BY f.row_no) - 1 AS pos
             FROM feature_rows f JOIN label_rows l USING (row_no))
"""


def align_features_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paired training table: row_no, features, label."""
    return training(spark, data_dir).select(KEY, "features", "label")


ALIGN_FEATURES_LABELS_SQL = f"WITH {_TRAINING_SQL} SELECT row_no, features, label FROM training"


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and feature columns of the matrix, and length of the labels."""
    return table_shape(feature_rows(spark, data_dir).select(KEY, *FEATURES), label_rows(spark, data_dir), KEY)


MATRIX_SHAPE_SQL = """
SELECT (SELECT count(*) FROM feature_rows) AS n_rows, CAST(5 AS INTEGER) AS n_cols,
       (SELECT count(*) FROM label_rows) AS n_labels
"""


def train_test_split(spark: SparkSession, data_dir: str, train_ratio: float = 0.8) -> DataFrame:
    """Ordered 80/20 split by position: the first floor(0.8 n) rows train."""
    rows = training(spark, data_dir, positions=True)
    n = rows.count()
    return rows.select(KEY, split_column(F.col("pos"), n, train_ratio).alias("split"))


TRAIN_TEST_SPLIT_SQL = f"""WITH {_TRAINING_SQL}
SELECT row_no, CASE WHEN pos < floor((SELECT count(*) FROM training) * 0.8) THEN 'train' ELSE 'test' END AS split
FROM training
"""


def predict_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions x.w of the given model for every feature row."""
    rows = feature_rows(spark, data_dir).select(KEY, features_from_columns(*FEATURES).alias("features"))
    return predict(rows, LinearModel(GIVEN_WEIGHTS)).select(KEY, "prediction")


PREDICT_ROWS_SQL = "SELECT row_no, 1.0 * x1 - 0.5 * x2 + 0.25 * x3 + 2.0 * x4 + 0.0 * x5 AS prediction FROM feature_rows"


def predict_with_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions [1, x].w of the given model whose first weight is a bias."""
    rows = feature_rows(spark, data_dir).select(KEY, features_from_columns(*FEATURES).alias("features"))
    return predict(rows, LinearModel(GIVEN_WEIGHTS_WITH_BIAS, has_intercept=True)).select(KEY, "prediction")


PREDICT_WITH_INTERCEPT_SQL = ("SELECT row_no, 0.5 + 1.0 * x1 - 0.5 * x2 + 0.25 * x3 + 2.0 * x4 + 0.0 * x5 AS prediction "
                              "FROM feature_rows")


def regression_errors_at_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mse and mae of the given model over the training rows."""
    return errors(training(spark, data_dir), LinearModel(GIVEN_WEIGHTS))


REGRESSION_ERRORS_AT_WEIGHTS_SQL = f"""WITH {_TRAINING_SQL},
r AS (SELECT label - (1.0 * features[1] - 0.5 * features[2] + 0.25 * features[3] + 2.0 * features[4]
                      + 0.0 * features[5]) AS e FROM training)
SELECT count(*) AS n, avg(e * e) AS mse, avg(abs(e)) AS mae FROM r
"""


def mse_gradient_at_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean squared error's gradient at all-ones weights."""
    return mse_gradient(training(spark, data_dir), [1.0] * N_FEATURES)


MSE_GRADIENT_AT_ONES_SQL = f"""WITH {_TRAINING_SQL},
r AS (SELECT features AS x, features[1] + features[2] + features[3] + features[4] + features[5] - label AS e
      FROM training)
SELECT CAST(i - 1 AS INTEGER) AS feature_idx, 2 * avg(x[i] * e) AS gradient
FROM r, range(1, 6) AS t(i) GROUP BY i
"""


def least_squares_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact least-squares weights without intercept."""
    return weights_frame(spark, least_squares(training(spark, data_dir), N_FEATURES))


def fit_gd_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights after 10,000 full-batch gradient steps at rate 0.01 from ones."""
    return weights_frame(spark, fit_gd(training(spark, data_dir), N_FEATURES, 0.01, 10_000).weights)


def holdout_job(spark: SparkSession, data_dir: str, head_fraction: float = 0.1, train_ratio: float = 0.8,
                learning_rate: float = 0.01, n_steps: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Fit by batch descent on the train part of the leading rows and score
    train and test; the predictions are written one folder per split.
    Returns (metrics per split, stored predictions)."""
    rows = training(spark, data_dir, positions=True)
    n = rows.count()
    split = rows.withColumn("split", split_column(F.col("pos"), n, train_ratio, head_fraction)).filter(
        F.col("split").isNotNull())
    model = fit_gd(split.filter(F.col("split") == "train"), N_FEATURES, learning_rate, n_steps)
    path = run_path(spark, "holdout_predictions")
    predict(split, model).select(KEY, "split", "prediction", "label").write.mode("overwrite").partitionBy(
        "split").parquet(path)
    stored = spark.read.parquet(path)
    r = F.col("label") - F.col("prediction")
    metrics = stored.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.avg(r * r).alias("mse"))
    return metrics, stored


def gd_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on positions [0, cut) of the leading tenth, test on [cut, m):
    row count and mean squared error per split."""
    metrics, _ = holdout_job(spark, data_dir)
    return metrics


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-row predictions the holdout job writes (row_no, split,
    prediction)."""
    _, stored = holdout_job(spark, data_dir)
    return stored.select(KEY, "split", "prediction")


def _sgd(spark: SparkSession, data_dir: str, fit_intercept: bool = False):
    rows = training(spark, data_dir)
    return rows, fit_sgd(rows, KEY, N_FEATURES, 100, 0.001, fit_intercept=fit_intercept, check_unique=False)


def fit_sgd_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights after 100 epochs of sequential SGD in row_no order at rate
    0.001 from ones."""
    _, history = _sgd(spark, data_dir)
    return weights_frame(spark, history[-1])


def sgd_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean absolute error after each of the 100 SGD epochs."""
    rows, history = _sgd(spark, data_dir)
    return mae_by_epoch(rows, history)


def fit_sgd_with_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential SGD with a bias (index 0) on [1, x]; every row also carries
    the final training mae."""
    rows, history = _sgd(spark, data_dir, fit_intercept=True)
    w = history[-1]
    mae = errors(rows, LinearModel(w, has_intercept=True)).select("mae")
    return weights_frame(spark, w).withColumn("mae", mae.scalar())


def generate_regression_table(spark: SparkSession, data_dir: str, seed: int = GENERATED_SEED) -> DataFrame:
    """One row per feature row: three seeded N(0, 1) features fixed by
    (seed, row_no) and the noiseless label with weights 1.5, 0.3, -0.7."""
    return generate_regression(feature_rows(spark, data_dir).select(KEY), KEY, GENERATED_WEIGHTS, seed)


# ------------------------------------------------------- keyless exports

def _numbers(lines: DataFrame) -> DataFrame:
    """(row_id, features): each line's numbers, rows numbered from 0 in
    line_id order. A field that is empty or not a number is NULL."""
    fields = F.transform(F.split("line", ","), parse_decimal)
    return with_positions(lines.select("line_id", fields.alias("features")), "line_id", out="row_id").select("row_id", "features")


def scan_matrix_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, features, label) from keyless CSV exports of a matrix and its
    labels, paired by position. Exports of unequal length, lines with unequal
    numbers of fields and fields that are not numbers make the job fail."""
    features = _numbers(read_table(spark, data_dir, "feature_lines"))
    labels = _numbers(read_table(spark, data_dir, "label_lines"))
    widths = features.select(F.max(F.size("features"))).scalar()
    for side, width in ((features, widths), (labels, F.lit(1))):
        numeric = F.forall("features", lambda x: x.isNotNull())
        if side.filter(~numeric | (F.size("features") != width)).limit(1).count():
            raise TrainingDataError("a line has a missing, surplus or non-numeric field")
    return align_by_position(features, labels)


N_FOLDS = 5


def matrix_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validation of batch descent on the keyless exports: does
    the model hold up on rows that it has not seen? The folds are ranges of
    positions; every row's held-out prediction is written with its row_id."""
    path = run_path(spark, "matrix_rows")
    scan_matrix_by_position(spark, data_dir).write.parquet(path)
    return cross_validate(spark.read.parquet(path), "row_id", N_FOLDS, run_path(spark, "held_out_predictions"))
