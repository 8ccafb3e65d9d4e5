"""Stored models, cross-validation and what makes them fail."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import duck
from quarry.functions.vectors import sparse_vector
from quarry.operators.cross_validation import cross_validate
from quarry.operators.linear_model import DivergenceError, LinearModel, errors, load_model, predict
from quarry.operators.regression import TrainingDataError, fit_gd, fit_sgd
from quarry.plans import regression


def table(spark, rows):
    return spark.createDataFrame(rows, "row_id long, features array<double>, label double")


def test_model_predicts_as_it_was_trained_after_reloading(spark, scratch_dir):
    model = LinearModel([5.0, 2.0, -1.0, 7.0], True, ["a", "b", "c"], [1.0, 10.0, 4.0], [2.0, 5.0, 0.0])
    model.save(spark, f"{scratch_dir}/model")
    assert load_model(spark, f"{scratch_dir}/model") == model
    rows = table(spark, [(0, [3.0, 20.0, 4.0], 6.0), (1, None, 0.0), (2, [1.0, None, 4.0], 0.0)])
    assert [r.prediction for r in predict(rows, model).orderBy("row_id").collect()] == [5.0 + 2.0 - 2.0, None, None]
    entries = F.array(F.struct(F.lit(0).alias("at"), F.lit(3.0).alias("value")), F.struct(F.lit(1).alias("at"), F.lit(20.0).alias("value")))
    assert rows.limit(1).select(model.sparse_prediction(sparse_vector(entries, 3))).first()[0] == 5.0
    assert tuple(errors(rows.limit(1), model).first()) == (1, 1.0, 1.0)


def test_wrong_models_fail(spark):
    with pytest.raises(Exception, match="2 features for a model of 3"):
        predict(table(spark, [(0, [1.0, 2.0], 0.0)]), LinearModel([1.0, 2.0, 3.0])).collect()
    with pytest.raises(DivergenceError):
        LinearModel([1.0, float("nan")])
    with pytest.raises(ValueError):
        LinearModel([1.0, 2.0], terms=["a"])


def test_cross_validation_matches_a_loop(spark, sf001):
    lines = duck(sf001, "SELECT line FROM feature_lines ORDER BY line_id")
    x = np.array([[float(v) for v in line.split(",")] for line, in lines])
    y = np.array([float(line) for line, in duck(sf001, "SELECT line FROM label_lines ORDER BY line_id")])
    n = len(y)
    got = regression.matrix_cross_validation(spark, sf001).orderBy("fold").collect()
    assert [r.fold for r in got] == [0, 1, 2, 3, 4] and sum(r.n_test for r in got) == n
    for r in got:
        test = np.arange(r.fold * n // 5, (r.fold + 1) * n // 5)
        train = np.setdiff1d(np.arange(n), test)
        w = np.ones(x.shape[1])
        for _ in range(10_000):
            w = w - 0.01 * (2 / len(train)) * x[train].T @ (x[train] @ w - y[train])
        assert (r.first_row, r.last_row, r.n_train, r.n_test) == (test[0], test[-1], len(train), len(test))
        assert r.train_mse == pytest.approx(np.mean((x[train] @ w - y[train]) ** 2), rel=1e-9)
        assert r.test_mse == pytest.approx(np.mean((x[test] @ w - y[test]) ** 2), rel=1e-9)


def test_every_row_is_held_out_once(spark, scratch_dir):
    rows = table(spark, [(i, [float(i % 3), 1.0], 2.0 * (i % 3) + 1) for i in range(23)])
    cross_validate(rows, "row_id", 5, f"{scratch_dir}/predictions")
    written = spark.read.parquet(f"{scratch_dir}/predictions").collect()
    assert sorted(r.row_id for r in written) == list(range(23))
    assert all(r.prediction == pytest.approx(r.label, abs=1e-9) for r in written)
    with pytest.raises(TrainingDataError):
        cross_validate(rows.limit(4), "row_id", 5, f"{scratch_dir}/none")


def test_numbers_with_type_suffixes_are_refused(spark, scratch_dir):
    # Made-up exports; "1d" and "2f" are numbers to a plain cast.
    spark.createDataFrame([(1, "1d,2f"), (2, "3,4")], "line_id long, line string").write.parquet(f"{scratch_dir}/feature_lines.parquet")
    spark.createDataFrame([(1, "5\r"), (2, "6\r")], "line_id long, line string").write.parquet(f"{scratch_dir}/label_lines.parquet")
    with pytest.raises(TrainingDataError):
        regression.scan_matrix_by_position(spark, scratch_dir).collect()


def test_wide_rows_train_like_a_loop(spark):
    pick = np.random.default_rng(4)
    x, y = pick.normal(size=(40, 5000)) / 50, pick.normal(size=40)
    w = np.ones(5000)
    for _ in range(5):
        w = w - 0.01 * (2 / 40) * x.T @ (x @ w - y)
    rows = table(spark, [(i, a.tolist(), float(b)) for i, (a, b) in enumerate(zip(x, y))])
    assert np.allclose(fit_gd(rows, 5000, 0.01, 5).weights, w, rtol=1e-12)
    with pytest.raises(TrainingDataError):
        fit_gd(rows, 4999, 0.01, 1)


def test_many_shards_compose_in_order(spark):
    pick = np.random.default_rng(6)
    x, y = pick.normal(size=(300, 3)), pick.normal(size=300)
    w = np.ones(3)
    for a, b in zip(x, y):
        w = w - 0.05 * a * (a @ w - b)
    rows = table(spark, [(i, a.tolist(), float(b)) for i, (a, b) in enumerate(zip(x, y))])
    assert np.allclose(fit_sgd(rows, "row_id", 3, 1, 0.05, n_shards=40)[-1], w, rtol=1e-10)
