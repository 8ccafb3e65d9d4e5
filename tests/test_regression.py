import numpy as np
import pytest

from quarry.operators.regression import (
    DivergenceError, TrainingDataError, compose_in_order, descend, fit_gd, fit_sgd, generate_regression,
    mae_by_epoch, mse_gradient, normal_equations, training_rows, _row_maps,
)
from quarry.operators.scan import with_positions
from quarry.plans import regression as G

from conftest import assert_same_rows, duck

SQL_CASES = [
    ("align_features_labels", G.align_features_labels, G.ALIGN_FEATURES_LABELS_SQL),
    ("matrix_shape", G.matrix_shape, G.MATRIX_SHAPE_SQL),
    ("train_test_split", G.train_test_split, G.TRAIN_TEST_SPLIT_SQL),
    ("predict_rows", G.predict_rows, G.PREDICT_ROWS_SQL),
    ("predict_with_intercept", G.predict_with_intercept, G.PREDICT_WITH_INTERCEPT_SQL),
    ("regression_errors_at_weights", G.regression_errors_at_weights, G.REGRESSION_ERRORS_AT_WEIGHTS_SQL),
    ("mse_gradient_at_ones", G.mse_gradient_at_ones, G.MSE_GRADIENT_AT_ONES_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, sf01, name, job, sql):
    assert_same_rows(job(spark, sf01).collect(), duck(sf01, sql))


def toy(spark):
    rows = [(0, [1.0, 2.0, 3.0], 10.0), (1, [4.0, 5.0, 6.0], 28.0), (2, [7.0, 8.0, 9.0], 46.0), (3, [10.0, 2.0, 1.0], 35.0)]
    return spark.createDataFrame(rows, "row_id long, features array<double>, label double")


def numpy_training(spark, data_dir):
    d = duck(data_dir, "SELECT f.row_no, x1, x2, x3, x4, x5, y FROM feature_rows f JOIN label_rows USING (row_no) "
                       "ORDER BY row_no")
    a = np.array(d, dtype=float)
    return a[:, 1:6], a[:, 6]


def test_toy_gradient_and_first_step(spark):
    df = toy(spark)
    grad = [r.gradient for r in mse_gradient(df, [1.0, 1.0, 1.0]).orderBy("feature_idx").collect()]
    assert grad == pytest.approx([-215.0, -146.5, -155.0])
    n, g, b = normal_equations(df, 3)
    assert descend(n, g, b, 0.01, 1) == pytest.approx([3.15, 2.465, 2.55])


def test_toy_converges_to_planted_weights(spark):
    w = fit_gd(toy(spark), 3, 0.01, 100_000).weights
    assert np.max(np.abs(w - np.array([3.0, 2.0, 1.0]))) < 1e-9


def test_gd_matches_numpy_loop(spark, sf001):
    x, y = numpy_training(spark, sf001)
    w = np.ones(5)
    for _ in range(10_000):
        w = w - 0.01 * (2 / len(y)) * x.T @ (x @ w - y)
    got = [r.weight for r in G.fit_gd_rows(spark, sf001).orderBy("feature_idx").collect()]
    assert np.allclose(got, w, rtol=1e-10, atol=1e-12)
    exact = [r.weight for r in G.least_squares_weights(spark, sf001).orderBy("feature_idx").collect()]
    assert np.allclose(exact, np.linalg.lstsq(x, y, rcond=None)[0], rtol=1e-9)


def test_divergence_fails(spark):
    with pytest.raises(DivergenceError):
        fit_gd(toy(spark), 3, 1.0, 1000)


def sequential_sgd(x, y, epochs, rate, intercept=False):
    if intercept:
        x = np.hstack([np.ones((len(x), 1)), x])
    w = np.ones(x.shape[1])
    hist = []
    for _ in range(epochs):
        for i in range(len(y)):
            w = w - rate * x[i] * (x[i] @ w - y[i])
        hist.append((w.copy(), np.mean(np.abs(y - x @ w))))
    return hist


def test_compose_in_order_equals_loop():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(37, 4)), rng.normal(size=37)
    a, c = compose_in_order(*_row_maps(x, y, 0.01))
    w0 = rng.normal(size=4)
    w = w0.copy()
    for i in range(37):
        w = w - 0.01 * x[i] * (x[i] @ w - y[i])
    assert np.allclose(a @ w0 + c, w, rtol=1e-12, atol=1e-13)


@pytest.mark.parametrize("shards", [1, 3, 7])
def test_sgd_matches_sequential_loop(spark, sf001, shards):
    x, y = numpy_training(spark, sf001)
    expected = sequential_sgd(x, y, 3, 0.001)
    rows = G.training(spark, sf001)
    got = fit_sgd(rows, "row_no", 5, 3, 0.001, n_shards=shards)
    for (w, _), g in zip(expected, got):
        assert np.allclose(g, w, rtol=1e-11, atol=1e-12)
    maes = [r.mae for r in mae_by_epoch(rows, got).orderBy("epoch").collect()]
    assert maes == pytest.approx([m for _, m in expected], rel=1e-9)


def test_sgd_with_intercept_matches_loop(spark, sf001):
    x, y = numpy_training(spark, sf001)
    w, mae = sequential_sgd(x, y, 100, 0.001, intercept=True)[-1]
    got = G.fit_sgd_with_intercept(spark, sf001).orderBy("feature_idx").collect()
    assert np.allclose([r.weight for r in got], w, rtol=1e-9, atol=1e-11)
    assert all(r.mae == pytest.approx(mae, rel=1e-9) for r in got)


def test_sgd_generated_recovers_weights(spark):
    keys = spark.range(100_000).withColumnRenamed("id", "k")
    rows = generate_regression(keys, "k", [1.5, 0.3, -0.7], seed=7)
    hist = fit_sgd(rows.withColumnRenamed("row_id", "k"), "k", 3, 100, 0.001)
    assert np.max(np.abs(hist[-1] - np.array([1.5, 0.3, -0.7]))) < 1e-9


def test_generator_is_seeded_and_standard(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "k")
    a = generate_regression(keys.repartition(3), "k", [1.5, 0.3, -0.7], seed=5)
    b = generate_regression(keys.repartition(11), "k", [1.5, 0.3, -0.7], seed=5)
    assert a.exceptAll(b).count() == 0
    c = generate_regression(keys, "k", [1.5, 0.3, -0.7], seed=6)
    assert c.join(a, "row_id").filter(c.features == a.features).count() == 0
    x = np.array([r.features for r in a.collect()])
    n = len(x)
    assert np.all(np.abs(x.mean(0)) < 6 / np.sqrt(n)) and np.all(np.abs(x.var(0) - 1) < 9 / np.sqrt(n))
    lab = np.array([r.label for r in a.orderBy("row_id").collect()])
    xs = np.array([r.features for r in a.orderBy("row_id").collect()])
    assert np.allclose(lab, xs @ np.array([1.5, 0.3, -0.7]), rtol=1e-12, atol=1e-12)


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000, 3).withColumnRenamed("id", "k").repartition(7)
    got = sorted((r.k, r.pos) for r in with_positions(df, "k", n_parts=5).collect())
    assert [p for _, p in got] == list(range(len(got)))


def test_unmatched_rows_fail(spark, scratch_dir):
    f = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "row_no long, x1 double")
    lab = spark.createDataFrame([(1, 1.0), (2, 2.0)], "row_no long, y double")
    with pytest.raises(TrainingDataError):
        training_rows(f, lab, "row_no", ["x1"], "y", f"{scratch_dir}/a")
    dup = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (3, 3.0)], "row_no long, y double")
    with pytest.raises(TrainingDataError):
        training_rows(f, dup, "row_no", ["x1"], "y", f"{scratch_dir}/b")


def test_holdout_split_and_metrics(spark, sf01):
    x, y = numpy_training(spark, sf01)
    n = len(y)
    m = int(np.floor(n * 0.1))
    cut = int(np.floor(m * 0.8))
    w = np.ones(5)
    xt, yt = x[:cut], y[:cut]
    for _ in range(10_000):
        w = w - 0.01 * (2 / cut) * xt.T @ (xt @ w - yt)
    got = {r.split: r for r in G.gd_holdout_job(spark, sf01).collect()}
    assert got["train"].n == cut and got["test"].n == m - cut
    assert got["train"].mse == pytest.approx(np.mean((yt - xt @ w) ** 2), rel=1e-9)
    assert got["test"].mse == pytest.approx(np.mean((y[cut:m] - x[cut:m] @ w) ** 2), rel=1e-9)
    preds = G.holdout_predictions(spark, sf01)
    assert preds.count() == m and preds.select("row_no").distinct().count() == m


def test_train_test_split_is_disjoint_cover(spark, sf001):
    s = G.train_test_split(spark, sf001)
    counts = {r.split: r["count"] for r in s.groupBy("split").count().collect()}
    assert counts == {"train": 320, "test": 80}


def test_keyless_matrices_pair_by_position(spark, scratch_dir):
    from quarry.operators.regression import align_by_position
    from quarry.sources.csv import scan_matrix

    # Made-up numeric exports: x holds 3 columns, y one, matched by line order.
    xs = [[float(i), float(2 * i), float(i % 7)] for i in range(1200)]
    with open(f"{scratch_dir}/x.csv", "w") as fh:
        fh.writelines(",".join(str(v) for v in row) + "\n" for row in xs)
    with open(f"{scratch_dir}/y.csv", "w") as fh:
        fh.writelines(f"{3 * row[0] + 1}\n" for row in xs)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        x = scan_matrix(spark, f"{scratch_dir}/x.csv", 3)
        y = scan_matrix(spark, f"{scratch_dir}/y.csv", 1)
        rows = align_by_position(x, y).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 1200
    assert all(r.features[0] == r.row_id and r.label == 3 * r.row_id + 1 for r in rows)
    with open(f"{scratch_dir}/short.csv", "w") as fh:
        fh.writelines(f"{i}\n" for i in range(10))
    with pytest.raises(TrainingDataError):
        align_by_position(x, scan_matrix(spark, f"{scratch_dir}/short.csv", 1))


def test_positions_over_a_join_stay_dense(spark):
    left = spark.range(0, 6000, 2).withColumnRenamed("id", "k").repartition(5)
    right = spark.range(0, 6000, 3).withColumnRenamed("id", "k").repartition(3)
    joined = left.join(right, "k", "full_outer")
    got = sorted((r.k, r.pos) for r in with_positions(joined, "k", n_parts=6).collect())
    assert [p for _, p in got] == list(range(len(got)))
