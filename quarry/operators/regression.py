"""Least-squares linear regression over a table of rows
``(key, features ARRAY<DOUBLE>, label DOUBLE)``.

Batch gradient descent
    Every step is w <- w - rate * (2/n) X'(Xw - y) = w - rate * (2/n)(Gw - b)
    with G = X'X and b = X'y. One distributed aggregation yields n, G and b,
    which is all the work that grows with the data; the fixed number of steps
    then costs O(d^2) each on the driver and gives the same iterates up to
    rounding. Rows with more than MOST_SUMMED features are read in every step
    instead. Errors are measured from residuals in Spark, never derived from
    G, which would cancel badly near the optimum.

Sequential stochastic gradient descent
    The update for one row, w <- w - rate * x (x.w - y), is the affine map
    w -> (I - rate x x') w + rate y x, and affine maps compose associatively.
    Rows are range-partitioned by the order key into contiguous shards, each
    shard is sorted and reduced on an executor to one map (A, c) (a pairwise
    tree of batched d x d products in NumPy), and the maps compose in shard
    order, again on executors, into the map of one whole epoch. As every epoch
    visits the rows in the same order, the epochs reuse it. The result is that of the strictly
    sequential loop, up to rounding, whatever the number of shards. Costs:
    O(n d^3) flops on executors, suited to up to a few hundred features. The
    driver receives one map.

Row positions
    Splits "by position" use 0-based positions in key order, assigned with
    quarry.operators.scan.with_positions (no single-task window).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import add_intercept, features_from_columns, lit_vector, vector_dot
from quarry.operators.linear_model import DivergenceError, LinearModel
from quarry.operators.moments import co_moments
from quarry.operators.scan import with_positions


MOST_SUMMED = 64  # features up to which descent sums up X'X first
WIDE_ROWS = 256  # wide rows that a task multiplies at once
MAPS_AT_ONCE = 16  # neighbouring shards' maps that one task composes


class TrainingDataError(ValueError):
    """Training rows that cannot be used: unmatched, repeated, NULL or ragged."""


# ------------------------------------------------------------- alignment

def align_rows(features: DataFrame, labels: DataFrame, key: str, feature_cols: Sequence[str],
               label_col: str) -> DataFrame:
    """(key, features, label, _f, _l) by a full outer join on ``key``; the
    flags show which side a row came from."""
    f = features.select(key, features_from_columns(*feature_cols).alias("features"), F.lit(True).alias("_f"))
    lab = labels.select(key, F.col(label_col).cast("double").alias("label"), F.lit(True).alias("_l"))
    return f.join(lab, key, "full_outer")


def check_alignment(aligned: DataFrame, key: str) -> None:
    """Fail unless every key appears once on each side."""
    per_key = aligned.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(F.col("_f").isNotNull() & F.col("_l").isNotNull()).alias("_paired"))
    bad = per_key.filter((F.col("_rows") > 1) | ~F.col("_paired")).select(key, "_rows", "_paired").limit(5).collect()
    if bad:
        raise TrainingDataError(f"feature and label rows do not match one to one, e.g. {bad}")


def training_rows(features: DataFrame, labels: DataFrame, key: str, feature_cols: Sequence[str],
                  label_col: str, path: str, positions: bool = True) -> DataFrame:
    """Features paired with labels by key, validated, stored at ``path`` (so
    the join runs once and later passes read the stored table). Returns (key,
    pos, features, label) with 0-based positions in key order, or (key,
    features, label) without ``positions``."""
    both = features.select(F.col(key).isNull().alias("_null")).unionByName(
        labels.select(F.col(key).isNull().alias("_null")))
    if both.filter("_null").limit(1).count():
        raise TrainingDataError(f"NULL {key}")
    aligned = align_rows(features, labels, key, feature_cols, label_col)
    (with_positions(aligned, key) if positions else aligned).write.mode("overwrite").parquet(path)
    stored = features.sparkSession.read.parquet(path)
    check_alignment(stored, key)
    return stored.select(key, *(["pos"] if positions else []), "features", "label")


def align_by_position(features: DataFrame, labels: DataFrame, key: str = "row_id") -> DataFrame:
    """Pair a numbered feature matrix with a numbered one-column label matrix
    (both from quarry.sources.csv.scan_matrix) by row number; fails when
    their lengths differ."""
    lab = labels.select(key, F.element_at("features", 1).alias("label"))
    n_f = features.count()
    n_l = lab.count()
    if n_f != n_l:
        raise TrainingDataError(f"{n_f} feature rows but {n_l} labels")
    return features.join(lab, key)


def table_shape(features: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    return features.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len([c for c in features.columns if c != key])).cast("int").alias("n_cols"),
        labels.agg(F.count(F.lit(1))).scalar().alias("n_labels"))


# ------------------------------------------------------------- gradient

def mse_gradient(df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """(feature_idx, gradient): the gradient (2/n) X'(Xw - y) of the mean
    squared error at ``weights``."""
    d = len(weights)
    resid = vector_dot("features", weights) - F.col("label")
    aggs = [(2.0 * F.avg(F.try_element_at("features", F.lit(i + 1)) * F.col("_r"))).alias(f"g{i}")
            for i in range(d)]
    row = df.withColumn("_r", resid).agg(*aggs)
    return _unpivot(row, [f"g{i}" for i in range(d)], "feature_idx", "gradient")


def _unpivot(one_row: DataFrame, cols: Sequence[str], idx_name: str, value_name: str) -> DataFrame:
    arr = F.array(*[F.col(c) for c in cols])
    return one_row.select(F.posexplode(arr).alias(idx_name, value_name)).select(
        F.col(idx_name).cast("int"), value_name)


def weights_frame(spark, weights: Sequence[float], name: str = "weight") -> DataFrame:
    """(feature_idx, weight) rows for a weight vector."""
    return spark.createDataFrame([(i, float(w)) for i, w in enumerate(weights)], f"feature_idx int, {name} double")


# ------------------------------------------------------ batch descent

class NormalEquations(NamedTuple):
    """What descent needs of the training rows: their number n, G = X'X and
    b = X'y. Rows can be taken out again without reading the rest."""

    n: int
    g: np.ndarray
    b: np.ndarray

    def without(self, part: NormalEquations) -> NormalEquations:
        return NormalEquations(self.n - part.n, self.g - part.g, self.b - part.b)


def normal_equations_by(df: DataFrame, d: int, *by: Column) -> dict[tuple, NormalEquations]:
    """The normal equations of each group of rows, in one aggregation; fails on
    NULLs or rows whose feature count is not d."""
    x = [F.try_element_at("features", F.lit(i + 1)) for i in range(d)]
    y = F.col("label")
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    aggs = [F.count(F.lit(1)).alias("n"),
            F.count_if((F.size("features") != d) | F.exists("features", lambda v: v.isNull()) | y.isNull()).alias("bad")]
    aggs += [F.sum(x[i] * x[j]).alias(f"g{i}_{j}") for i, j in pairs]
    aggs += [F.sum(x[i] * y).alias(f"b{i}") for i in range(d)]
    found = {}
    for row in df.groupBy(*by).agg(*aggs).collect():
        if row["bad"]:
            raise TrainingDataError(f"{row['bad']} rows with NULLs or not {d} features")
        if row["n"]:
            g = np.zeros((d, d))
            for i, j in pairs:
                g[i, j] = g[j, i] = row[f"g{i}_{j}"]
            found[tuple(row)[:len(by)]] = NormalEquations(row["n"], g, np.array([row[f"b{i}"] for i in range(d)], dtype=float))
    return found


def normal_equations(df: DataFrame, d: int) -> NormalEquations:
    """The normal equations of all rows."""
    found = normal_equations_by(df, d)
    if not found:
        raise TrainingDataError("no training rows")
    return found[()]


def descend(n: int, g: np.ndarray, b: np.ndarray, learning_rate: float, n_steps: int,
            start: Sequence[float] | None = None) -> np.ndarray:
    """Run ``n_steps`` full-batch steps from ``start`` (all ones)."""
    w = np.ones(len(b)) if start is None else np.asarray(start, dtype=float)
    scale_g, scale_b = (2.0 / n) * g, (2.0 / n) * b
    with np.errstate(over="ignore", invalid="ignore"):
        for _ in range(n_steps):
            w = w - learning_rate * (scale_g @ w - scale_b)
    if not np.all(np.isfinite(w)):
        raise DivergenceError("weights diverged; lower the learning rate")
    return w


def descend_over_rows(df: DataFrame, d: int, learning_rate: float, n_steps: int) -> np.ndarray:
    """The same steps for wide rows, whose X'X would outgrow them: each task
    sums the gradient over its rows, and Spark adds the tasks' gradients."""
    rows = df.select("features", F.col("label").cast("double").alias("label"))
    wrong = F.col("label").isNull() | F.coalesce(F.size("features") != d, F.lit(True)) | F.exists("features", lambda v: v.isNull())
    n, bad = rows.agg(F.count(F.lit(1)), F.count_if(wrong)).first()
    if bad or not n:
        raise TrainingDataError(f"{bad} rows with NULLs or not {d} features" if bad else "no training rows")

    def gradient(w: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(d)
            for batch in batches:
                for start in range(0, len(batch), WIDE_ROWS):
                    part = batch.iloc[start:start + WIDE_ROWS]
                    x = np.stack(part["features"].to_numpy())
                    total += x.T @ (x @ w - part["label"].to_numpy())
            yield pd.DataFrame({"at": np.arange(d), "g": total})

        sums = rows.mapInPandas(run, "at int, g double").groupBy("at").agg(F.sum("g").alias("g")).toPandas()
        return sums.sort_values("at")["g"].to_numpy() * (2.0 / n)

    w = np.ones(d)
    for _ in range(n_steps):
        w = w - learning_rate * gradient(w)
        if not np.all(np.isfinite(w)):
            raise DivergenceError("weights diverged; lower the learning rate")
    return w


def fit_gd(df: DataFrame, d: int, learning_rate: float = 0.01, n_steps: int = 10_000) -> LinearModel:
    """A least-squares model without intercept by full-batch gradient descent
    from all ones. ``df`` should be stored: with more than ``MOST_SUMMED``
    features every step reads it."""
    if d > MOST_SUMMED:
        return LinearModel(descend_over_rows(df, d, learning_rate, n_steps))
    return LinearModel(descend(*normal_equations(df, d), learning_rate, n_steps))


def fit_rescaled_gd(df: DataFrame, features: Sequence[str], label: str, learning_rate: float = 0.01,
                    n_steps: int = 10_000) -> LinearModel:
    """A model with intercept by full-batch gradient descent from all ones on
    features rescaled to mean 0 and deviation 1 (constant ones to 0).

    The rescaled features' normal equations follow from the co-moments of the
    plain ones, so the rows are read once."""
    n, means, covariances = co_moments(df, [*features, label])
    if n == 0:
        raise TrainingDataError("no training rows")
    deviations = np.sqrt(np.diag(covariances))[:-1]
    scale = np.divide(1.0, deviations, out=np.zeros_like(deviations), where=deviations > 0)
    g, b = np.eye(len(means)), np.append(means[-1], covariances[:-1, -1] * scale)
    g[1:, 1:] = covariances[:-1, :-1] * np.outer(scale, scale)
    return LinearModel(descend(1, g, b, learning_rate, n_steps), True, features, means[:-1], deviations)


def least_squares(df: DataFrame, d: int) -> np.ndarray:
    """The exact minimiser of sum (y - x.w)^2; fails when it is not unique."""
    _, g, b = normal_equations(df, d)
    if np.linalg.matrix_rank(g) < d:
        raise TrainingDataError("features are linearly dependent; the optimum is not unique")
    return np.linalg.solve(g, b)


# ------------------------------------------------------------ SGD

def _row_maps(x: np.ndarray, y: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray]:
    n, d = x.shape
    a = np.eye(d)[None, :, :] - rate * x[:, :, None] * x[:, None, :]
    c = rate * y[:, None] * x
    return a, c


def compose_in_order(a: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The single map equal to applying maps (a[k], c[k]) for k = 0, 1, ...
    in turn, by a pairwise tree of batched products."""
    d = a.shape[1]
    while len(a) > 1:
        if len(a) % 2:
            a = np.concatenate([a, np.eye(d)[None]])
            c = np.concatenate([c, np.zeros((1, d))])
        first_a, then_a = a[0::2], a[1::2]
        first_c, then_c = c[0::2], c[1::2]
        a = then_a @ first_a
        c = np.einsum("kij,kj->ki", then_a, first_c) + then_c
    return a[0], c[0]


def _shard_map_fn(rate: float, d: int):
    def shard_map(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc_a, acc_c, n = np.eye(d), np.zeros(d), 0
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(float)
            y = pdf["label"].to_numpy(dtype=float)
            a, c = compose_in_order(*_row_maps(x, y, rate))
            acc_c = a @ acc_c + c
            acc_a = a @ acc_a
            n += len(pdf)
        if n:
            yield pd.DataFrame({"shard": [TaskContext.get().partitionId()], "n": [n], "a": [acc_a.ravel()], "c": [acc_c]})
    return shard_map


def _compose_neighbours(maps: pd.DataFrame) -> pd.DataFrame:
    maps = maps.sort_values("shard")
    d = len(maps["c"].iloc[0])
    a, c = compose_in_order(np.stack(maps["a"].to_numpy()).reshape(-1, d, d), np.stack(maps["c"].to_numpy()))
    return pd.DataFrame({"shard": [maps["shard"].iloc[0] // MAPS_AT_ONCE], "n": [maps["n"].sum()], "a": [a.ravel()], "c": [c]})


def sgd_epoch_map(df: DataFrame, key: str, d: int, learning_rate: float,
                  n_shards: int | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """The affine map (A, c) of one epoch over the rows in ``key`` order, and
    the row count. Neighbouring shards' maps are composed in tasks, level by
    level, until one is left."""
    spark = df.sparkSession
    n_shards = n_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "shard long, n long, a array<double>, c array<double>"
    ranged = (df.select(key, "features", "label").repartitionByRange(n_shards, F.col(key))
              .sortWithinPartitions(key))
    maps = ranged.mapInPandas(_shard_map_fn(learning_rate, d), schema)
    while n_shards > 1:
        maps = maps.groupBy(F.floor(F.col("shard") / MAPS_AT_ONCE)).applyInPandas(_compose_neighbours, schema)
        n_shards = -(-n_shards // MAPS_AT_ONCE)
    epoch = maps.first()
    if epoch is None:
        return np.eye(d), np.zeros(d), 0
    return np.asarray(epoch["a"]).reshape(d, d), np.asarray(epoch["c"]), epoch["n"]


def fit_sgd(df: DataFrame, key: str, d: int, n_epochs: int = 100, learning_rate: float = 0.001,
            fit_intercept: bool = False, n_shards: int | None = None, check_unique: bool = True) -> list[np.ndarray]:
    """Weights after each epoch of sequential SGD from all ones, visiting the
    rows in ``key`` order (which must be unique; pass ``check_unique=False``
    for rows already validated, e.g. by training_rows). With
    ``fit_intercept`` a constant first feature is added and the first weight
    is the bias."""
    rows = df.withColumn("features", add_intercept("features")) if fit_intercept else df
    dim = d + 1 if fit_intercept else d
    if check_unique and rows.groupBy(key).count().filter("count > 1").limit(1).count():
        raise TrainingDataError(f"{key} repeats; the row order is not defined")
    a, c, n = sgd_epoch_map(rows, key, dim, learning_rate, n_shards)
    if n == 0:
        raise TrainingDataError("no training rows")
    w = np.ones(dim)
    history = []
    for _ in range(n_epochs):
        w = a @ w + c
        history.append(w.copy())
    if not np.all(np.isfinite(w)):
        raise DivergenceError("weights diverged; lower the learning rate")
    return history


def mae_by_epoch(df: DataFrame, history: Sequence[np.ndarray], fit_intercept: bool = False) -> DataFrame:
    """(epoch, mae): the mean absolute training error with each epoch's
    weights, all epochs in one pass over the rows."""
    x = add_intercept("features") if fit_intercept else F.col("features")
    weights = F.array(*[lit_vector(list(w)) for w in history])
    errs = F.transform(weights, lambda w: F.abs(F.col("label") - vector_dot(x, w)))
    # One row per (row, epoch), combined map-side per epoch before the
    # shuffle; measured twice as fast as one aggregate per epoch.
    per_epoch = df.select(F.posexplode(errs).alias("epoch", "_e")).groupBy("epoch").agg(F.avg("_e").alias("mae"))
    return per_epoch.select(F.col("epoch").cast("int"), "mae")


# ------------------------------------------------------- splits

def split_column(pos: Column, n: int, train_ratio: float = 0.8, head_fraction: float = 1.0) -> Column:
    """'train' for positions [0, cut), 'test' for [cut, m), NULL beyond, with
    m = floor(n * head_fraction) and cut = floor(m * train_ratio)."""
    m = math.floor(n * head_fraction)
    cut = math.floor(m * train_ratio)
    return F.when(pos < cut, F.lit("train")).when(pos < m, F.lit("test"))


# ------------------------------------------------------- generator

_MANTISSA = (1 << 53) - 1


def _unit_uniform(seed: int, key: Column, stream: int) -> Column:
    """A uniform value in (0, 1], fixed by (seed, key, stream) alone."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), key.cast("bigint"), F.lit(stream).cast("int"))
    return (h.bitwiseAND(F.lit(_MANTISSA)).cast("double") + F.lit(1.0)) / F.lit(float(1 << 53))


def standard_normal(seed: int, key: Column, j: int) -> Column:
    """An N(0, 1) draw by the Box-Muller transform of two hashed uniforms, so
    it depends on the seed, key and position only, not on partitioning."""
    u1, u2 = _unit_uniform(seed, key, 2 * j), _unit_uniform(seed, key, 2 * j + 1)
    return F.sqrt(F.lit(-2.0) * F.ln(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def generate_regression(keys: DataFrame, key: str, weights: Sequence[float], seed: int,
                        out_key: str = "row_id") -> DataFrame:
    """(row_id, features, label): len(weights) standard normal features per
    key and the noiseless label features . weights."""
    k = F.col(key)
    feats = F.array(*[standard_normal(seed, k, j) for j in range(len(weights))])
    return (keys.select(k.alias(out_key), feats.alias("features"))
            .withColumn("label", vector_dot("features", lit_vector(weights))))
