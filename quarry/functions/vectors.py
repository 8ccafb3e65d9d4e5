"""Dense vector expressions over ARRAY<DOUBLE> columns, evaluated per row in
the JVM with higher-order functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.strings import col_


def lit_vector(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


# Up to this many literal weights, a dot product is written out as plain
# arithmetic, which Spark compiles; longer ones, and weights held in a column,
# use array functions.
EXPANDED_DOT_MAX = 16


def vector_dot(x: Column | str, w: Column | Sequence[float]) -> Column:
    """x . w; NULL if any element is NULL or the lengths differ."""
    xc = col_(x)
    if not isinstance(w, Column) and len(w) <= EXPANDED_DOT_MAX:
        total = F.lit(0.0)
        for i, v in enumerate(w):
            total = total + F.try_element_at(xc, F.lit(i + 1)) * F.lit(float(v))
        return F.when(F.size(xc) == len(w), total)
    wc = w if isinstance(w, Column) else lit_vector(w)
    products = F.zip_with(xc, wc, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def sparse_vector(entries: Column, size: int) -> Column:
    """A vector of ``size`` numbers that holds only those that aren't 0:
    ``entries`` is an array of (at, value) with 0-based positions."""
    return F.struct(F.lit(size).alias("size"), entries.alias("entries"))


def sparse_dot(x: Column, w: Sequence[float]) -> Column:
    """x . w for a sparse vector x."""
    weights = lit_vector(w)
    return F.aggregate(x["entries"], F.lit(0.0), lambda total, e: total + e["value"] * F.get(weights, e["at"]))


def vector_scale_add(a: float, x: Column | str, y: Column | str) -> Column:
    """a * x + y, element-wise."""
    return F.zip_with(col_(x), col_(y), lambda u, v: F.lit(float(a)) * u + v)


def add_intercept(x: Column | str) -> Column:
    """[1, x...]: a constant first feature, so the first weight is a bias."""
    return F.concat(F.array(F.lit(1.0)), col_(x))


def features_from_columns(*cols: str) -> Column:
    """ARRAY<DOUBLE> of the given numeric columns, in order."""
    return F.array(*[F.col(c).cast("double") for c in cols])
