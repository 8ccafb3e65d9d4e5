"""Top-k, leaders and head/tail reports.

Every ordering has an explicit tie-break so results are deterministic. Global
top-k uses ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k followed by one small merge (TakeOrderedAndProject), never a full sort.
Per-group rankings filter the rank right next to the window, so Spark keeps
only the top rows of each group in every partition before the shuffle
(WindowGroupLimit); a group holding a third of all rows costs no more than
any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` (a full, tie-breaking ordering)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def leaders(df: DataFrame, metric: str, by: Sequence[str] = ()) -> DataFrame:
    """Every row whose ``metric`` equals the maximum (of its group), compared
    exactly in the column's own type; NULL metrics never lead."""
    rows = df.filter(F.col(metric).isNotNull())
    if not by:
        return rows.filter(F.col(metric) == rows.select(F.max(metric)).scalar())
    best = rows.groupBy(*[F.col(c).alias(f"_by_{c}") for c in by]).agg(F.max(metric).alias("_best"))
    same = [F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by] + [F.col(metric) == F.col("_best")]
    return rows.join(best, same, "left_semi")


def arg_max_single(df: DataFrame, value: str, metric: str) -> DataFrame:
    """One row: the maximum ``metric`` and the smallest non-NULL ``value``
    among rows reaching it."""
    best = df.filter(F.col(metric).isNotNull()).select(F.max(metric)).scalar()
    return df.filter(F.col(metric) == best).agg(F.min(value).alias(value), F.max(metric).alias(metric))


def head_rows(df: DataFrame, order: str, n: int) -> DataFrame:
    """The n rows with the smallest ``order``."""
    return df.orderBy(F.col(order).asc()).limit(n)


def tail_rows(df: DataFrame, order: str, n: int) -> DataFrame:
    """The n rows with the largest ``order``, in ascending order."""
    return df.orderBy(F.col(order).desc()).limit(n).orderBy(F.col(order).asc())
