"""Exact top-k search held against all inner products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import metric_search

SCHEMA = "vec_id long, embedding array<float>, row string, v string, score string"


def expected(rows, k):
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for at, (query, a) in enumerate(kept):
        if query % 5 == 0:
            others = sorted((-sum(x * y for x, y in zip(a, b)), i) for other, (i, b) in enumerate(kept) if other != at)
            found += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(others[:k])]
    return sorted(found)


@pytest.mark.parametrize("small", [False, True])
def test_matches_all_products(spark, monkeypatch, small):
    if small:  # many subtrees and pages, and several blocks of queries
        for name, value in {"PAGE": 4, "SUBTREE_NUMBERS": 200, "QUERY_NUMBERS": 100, "SAMPLE_NUMBERS": 100, "QUERIES_AT_ONCE": 3}.items():
            monkeypatch.setattr(metric_search, name, value)
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] * pick.choice([0.1, 1, 3]) + pick.normal(size=8) / 5).tolist()) for i in range(200)]
    rows += [(200 + i, rows[10][1]) for i in range(60)]  # one vector many times
    rows += [rows[15], rows[15], (300, [0.0] * 8), (305, []), (310, [1.0, 2.0]), (315, None), (None, [1.0] * 8),
             (320, [1.0, None] + [0.0] * 6), (325, [math.nan] * 8), (330, [math.inf] * 8)]
    table = spark.createDataFrame([(*row, "x", "x", "x") for row in rows], SCHEMA)
    got = metric_search.highest_products(table, F.col("vec_id") % 5 == 0, 4)
    assert sorted(map(tuple, got.collect())) == expected(rows, 4)


def test_few_rows(spark):
    is_query = F.col("vec_id") % 5 == 0
    assert metric_search.highest_products(spark.createDataFrame([], SCHEMA), is_query, 3).count() == 0
    two = spark.createDataFrame([(5, [0.5], "x", "x", "x"), (6, [0.25], "x", "x", "x")], SCHEMA)
    assert [tuple(r) for r in metric_search.highest_products(two, is_query, 3).collect()] == [(5, 1, 6, 128 * 64)]
    assert metric_search.highest_products(two.filter("vec_id = 6"), is_query, 3).count() == 0
    with pytest.raises(ValueError):
        metric_search.highest_products(spark.createDataFrame([(5, [1e30], "x", "x", "x")], SCHEMA), is_query, 3)
