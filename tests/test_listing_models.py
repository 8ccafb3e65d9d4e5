"""Field profiles and the price model, held against plain Python."""

import re
from datetime import date

import numpy as np
import pytest
from quarry.operators.field_profile import profile_fields


def is_date(value):
    try:
        return bool(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value)) and bool(date.fromisoformat(value))
    except ValueError:
        return False


def test_one_value_rules_a_type_out(spark):
    columns = [["1", "-2", "", None], ["1", "2", "3.5e1", "+.5"], ["9223372036854775808", "1", "1", "1"], ["2024-02-29", "2023-01-01", "", ""],
               ["2024-02-29", "2023-02-29", "", ""], ["", None, "", ""], ["NaN", "-inf", "1", "1"], ["1d", "1", "1", "1"]]
    rows = spark.createDataFrame([(list(r),) for r in zip(*columns)] + [(None,)], "f array<string>").repartition(4)
    found = profile_fields(rows, "f", [f"c{i}" for i in range(8)]).orderBy("position").collect()
    assert [r.type for r in found] == ["BIGINT", "DOUBLE", "DOUBLE", "DATE", "STRING", "STRING", "DOUBLE", "STRING"]
    assert [r.n_values for r in found] == [2, 4, 4, 2, 2, 0, 4, 4] and found[2].n_distinct == 2 and found[5].n_distinct == 0


def metres_between(a, b):
    (lat, lon), (lat_b, lon_b) = np.radians(a), np.radians(b)
    h = np.sin((lat_b - lat) / 2) ** 2 + np.cos(lat) * np.cos(lat_b) * np.sin((lon_b - lon) / 2) ** 2
    return round(2 * 6_371_000 * float(np.arcsin(np.sqrt(min(h, 1.0)))), 3)


def nearest(places, k):
    """places: {id: (group, (latitude, longitude), value or None)}"""
    found = {}
    for i, (group, at, _) in places.items():
        others = [(metres_between(at, b), j, value) for j, (g, b, value) in places.items() if g == group and j != i and value is not None]
        found[i] = sorted(others)[:k]
    return found
