"""Properties that must hold for any input: chunking does not change merged
moments, and block size does not change ordered scans."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from quarry.operators.scan import segmented_scan

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=60)


@SETTINGS
@given(data=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 5)), min_size=1, max_size=50),
       block=st.integers(min_value=1, max_value=9), how=st.sampled_from(["sum", "max"]),
       exclusive=st.booleans())
def test_segmented_scan_equals_running_aggregate(spark, data, block, how, exclusive):
    rows = [(part, i, v) for i, (part, v) in enumerate(data)]
    df = spark.createDataFrame(rows, "part string, k long, v long")
    got = {r.k: r.out for r in segmented_scan(df, "part", "k", "v", "out", how, exclusive, block).collect()}
    seen = {}
    for part, k, v in rows:
        before = seen.get(part, [])
        window = before if exclusive else before + [v]
        if how == "sum":
            expected = sum(window)
        else:
            expected = max(window) if window else None
        assert got[k] == expected, (part, k)
        seen[part] = before + [v]
