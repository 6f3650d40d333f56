"""Blocked rolling windows against a direct per-frame computation on random
series, block sizes and windows (including extreme values next to small ones)."""

import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablekit.operators.rolling import rolling_features

# Small value pool so that runs of equal values (constant frames) are common.
VALUES = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 1.0, 2.5, -3.0, 1e6, 1e6 + 1]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    xs=st.lists(VALUES, min_size=1, max_size=40),
    window=st.integers(min_value=2, max_value=6),
    extra=st.integers(min_value=0, max_value=7),
)
def test_matches_pandas(spark, xs, window, extra):
    block = (window - 1) + extra + 1  # any block size that holds the overlap
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "row_id long, x double")
    got = {
        r.row_id: r
        for r in rolling_features(df, "x", window=window, lags=(1, 2), block_size=block, mean_col="m", std_col="s").collect()
    }
    for i, x in enumerate(xs):
        r = got[i]
        frame = [v for v in xs[max(0, i - window + 1): i + 1] if v is not None]
        if not frame:
            assert r.m is None
        else:
            assert math.isclose(r.m, statistics.fmean(frame), rel_tol=1e-9, abs_tol=1e-9)
        if len(frame) < 2:
            assert r.s is None
        elif len(set(frame)) == 1:
            assert r.s == 0.0
        else:
            assert math.isclose(r.s, statistics.stdev(frame), rel_tol=1e-9, abs_tol=1e-9)
        assert r.lag_1 == (xs[i - 1] if i >= 1 else None)
        assert r.lag_2 == (xs[i - 2] if i >= 2 else None)
