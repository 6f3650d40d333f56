"""Feed-order jobs against DuckDB window SQL."""

import pytest

from tablekit.plans import ordered as od

from compare import assert_same, duckdb_result

CASES = [
    (od.feed_positions, od.ROW_POSITION_SQL),
    (od.sequence_timestamps, od.TIMESTAMP_SEQUENCE_SQL),
    (od.trailing_mean, od.ROLLING_MEAN_SQL),
    (od.trailing_std, od.ROLLING_STD_SQL),
    (od.trailing_zscore, od.ROLLING_ZSCORE_SQL),
    (od.previous_values, od.LAG_VALUES_SQL),
    (od.value_changes, od.DIFF_VALUES_SQL),
    (od.relative_changes, od.PCT_CHANGE_SQL),
    (od.source_trailing_zscore, od.SOURCE_ROLLING_ZSCORE_SQL),
    (od.stuck_value_runs, od.STUCK_VALUE_RUNS_SQL),
    (od.label_group_means, od.GROUP_MEAN_TRANSFORM_SQL),
]


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duckdb_result(folder, sql), rel=1e-7, abs_=1e-9)
