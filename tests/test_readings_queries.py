"""Readings statistics, filters and scalar features against DuckDB reference SQL.

Run on the mid-size tables and on the small copy that is rich in nulls,
repeated rows and repeated keys.
"""

import pytest

from tablekit.plans import readings_features as feat
from tablekit.plans import readings_stats as st

from compare import assert_same, duckdb_result

CASES = [
    (st.flagged_high_above_mean, st.FILTER_ABOVE_MEAN_SQL, False),
    (st.flagged_high_readings, st.FILTER_CONJUNCTION_SQL, False),
    (st.stats_by_key, st.GROUP_STATS_BY_KEY_SQL, False),
    (st.value_a_count_by_status, st.GROUP_COUNT_SQL, False),
    (st.status_value_counts, st.VALUE_COUNTS_SQL, True),
    (st.value_a_range_by_label, st.GROUP_RANGE_SQL, False),
    (st.value_a_mean, st.GLOBAL_MEAN_SQL, False),
    (st.region_status_counts, st.REGION_STATUS_COUNTS_SQL, False),
    (st.daily_label_stats, st.DAILY_CATEGORY_STATS_SQL, False),
    (st.readings_of_unknown_sources, st.UNKNOWN_SOURCE_READINGS_SQL, False),
    (st.repeated_deliveries, st.DUPLICATE_DELIVERIES_SQL, False),
    (st.region_kind_stats, st.SOURCE_GROUP_STATS_SQL, False),
    (st.arrival_delay_by_region, st.ARRIVAL_DELAY_STATS_SQL, False),
    (feat.quadratic_value_a, feat.QUADRATIC_FEATURE_SQL, False),
    (feat.scaled_value_b, feat.PIECEWISE_SCALE_SQL, False),
    (feat.capped_value_c, feat.CLIP_UPPER_SQL, False),
    (feat.upper_case_label, feat.CATEGORY_UPPER_SQL, False),
    (feat.active_status_flag, feat.STATUS_FLAG_SQL, False),
    (feat.zero_guarded_value_a, feat.REPLACE_ZERO_SQL, False),
    (feat.filled_value_a, feat.FILL_MISSING_SQL, False),
    (feat.arrival_text, feat.TIMESTAMP_TO_TEXT_SQL, False),
]


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, scale, job, sql, ordered):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duckdb_result(folder, sql), ordered=ordered)


def test_timestamp_text_ignores_session_time_zone(spark, mid_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(tuple(r) for r in feat.arrival_text(spark, mid_dir).collect())
        # A zone with daylight-saving gaps inside the data's months.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = sorted(tuple(r) for r in feat.arrival_text(spark, mid_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
