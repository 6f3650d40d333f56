"""Frames measured in time against SQL and exact answers."""

import duckdb
import pandas as pd
import pytest
from compare import assert_same, duckdb_result

from tablekit.plans import time_frames
from tablekit.plans.readings_sql import DISTINCT_READINGS


@pytest.mark.parametrize("tables", ["mid_dir", "odd_dir"])
def test_last_hour_matches_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(time_frames.last_hour_zscore(spark, folder), duckdb_result(folder, time_frames.LAST_HOUR_ZSCORE_SQL), rel=1e-7)


def test_thousands_of_readings_in_a_second(spark, tmp_path):
    """Made-up feed: few seconds, many readings in each, far from zero, with one extreme value."""
    sql = """SELECT i AS reading_id, strftime(TIMESTAMP '2024-01-01 23:00:00' + to_seconds((i % 5) * 1800), '%Y-%m-%d %H:%M:%S') AS date_str,
      CASE WHEN i = 7 THEN 1e12 WHEN i % 50 = 1 THEN NULL ELSE 1e6 + (i * 7919) % 1000 / 1000 END AS value_a FROM range(9000) t(i)"""
    duckdb.sql(f"COPY ({sql}) TO '{tmp_path}/readings.parquet'")
    want = time_frames.LAST_HOUR_ZSCORE_SQL.replace(DISTINCT_READINGS, "WITH r AS (SELECT * FROM readings)")
    assert_same(time_frames.last_hour_zscore(spark, str(tmp_path)), duckdb_result(str(tmp_path), want), rel=1e-6)


def test_periods_within_their_error(spark, mid_dir):
    found = time_frames.period_summaries(spark, mid_dir).collect()
    readings = duckdb_result(mid_dir, DISTINCT_READINGS + "SELECT date_str::TIMESTAMP AS t, source_id, value_b FROM r")
    day = readings.t.dt.normalize()
    first = {"day": day, "week": day - pd.to_timedelta(day.dt.dayofweek, unit="D"), "month": day.dt.to_period("M").dt.start_time, "all": day.map(lambda _: day.min())}
    groups = {(name, start.date()): rows for name, starts in first.items() for start, rows in readings.groupby(starts)}
    assert {(r.period, r.first_day) for r in found} == groups.keys() and len(found) == len(groups)
    for r in found:
        rows = groups[r.period, r.first_day]
        sources, values = rows.source_id.nunique(), rows.value_b.dropna()
        assert abs(r.n_sources - sources) <= (0.05 * sources if sources >= 100 else 0)
        for q, value in ((0.5, r.median_b), (0.95, r.p95_b)):
            assert (values < value).mean() <= q + 0.01 and (values <= value).mean() >= q - 0.01
