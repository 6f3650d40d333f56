"""Series of sources against reference SQL, and the cases that the tables hold too few of."""

import pytest
from compare import assert_same, duckdb_result

from tablekit.plans import quality, source_series

JOBS = {
    "gaps": (quality.silent_stretches, quality.SILENT_STRETCHES_SQL),
    "grid": (source_series.hourly_grid, source_series.HOURLY_GRID_SQL),
    "health": (source_series.source_health, source_series.SOURCE_HEALTH_SQL),
    "outages": (source_series.joint_outages, source_series.JOINT_OUTAGES_SQL),
    "peers": (source_series.peer_comparison, source_series.PEER_COMPARISON_SQL),
}


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("tables", ["mid_dir", "odd_dir"])
def test_series_match_sql(spark, request, tables, job):
    folder = request.getfixturevalue(tables)
    run, sql = JOBS[job]
    assert_same(run(spark, folder), duckdb_result(folder, sql), rel=1e-7)


def test_peers_across_small_blocks(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(source_series, "DEFAULT_BLOCK_SIZE", 3)  # many blocks hold one source or no value
    assert_same(source_series.peer_comparison(spark, odd_dir), duckdb_result(odd_dir, source_series.PEER_COMPARISON_SQL))
