"""Feed checks against the source list, compared with DuckDB SQL."""

import pytest

from tablekit.plans import quality as qa

from compare import assert_same, duckdb_result

CASES = [
    (qa.readings_outside_service, qa.RETIRED_SOURCE_READINGS_SQL),
    (qa.silent_stretches, qa.SILENT_STRETCHES_SQL),
    (qa.float_narrowing_loss, qa.FLOAT_NARROWING_LOSS_SQL),
]


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duckdb_result(folder, sql))
