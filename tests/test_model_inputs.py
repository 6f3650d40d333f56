"""Past-only label means, monthly drift, and the running totals below them."""

import pytest
from compare import assert_same, duckdb_result

from tablekit.operators.running import totals_before
from tablekit.plans import model_inputs as mi


@pytest.mark.parametrize("tables", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(mi.past_label_means, mi.PAST_LABEL_MEANS_SQL), (mi.monthly_drift, mi.MONTHLY_DRIFT_SQL)])
def test_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same(job(spark, folder), duckdb_result(folder, sql), rel=1e-7)


@pytest.mark.parametrize("block_rows", [1, 7, 100, 1000])
def test_totals_cross_blocks(spark, block_rows):
    rows = [(n % 10 == 0, n, n * n % 13) for n in range(700)]
    table = spark.createDataFrame(rows, "few boolean, place long, x long")
    found = totals_before(table, ["few"], ["place"], ["x"], block_rows=block_rows).collect()
    assert len(found) == len(rows)
    for r in found:
        earlier = [x for few, place, x in rows if few == r.few and place < r.place]
        assert (r.n_before, r.x_before) == (len(earlier), sum(earlier))


def test_no_rows(spark):
    empty = spark.createDataFrame([], "k long, place long, x double")
    assert totals_before(empty, ["k"], ["place"], ["x"]).count() == 0
