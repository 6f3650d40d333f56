"""Profiles, type plans and narrowing against DuckDB reference SQL, plus edge cases."""

import pytest
from tablekit.operators.profile import capped_distinct, exact_cardinality
from tablekit.plans import narrowing as nw
from tablekit.plans import profiling as pr

from compare import assert_same, duckdb_result

CASES = [
    (pr.readings_column_bounds, pr.COLUMN_BOUNDS_SQL, False),
    (pr.readings_text_cardinality, pr.COLUMN_CARDINALITY_SQL, False),
    (pr.readings_column_profile, pr.READINGS_PROFILE_SQL, False),
    (pr.readings_encoding_screen, pr.APPROX_ENCODING_SCREEN_SQL, False),
    (pr.readings_as_stored, pr.READINGS_PARQUET_SCAN_SQL, False),
    (pr.readings_float32, pr.DOWNCAST_FLOATS_SQL, False),
    (nw.int_type_plan, nw.DOWNCAST_INTS_SQL, False),
    (nw.text_dictionaries, nw.DICTIONARY_ENCODE_SQL, False),
    (nw.schema_optimization, nw.OPTIMIZE_SCHEMA_SQL, False),
    (nw.column_footprint, nw.COLUMN_FOOTPRINT_SQL, True),
    (nw.savings_estimate, nw.ESTIMATE_SAVINGS_SQL, False),
    (nw.january_type_plan, nw.APPLY_TYPE_PLAN_SQL, False),
    (nw.readings_ingest, nw.READINGS_INGEST_SQL, False),
]


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, scale, job, sql, ordered):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duckdb_result(folder, sql), ordered=ordered, rel=1e-7)


def test_approx_cardinality_within_bounds(spark, mid_dir):
    est = {r[0]: r[1] for r in pr.readings_approx_cardinality(spark, mid_dir).collect()}
    exact = {r[0]: r[1] for r in pr.readings_text_cardinality(spark, mid_dir).collect()}
    assert est.keys() == exact.keys()
    for c, n in exact.items():
        if n < 100:
            assert est[c] == n, c
        else:
            assert abs(est[c] - n) <= 0.05 * n, (c, est[c], n)


def test_capped_distinct_threshold_edges(spark):
    # 99 distinct values plus nulls is encodable; 100 distinct values is not.
    rows = [(f"v{i:03d}", f"w{i:03d}") for i in range(99)] + [(None, "w099"), (None, None)]
    df = spark.createDataFrame(rows, "a string, b string").repartition(5)
    got = {r["column_name"]: r for r in capped_distinct(df, ["a", "b"], 100).collect()}
    assert got["a"]["n_distinct"] == 99
    assert got["a"]["values"] == sorted(f"v{i:03d}" for i in range(99))
    assert got["b"]["n_distinct"] is None and got["b"]["values"] is None


def test_distinct_counts_bytewise_and_signed_zero(spark):
    df = spark.createDataFrame(
        [("a", 0.0), ("A", -0.0), (" a", float("nan")), ("", float("nan")), (None, None)],
        "t string, x double",
    )
    got = {r[0]: r[1] for r in exact_cardinality(df, ["t", "x"]).collect()}
    assert got == {"t": 4, "x": 2}


def test_footprint_keeps_top_twenty_with_shares_of_all(spark):
    cols = ", ".join(f"c{i:02d} long" for i in range(25))
    df = spark.createDataFrame([tuple(range(25))] * 4, cols)
    rows = nw.footprint_report(df).collect()
    assert len(rows) == 20
    assert all(r.pct_of_total == 4.0 for r in rows)  # 1/25 of the total each
    assert [r.column_name for r in rows] == [f"c{i:02d}" for i in range(20)]


def test_savings_of_empty_table_is_zero(spark):
    empty = spark.createDataFrame([], "q long, x double, s string")
    r = nw.savings_report(empty).collect()[0]
    assert (r.current_mb, r.estimated_mb, r.savings_mb, r.savings_percent) == (0.0, 0.0, 0.0, 0.0)
