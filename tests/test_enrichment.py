"""The feature pipeline and its variants against DuckDB reference SQL."""

import pytest

from tablekit.plans import enrichment as en

from compare import assert_same, duckdb_result

CASES = [
    (en.enriched_readings, en.FEATURE_ENRICHMENT_ONLY_SQL),
    (en.enriched_filtered_readings, en.FEATURE_FILTERED_READINGS_SQL),
    (en.enriched_label_summary, en.FEATURE_GROUP_SUMMARY_SQL),
    (en.enriched_text_flag_readings, en.FEATURE_ENRICHMENT_TEXT_FLAG_SQL),
    (en.enriched_lite_readings, en.FEATURE_ENRICHMENT_LITE_SQL),
]


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duckdb_result(folder, sql), rel=1e-7, abs_=1e-9)


def test_pipeline_outputs_come_from_one_written_table(spark, small_dir):
    res = en.run_feature_pipeline(spark, small_dir, en.STANDARD)
    n = res.enriched.count()
    assert n == res.enriched.select("reading_id").distinct().count()
    assert sorted(r.row_id for r in res.enriched.select("row_id").collect()) == list(range(n))
    # The summary written by the pipeline equals the cheap direct summary.
    direct = en.enriched_label_summary(spark, small_dir)
    assert_same(res.summary.select(*direct.columns), direct.toPandas(), rel=1e-9)
    assert res.filtered.count() <= n
