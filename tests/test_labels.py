"""Labels in one spelling, compared with DuckDB SQL and on rows made for the test."""

import pytest

from tablekit.plans import labels as lb
from tablekit.workspace import output_path

from compare import assert_same, duckdb_result


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(lb.clean_labels(spark, folder), duckdb_result(folder, lb.CLEAN_LABELS_SQL))
    replaced = spark.read.parquet(output_path(spark, folder, "clean_labels", "replacements"))
    assert replaced.where("value = replacement or n_readings < 1").count() == 0


def test_most_frequent_spelling_wins(spark):
    rows = ["North", "north", " North\t", "NORTH", "north", "Ost", "ost\n", "ÉTÉ", "été", " \n", "", None]
    df = spark.createDataFrame([(v,) for v in rows], "place string")
    found = {r.value: (r.replacement, r.n_readings) for r in lb.label_replacements(df, ("place",)).collect()}
    assert found == {
        "north": ("North", 2), "NORTH": ("North", 1), " North\t": ("North", 1),
        "ost\n": ("Ost", 1), "été": ("ÉTÉ", 1), " \n": ("", 1),
    }
