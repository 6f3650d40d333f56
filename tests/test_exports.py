"""CSV and Parquet round trips and the format footprint."""

import glob
import os

import pytest

from tablekit.plans import exports as ex
from tablekit.sources.files import read_csv, write_csv

from compare import assert_same, duckdb_result


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_csv_round_trip(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(ex.readings_csv_round_trip(spark, folder), duckdb_result(folder, ex.READINGS_CSV_EXPORT_SQL), rel=0, abs_=0)


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_parquet_round_trip(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(ex.readings_parquet_round_trip(spark, folder), duckdb_result(folder, ex.READINGS_PARQUET_EXPORT_SQL), rel=0, abs_=0)


def test_csv_files_have_headers_and_follow_order(spark, tmp_path):
    rows = [(i, f"k{i:04d}", None if i % 7 == 0 else f" v,\"{i}\"\nx ", float(i) if i % 5 else float("inf")) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, key string, txt string, x double").orderBy("key")
    path = str(tmp_path / "out")
    write_csv(df, path, max_records_per_file=100)
    files = sorted(glob.glob(os.path.join(path, "part-*")))
    assert len(files) >= 10
    for f in files:
        with open(f, encoding="utf-8") as fh:
            assert fh.readline() == "id,key,txt,x\n"
    back = read_csv(spark, path, df.schema)
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted(rows)
    text = "".join(open(f, encoding="utf-8").read() for f in files)
    assert ",inf\n" in text
    # Keys appear in ascending order across files in name order.
    keys = [line.split(",")[1] for f in files for line in open(f, encoding="utf-8").read().split("\n")[1:] if line.startswith(tuple("0123456789")) and ",k" in line]
    assert keys == sorted(keys)


def test_format_footprint(spark, small_dir):
    r = ex.readings_format_footprint(spark, small_dir).collect()[0]
    assert r.csv_size_mb > 0 and r.parquet_size_mb > 0
    assert abs(r.compression_ratio - r.csv_size_mb / r.parquet_size_mb) < 1e-9
