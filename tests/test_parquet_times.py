"""Parquet folders with timestamps of different precision."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from tablekit.sources.parquet_times import read_parquet_times

LATE = 1_700_000_000_123_456
UTC = dt.timezone.utc


def test_units_zones_and_missing_columns(spark, tmp_path):
    """Made-up files: nanoseconds without and with a zone, microseconds, in partition folders."""
    folder = tmp_path / "day=1"
    folder.mkdir()
    ids = lambda *n: pa.array(n, pa.int64())
    nanos = [-1, LATE * 1000 + 999, None]
    pq.write_table(pa.table({"id": ids(1, 2, 3), "t": pa.array(nanos, pa.timestamp("ns"))}), folder / "a b.parquet")
    pq.write_table(pa.table({"id": ids(4, 5), "t": pa.array([-1, LATE], pa.timestamp("us"))}), folder / "b.parquet")
    more = pa.table({"id": ids(6), "t": pa.array([0], pa.timestamp("ns")), "u": pa.array([-1001], pa.timestamp("ns", "UTC"))})
    pq.write_table(more, folder / "c.parquet")
    before, after = dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(2023, 11, 14, 22, 13, 20, 123456)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = read_parquet_times(spark, str(tmp_path))
        times = {r.id: (r.t, r.day) for r in found.collect()}
        assert times == {1: (before, 1), 2: (after, 1), 3: (None, 1), 4: (before, 1), 5: (after, 1), 6: (dt.datetime(1970, 1, 1), 1)}
        assert [r.n for r in found.where("id = 6").selectExpr("unix_micros(u) AS n").collect()] == [-2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_one_file_and_plain_files(spark, tmp_path):
    one = str(tmp_path / "one.parquet")
    pq.write_table(pa.table({"t": pa.array([1999], pa.timestamp("ns"))}), one)
    assert read_parquet_times(spark, one).collect()[0].t == dt.datetime(1970, 1, 1, 0, 0, 0, 1)
    spark.range(5).write.parquet(str(tmp_path / "plain"))
    assert read_parquet_times(spark, str(tmp_path / "plain")).count() == 5
