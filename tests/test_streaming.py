"""Streaming jobs: several batches, a stop and restart, and equality with the batch jobs."""

import os

import pyarrow.parquet as pq
import pytest

from tablekit.plans import narrowing as nw
from tablekit.plans import readings_stats as st
from tablekit.streaming import readings_stream as rs

from compare import assert_same, duckdb_result


HOURLY_SQL = st.DISTINCT_READINGS + """SELECT date_trunc('hour', CAST(date_str AS TIMESTAMP)) AS hour_start, category_a,
  count(*)::BIGINT AS n_readings, avg(value_a) AS mean, stddev_samp(value_a) AS std, min(value_a) AS min,
  max(value_a) AS max FROM r WHERE category_a IS NOT NULL GROUP BY ALL"""


def _split_feed(folder, target, parts):
    """Copy the readings, in stored order, into ``parts`` files (a feed arriving in pieces)."""
    table = pq.read_table(os.path.join(folder, "readings.parquet"))
    os.makedirs(target, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


@pytest.fixture(scope="module")
def feed_dirs(odd_dir, tmp_path_factory):
    full = str(tmp_path_factory.mktemp("feed"))
    _split_feed(odd_dir, full, 6)
    return odd_dir, full


def test_status_counts_survive_restart(spark, odd_dir, tmp_path):
    src = str(tmp_path / "src")
    staged = str(tmp_path / "staged")
    files = _split_feed(odd_dir, staged, 6)
    os.makedirs(src)
    out = str(tmp_path / "out")
    for f in files[:3]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    rs.running_status_counts(spark, src, out)
    for f in files[3:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    got = rs.running_status_counts(spark, src, out)
    assert_same(got.select("status", "count"), duckdb_result(odd_dir, st.VALUE_COUNTS_SQL))


def test_label_stats(spark, feed_dirs, tmp_path):
    folder, src = feed_dirs
    got = rs.running_label_stats(spark, src, str(tmp_path / "out"))
    sql = st.DISTINCT_READINGS + """SELECT category_a, count(*)::BIGINT AS n_readings, avg(value_a) AS mean,
      stddev_samp(value_a) AS std, min(value_a) AS min, max(value_a) AS max FROM r
      WHERE category_a IS NOT NULL GROUP BY category_a"""
    assert_same(got, duckdb_result(folder, sql), rel=1e-9)


def test_flagged_rows_once_after_restart(spark, feed_dirs, tmp_path):
    folder, src = feed_dirs
    out = str(tmp_path / "out")
    rs.flagged_readings_stream(spark, src, out)
    got = rs.flagged_readings_stream(spark, src, out)
    assert_same(got, duckdb_result(folder, st.FILTER_CONJUNCTION_SQL))


def test_ingest_matches_batch_ingest(spark, feed_dirs, tmp_path):
    folder, src = feed_dirs
    got = rs.ingest_stream(spark, src, str(tmp_path / "out"), max_files_per_trigger=2)
    assert_same(got, duckdb_result(folder, nw.READINGS_INGEST_SQL), rel=1e-7)


def test_hourly_stats_close_hours(spark, feed_dirs, tmp_path):
    folder, src = feed_dirs
    got = rs.hourly_label_stats_stream(spark, src, str(tmp_path / "out"))
    rows = got.collect()
    assert rows, "some hours close before the feed ends"
    assert all(r.n_readings >= 1 for r in rows)
    assert got.select("hour_start", "category_a").distinct().count() == len(rows)
    assert {r.closed for r in rows} == {True, False}
    assert_same(got.drop("closed"), duckdb_result(folder, HOURLY_SQL), rel=1e-9)


def test_hourly_stats_count_late_readings(spark, odd_dir, tmp_path):
    table = pq.read_table(os.path.join(odd_dir, "readings.parquet")).sort_by([("date_str", "descending")])
    src, out = tmp_path / "src", str(tmp_path / "out")
    src.mkdir()
    step = -(-table.num_rows // 4)
    for part in range(4):  # newest first, and a second run for the last two files
        pq.write_table(table.slice(part * step, step), src / f"part-{part}.parquet")
        if part % 2:
            got = rs.hourly_label_stats_stream(spark, str(src), out, max_files_per_trigger=1)
    assert_same(got.drop("closed"), duckdb_result(odd_dir, HOURLY_SQL), rel=1e-9)
    assert spark.read.parquet(f"{out}/late").count() > table.num_rows / 4


def test_rolling_stream_matches_single_window(spark, feed_dirs, tmp_path):
    folder, src = feed_dirs
    window, per_batch = 50, 2
    got = rs.rolling_features_stream(spark, src, str(tmp_path / "out"), window=window, max_files_per_trigger=per_batch)
    n = got.count()
    assert n == got.select("reading_id").distinct().count()
    assert sorted(r.stream_pos for r in got.select("stream_pos").collect()) == list(range(n))

    # Brute force: files arrive in name order, per_batch files per batch; a
    # reading counts in the first batch that holds it; arrival order inside a
    # batch is received_at, then reading_id.
    import glob

    import numpy as np
    import pandas as pd

    parts = []
    for i, f in enumerate(sorted(glob.glob(os.path.join(src, "*.parquet")))):
        t = pq.read_table(f, columns=["reading_id", "received_at", "value_a"]).to_pandas()
        t["batch"] = i // per_batch
        parts.append(t)
    feed = pd.concat(parts).sort_values(["batch", "received_at", "reading_id"])
    feed = feed.drop_duplicates("reading_id", keep="first").reset_index(drop=True)
    x = feed["value_a"].where(np.isfinite(feed["value_a"]))
    feed["mean"] = x.rolling(window, min_periods=1).mean()
    feed["std"] = x.rolling(window, min_periods=2).std()
    want = {r.reading_id: (i, r.mean, r.std) for i, r in enumerate(feed.itertuples())}
    for r in got.collect():
        pos, m, sd = want[r.reading_id]
        assert r.stream_pos == pos
        if pd.isna(m):
            assert r.rolling_mean is None
        else:
            assert abs(r.rolling_mean - m) < 1e-9
        if pd.isna(sd):
            assert r.rolling_std is None
        else:
            assert abs(r.rolling_std - sd) < 1e-7
