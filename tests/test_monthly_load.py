"""The enriched table that grows by batches, against the feature pipeline's reference SQL."""

import glob
import os

from compare import assert_same, duckdb_result

from tablekit.plans import monthly_load
from tablekit.plans.enrichment import FEATURE_ENRICHMENT_ONLY_SQL
from tablekit.plans.monthly_load import EnrichedTable, Stretch, load_by_month, stretches_to_rewrite
from tablekit.sources.readings import load_readings
from tablekit.workspace import scratch_path

UNTIL = "received_at < TIMESTAMP '{}'"


def enriched_sql(until):
    return FEATURE_ENRICHMENT_ONLY_SQL.replace("FROM readings", f"FROM (SELECT * FROM readings WHERE {UNTIL.format(until)})")


def written(path):
    return {name: os.path.getmtime(name) for name in glob.glob(f"{path}/rows/**/*.parquet", recursive=True)}


def test_blocks_within_reach_are_rewritten():
    stored = dict.fromkeys("abcdefgh", 4)
    assert stretches_to_rewrite(stored, {"c": 1}, 6) == [Stretch(("a", "b"), ("c", "d", "e"))]
    assert stretches_to_rewrite(stored, {"a": 1, "g": 1, "x": 9}, 4) == [Stretch((), ("a", "b")), Stretch(("f",), ("g", "h", "x"))]
    assert stretches_to_rewrite({}, {"b": 1}, 4) == [Stretch((), ("b",))]


def test_each_load_leaves_what_the_pipeline_gives(spark, odd_dir):
    path = scratch_path(spark, "test-load")
    table, feed = EnrichedTable(spark, path), load_readings(spark, odd_dir)
    for until in ("2024-02-10", "2030-01-01"):
        before = written(path)
        blocks = table.load(feed.where(UNTIL.format(until)), until)
        assert_same(table.enriched(), duckdb_result(odd_dir, enriched_sql(until)), rel=1e-7)
        after = written(path)
        assert before.items() <= after.items() and len(after) - len(before) >= blocks > 0
    assert table.load(feed.where(UNTIL.format("2024-02-10")), "again") == 0 and written(path) == after


def test_late_readings_rewrite_few_blocks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(monthly_load, "WINDOW", 20)
    table = EnrichedTable(spark, scratch_path(spark, "test-load"))
    feed = load_readings(spark, small_dir)
    late = feed.where("date_str between '2024-02-01 00:00:00' and '2024-02-01 05:59:59'")
    everything = table.load(feed.join(late.select("reading_id"), "reading_id", "left_anti"), "first")
    assert 0 < table.load(late, "late") < everything / 10


def test_loads_write_each_reading_once(spark, odd_dir):
    path = scratch_path(spark, "test-load")
    table, feed = EnrichedTable(spark, path), load_readings(spark, odd_dir)
    for until in ("2024-02-10", "2030-01-01"):
        table.load(feed.where(UNTIL.format(until)), until)
    files = [spark.read.parquet(name) for name in glob.glob(f"{path}/**/*.parquet", recursive=True)]
    rows = sum(file.count() for file in files if "category_a" in file.columns)
    assert rows == table.stored().count() == feed.select("reading_id").distinct().count()
    assert set(feed.columns) <= set(table.stored().columns)


def test_features_as_first_published(spark, small_dir):
    found = load_by_month(spark, small_dir)
    months = [f"2024-{n:02d}-01" for n in range(1, 8)]
    parts = [
        f"SELECT reading_id, DATE '{a}' AS load_month, rolling_mean AS m, z_score AS z FROM ({enriched_sql(b)}) WHERE received_at >= TIMESTAMP '{a}'"
        for a, b in zip(months, months[1:])
    ]
    first = " UNION ALL ".join(f"({part})" for part in parts)
    want = f"""SELECT reading_id, load_month, m AS first_rolling_mean, z AS first_z_score, rolling_mean, z_score
    FROM ({first}) JOIN ({enriched_sql("2030-01-01")}) USING (reading_id)"""
    assert_same(found, duckdb_result(small_dir, want), rel=1e-7)
