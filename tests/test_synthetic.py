"""Synthetic generator: repeatable, partition-independent, right ranges and moments."""

import math

from pyspark.sql import functions as F

from tablekit.plans.synthetic import synthetic_feature_run
from tablekit.sources.synthetic import synthetic_readings


def test_same_rows_for_any_partitioning(spark):
    a = synthetic_readings(spark, 5000, seed=7, partitions=1)
    b = synthetic_readings(spark, 5000, seed=7, partitions=13)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = synthetic_readings(spark, 5000, seed=8, partitions=1)
    assert a.exceptAll(c).count() > 0


def test_ranges_and_moments(spark):
    df = synthetic_readings(spark, 200_000, seed=42)
    s = df.agg(
        F.avg("value_a"), F.stddev("value_a"), F.min("value_b"), F.max("value_b"),
        F.avg("value_c"), F.min("value_c"), F.avg("value_d"), F.stddev("value_d"),
        F.min("value_e"), F.max("value_e"), F.min("quantity"), F.max("quantity"),
        F.min("score"), F.max("score"), F.min("priority"), F.max("priority"),
        F.avg(F.when(F.col("is_flagged") == "True", 1.0).otherwise(0.0)),
        F.countDistinct("category_a"), F.countDistinct("status"), F.countDistinct("reading_id"),
    ).collect()[0]
    assert abs(s[0]) < 0.02 and abs(s[1] - 1) < 0.02
    assert 0 <= s[2] and s[3] < 100
    assert abs(s[4] - 5) < 0.1 and s[5] >= 0
    assert abs(s[6] - 50) < 0.2 and abs(s[7] - 15) < 0.2
    assert 1000 <= s[8] and s[9] < 10000
    assert (s[10], s[11], s[12], s[13], s[14], s[15]) == (1, 99, 0, 999, 1, 9)
    assert abs(s[16] - 0.5) < 0.01
    assert (s[17], s[18], s[19]) == (5, 3, 200_000)
    first = df.orderBy("reading_id").select("date_str").first()[0]
    assert first == "2020-01-01 00:00:00"


def test_synthetic_run_summarises_every_label(spark, small_dir):
    rows = synthetic_feature_run(spark, small_dir).collect()
    assert sorted(r.category_a for r in rows) == ["A", "B", "C", "D", "E"]
    assert all(not math.isnan(r.value_a_mean) for r in rows)
