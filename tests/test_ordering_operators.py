"""Row positions, blocked rolling windows and runs: edge cases and invariance.

Results must not change with the block size or the partition count, so the
operators are run with tiny blocks (many block edges) and compared with a
brute-force single-window version or with DuckDB.
"""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablekit.operators.ordering import with_row_position
from tablekit.operators.rolling import equal_value_runs, rolling_features, zscore
from tablekit.plans.ordered import positioned_readings
from tablekit.functions.columns import percent_change

from compare import assert_same

NULL = None

# Window 3, min_periods 1: row, x, mean, std, z-score, lag 1, diff, change.
EDGE = [
    (0, 2.0, 2.0, NULL, NULL, NULL, NULL, NULL),
    (1, 2.0, 2.0, 0.0, 0.0, 2.0, 0.0, 0.0),
    (2, 2.0, 2.0, 0.0, 0.0, 2.0, 0.0, 0.0),
    (3, 0.0, 1.333333, 1.154701, -1.154701, 2.0, -2.0, -1.0),
    (4, 4.0, 2.0, 2.0, 1.0, 0.0, 4.0, math.inf),
    (5, NULL, 2.0, 2.828427, NULL, 4.0, NULL, NULL),
    (6, 8.0, 6.0, 2.828427, 0.707107, NULL, NULL, NULL),
]


@pytest.mark.parametrize("block", [3, 4, 100])
def test_window_three_edge_cases(spark, block):
    df = spark.createDataFrame([(r[0], r[1]) for r in EDGE], "row_id bigint, x double")
    out = rolling_features(df, "x", window=3, lags=(1,), block_size=block, mean_col="m", std_col="s")
    out = out.select(
        "row_id",
        F.round("m", 6).alias("m"),
        F.round("s", 6).alias("s"),
        F.round(zscore("x", "m", "s", 1.0), 6).alias("z"),
        "lag_1",
        (F.col("x") - F.col("lag_1")).alias("d"),
        percent_change("x", "lag_1").alias("pct"),
    ).orderBy("row_id")
    got = [tuple(r) for r in out.collect()]
    want = [(r[0], r[2], r[3], r[4], r[5], r[6], r[7]) for r in EDGE]
    assert got == want


def test_positions_are_dense_and_independent_of_partitions(spark, mid_dir):
    from tablekit.sources.readings import FEED_ORDER, load_distinct_readings

    r = load_distinct_readings(spark, mid_dir, ["date_str"])
    w = Window.orderBy(*FEED_ORDER)
    expected = r.select("reading_id", (F.row_number().over(w) - 1).alias("row_id"))
    exp = sorted(tuple(x) for x in expected.collect())
    for parts in (1, 3, 16):
        got = with_row_position(r, FEED_ORDER, num_partitions=parts).select("reading_id", "row_id")
        assert sorted(tuple(x) for x in got.collect()) == exp


def test_grouped_positions_restart_per_group(spark):
    rows = [(g, t) for g in ("a", "b", "c") for t in range(50, 0, -1)]
    df = spark.createDataFrame(rows, "g string, t long")
    # Within each group, order by t ascending: t=1 has position 0.
    got = with_row_position(df, ["t"], "pos", partition_by=["g"], num_partitions=7)
    bad = got.where(F.col("pos") != F.col("t") - 1).count()
    assert bad == 0 and got.count() == 150


@pytest.mark.parametrize("block", [1000, 2500])
def test_rolling_matches_single_window_across_blocks(spark, mid_dir, block):
    p = positioned_readings(spark, mid_dir)
    got = rolling_features(p, "value_a", window=1000, lags=(1, 2), block_size=block)
    w = Window.orderBy("row_id")
    frame = w.rowsBetween(-999, 0)
    brute = p.select(
        "reading_id",
        "value_a",
        F.lag("value_a", 1).over(w).alias("lag_1"),
        F.lag("value_a", 2).over(w).alias("lag_2"),
        F.avg("value_a").over(frame).alias("rolling_mean"),
        F.when(F.count("value_a").over(frame) < 2, F.lit(None))
        .when(F.min("value_a").over(frame) == F.max("value_a").over(frame), F.lit(0.0))
        .otherwise(F.stddev_samp("value_a").over(frame))
        .alias("rolling_std"),
    )
    cols = ["reading_id", "value_a", "lag_1", "lag_2", "rolling_mean", "rolling_std"]
    assert_same(got.select(*cols), brute.select(*cols).toPandas(), rel=1e-7, abs_=1e-9)


def test_runs_across_block_edges(spark):
    # Made-up series: a run of 7 crossing two block edges, a run of 3, nulls inside runs.
    xs = [1.0, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0, 2.0, 2.0, 2.0, None, 2.0, 2.0, 3.0, 3.0, 3.0, 3.0]
    df = spark.createDataFrame([(i, 100 + i, x) for i, x in enumerate(xs)], "row_id long, id long, x double")
    for block in (3, 4, 5, 64):
        runs = equal_value_runs(df, "x", "id", "row_id", min_length=3, block_size=block)
        got = sorted(tuple(r) for r in runs.collect())
        assert got == [(101, 107, 7, 5.0), (108, 110, 3, 2.0), (114, 117, 4, 3.0)], block


def test_positions_drop_exact_copies(spark):
    # Made-up feed: two exact copies (one with NaN), and a null value.
    nan = float("nan")
    rows = [
        ("2024-01-01 00:00:02", 5, 1.0),
        ("2024-01-01 00:00:01", 9, nan),
        ("2024-01-01 00:00:01", 9, nan),
        ("2024-01-01 00:00:01", 3, None),
        ("2024-01-01 00:00:02", 5, 1.0),
        ("2024-01-01 00:00:00", 7, 2.0),
    ]
    df = spark.createDataFrame(rows, "date_str string, reading_id long, x double")
    got = with_row_position(df, ["date_str", "reading_id"], drop_copies=True, num_partitions=3)
    order = [r.reading_id for r in got.orderBy("row_id").collect()]
    assert order == [7, 3, 9, 5]
    assert sorted(r.row_id for r in got.collect()) == [0, 1, 2, 3]


def test_size_checked_join_beyond_bound(spark):
    from tablekit.operators.joins import join_checked

    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    small = spark.range(0, 1000, 7).withColumnRenamed("id", "k").withColumn("hit", F.lit(1))
    for bound in (0, 10_000):  # shuffled, then broadcast
        got = join_checked(big, small, "k", "left", max_rows=bound)
        assert got.count() == 1000
        assert got.where(F.col("hit").isNotNull()).count() == len(range(0, 1000, 7))
