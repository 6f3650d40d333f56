"""Jobs that follow the feed order (event time text, then reading_id).

The feed is numbered once with :func:`with_row_position` (parallel, no
single-task window); trailing statistics, lags and runs then work block by
block (:mod:`tablekit.operators.rolling`).  Group means are one aggregate
joined back, broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.columns import percent_change, timestamp_sequence
from tablekit.operators.aggregates import mean
from tablekit.operators.joins import join_checked
from tablekit.operators.ordering import with_row_position
from tablekit.operators.rolling import equal_value_runs, rolling_features, zscore
from tablekit.plans.readings_sql import DISTINCT_READINGS, POSITIONED_READINGS
from tablekit.sources.readings import (
    FEED_ORDER,
    load_distinct_readings,
    load_readings,
    with_nan_as_null,
)

WINDOW = 1000
RUN_MIN_LENGTH = 1000
SEQUENCE_START = "2020-01-01 00:00:00"


def positioned_readings(
    spark: SparkSession, folder: str, columns=("value_a",)
) -> DataFrame:
    """Distinct readings with ``row_id``, their 0-based place in feed order.

    Repeated deliveries are exact copies with the same (date_str, reading_id),
    so they are dropped inside the range partitioning that orders the feed:
    one shuffle both de-duplicates and orders.
    """
    r = with_nan_as_null(load_readings(spark, folder).select("reading_id", "date_str", *columns))
    return with_row_position(r, FEED_ORDER, "row_id", drop_copies=True)


def feed_positions(spark: SparkSession, folder: str) -> DataFrame:
    """reading_id and its 0-based place in feed order."""
    return positioned_readings(spark, folder, ()).select("reading_id", "row_id")


ROW_POSITION_SQL = POSITIONED_READINGS + "SELECT reading_id, row_id FROM p"


def sequence_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """A synthetic timestamp per reading: a fixed start plus one second per feed place."""
    p = positioned_readings(spark, folder, ())
    return p.select(
        "reading_id", "row_id", timestamp_sequence("row_id", SEQUENCE_START, 1).alias("seq_time")
    )


TIMESTAMP_SEQUENCE_SQL = (
    POSITIONED_READINGS
    + f"SELECT reading_id, row_id, TIMESTAMP '{SEQUENCE_START}' + to_seconds(row_id) AS seq_time FROM p"
)


def _rolling(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_features(positioned_readings(spark, folder), "value_a", window=WINDOW)


def trailing_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of value_a over each reading and the 999 before it."""
    p = positioned_readings(spark, folder)
    return rolling_features(
        p, "value_a", window=WINDOW, std_col=None
    ).select("reading_id", "rolling_mean")


def trailing_std(spark: SparkSession, folder: str) -> DataFrame:
    """Sample std of value_a over each reading and the 999 before it."""
    p = positioned_readings(spark, folder)
    return rolling_features(
        p, "value_a", window=WINDOW, mean_col=None
    ).select("reading_id", "rolling_std")


def trailing_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """How far value_a lies from its trailing mean, in trailing standard deviations."""
    return _rolling(spark, folder).select(
        "reading_id",
        "rolling_mean",
        "rolling_std",
        zscore("value_a", "rolling_mean", "rolling_std", 1.0).alias("z_score"),
    )


_FRAME = f"ROWS BETWEEN {WINDOW - 1} PRECEDING AND CURRENT ROW"
_ROLLING_SQL_COLUMNS = f"""
  CASE WHEN min(value_a) OVER w = max(value_a) OVER w THEN min(value_a) OVER w
       ELSE avg(value_a) OVER w END AS rolling_mean,
  CASE WHEN count(value_a) OVER w < 2 THEN NULL
       WHEN min(value_a) OVER w = max(value_a) OVER w THEN 0.0
       ELSE stddev_samp(value_a) OVER w END AS rolling_std"""

ROLLING_MEAN_SQL = (
    POSITIONED_READINGS
    + f"""SELECT reading_id, rolling_mean FROM (SELECT reading_id, {_ROLLING_SQL_COLUMNS}
FROM p WINDOW w AS (ORDER BY row_id {_FRAME}))"""
)

ROLLING_STD_SQL = (
    POSITIONED_READINGS
    + f"""SELECT reading_id, rolling_std FROM (SELECT reading_id, {_ROLLING_SQL_COLUMNS}
FROM p WINDOW w AS (ORDER BY row_id {_FRAME}))"""
)

_ZSCORE_SQL = """CASE WHEN value_a IS NULL OR rolling_std IS NULL THEN NULL
       WHEN rolling_std = 0 THEN value_a - rolling_mean
       ELSE (value_a - rolling_mean) / rolling_std END"""

ROLLING_ZSCORE_SQL = (
    POSITIONED_READINGS
    + f"""SELECT reading_id, rolling_mean, rolling_std, {_ZSCORE_SQL} AS z_score
FROM (SELECT reading_id, value_a, {_ROLLING_SQL_COLUMNS}
      FROM p WINDOW w AS (ORDER BY row_id {_FRAME}))"""
)


def _lagged(spark: SparkSession, folder: str, lags) -> DataFrame:
    p = positioned_readings(spark, folder)
    return rolling_features(p, "value_a", lags=lags, mean_col=None, std_col=None)


def previous_values(spark: SparkSession, folder: str) -> DataFrame:
    """value_a one and two readings earlier in feed order."""
    return _lagged(spark, folder, (1, 2)).select("reading_id", "lag_1", "lag_2")


LAG_VALUES_SQL = (
    POSITIONED_READINGS
    + """SELECT reading_id, lag(value_a, 1) OVER (ORDER BY row_id) AS lag_1,
  lag(value_a, 2) OVER (ORDER BY row_id) AS lag_2 FROM p"""
)


def value_changes(spark: SparkSession, folder: str) -> DataFrame:
    """value_a minus the previous reading's value_a."""
    return _lagged(spark, folder, (1,)).select(
        "reading_id", (F.col("value_a") - F.col("lag_1")).alias("diff_1")
    )


DIFF_VALUES_SQL = (
    POSITIONED_READINGS
    + "SELECT reading_id, value_a - lag(value_a) OVER (ORDER BY row_id) AS diff_1 FROM p"
)


def relative_changes(spark: SparkSession, folder: str) -> DataFrame:
    """value_a / previous value_a - 1, with signed infinity for a zero divisor."""
    return _lagged(spark, folder, (1,)).select(
        "reading_id", percent_change("value_a", "lag_1").alias("pct_change")
    )


_PCT_SQL = """CASE WHEN value_a IS NULL OR prev IS NULL THEN NULL
       WHEN prev = 0 THEN CASE WHEN value_a > 0 THEN 'Infinity'::DOUBLE
                               WHEN value_a < 0 THEN '-Infinity'::DOUBLE END
       ELSE value_a / prev - 1 END"""

PCT_CHANGE_SQL = (
    POSITIONED_READINGS
    + f"""SELECT reading_id, {_PCT_SQL} AS pct_change
FROM (SELECT reading_id, value_a, lag(value_a) OVER (ORDER BY row_id) AS prev FROM p)"""
)


def source_trailing_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, trailing 1,000-reading mean, std and z-score of value_a in event order.

    Positions count from 0 within each source; frames are built from blocks of
    one source, so a source holding a large share of the feed is still spread
    over many tasks.
    """
    r = with_nan_as_null(
        load_readings(spark, folder).select("reading_id", "source_id", "date_str", "value_a")
    ).where(F.col("source_id").isNotNull())
    p = with_row_position(
        r,
        FEED_ORDER,
        "src_pos",
        partition_by=["source_id"],
        drop_copies=True,
    )
    rolled = rolling_features(
        p, "value_a", position="src_pos", window=WINDOW, group_by=["source_id"],
    )
    return rolled.select(
        "reading_id",
        "source_id",
        "rolling_mean",
        "rolling_std",
        zscore("value_a", "rolling_mean", "rolling_std", 1.0).alias("z_score"),
    )


SOURCE_ROLLING_ZSCORE_SQL = (
    DISTINCT_READINGS
    + f"""SELECT reading_id, source_id, rolling_mean, rolling_std, {_ZSCORE_SQL} AS z_score
FROM (SELECT reading_id, source_id, value_a, {_ROLLING_SQL_COLUMNS}
      FROM r WHERE source_id IS NOT NULL
      WINDOW w AS (PARTITION BY source_id ORDER BY date_str, reading_id {_FRAME}))"""
)


def stuck_value_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of at least 1,000 consecutive readings with one unchanged value_a."""
    p = positioned_readings(spark, folder)
    runs = equal_value_runs(p, "value_a", "reading_id", "row_id", RUN_MIN_LENGTH)
    return runs.select(
        "first_reading_id", "last_reading_id", F.col("n_rows").alias("n_readings"), "value_a"
    )


STUCK_VALUE_RUNS_SQL = (
    POSITIONED_READINGS
    + f""", g AS (SELECT *, row_id - row_number() OVER (PARTITION BY value_a ORDER BY row_id) AS grp
           FROM p WHERE value_a IS NOT NULL)
SELECT min_by(reading_id, row_id) AS first_reading_id, max_by(reading_id, row_id) AS last_reading_id,
  count(*)::BIGINT AS n_readings, any_value(value_a) AS value_a
FROM g GROUP BY value_a, grp HAVING count(*) >= {RUN_MIN_LENGTH}"""
)


def label_group_means(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with the means of value_a, value_b and value_c over its class label."""
    r = load_distinct_readings(spark, folder, ["category_a", "value_a", "value_b", "value_c"])
    out = attach_group_means(r, "category_a", ["value_a", "value_b", "value_c"])
    return out.select(
        "reading_id", "category_a", "value_a_group_mean", "value_b_group_mean", "value_c_group_mean"
    )


def attach_group_means(
    df: DataFrame, key: str, measures, source: DataFrame | None = None
) -> DataFrame:
    """Add ``<measure>_group_mean``: the measure's mean over rows with the same key.

    Equivalent to ``avg(x) OVER (PARTITION BY key)`` but planned as one
    algebraic aggregate joined back, so a hot key does not land in one task.
    Rows with a null key get null means.  The means are taken over ``source``
    (default ``df``); pass the plain input when ``df`` is an expensive plan
    with the same rows, so only the needed columns are read for the means.
    """
    source = df if source is None else source
    means = (
        source.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*[mean(m).alias(f"{m}_group_mean") for m in measures])
    )
    return join_checked(df, means, key, "left")


GROUP_MEAN_TRANSFORM_SQL = (
    DISTINCT_READINGS
    + """SELECT reading_id, category_a,
  CASE WHEN category_a IS NULL THEN NULL ELSE avg(value_a) OVER (PARTITION BY category_a) END AS value_a_group_mean,
  CASE WHEN category_a IS NULL THEN NULL ELSE avg(value_b) OVER (PARTITION BY category_a) END AS value_b_group_mean,
  CASE WHEN category_a IS NULL THEN NULL ELSE avg(value_c) OVER (PARTITION BY category_a) END AS value_c_group_mean
FROM r"""
)
