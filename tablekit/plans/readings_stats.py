"""Statistics, counts and filters over the distinct readings.

Every job here reads only the columns it needs (Catalyst prunes the Parquet
scan), counts each ``reading_id`` once and treats NaN as missing.  Grouped
results rest on algebraic aggregates that Spark combines map-side, so hot keys
(one source or status may hold a large share of the feed) never concentrate
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.aggregates import (
    count_non_null,
    global_mean,
    keyed_stats,
    mean,
    stat_columns,
    value_counts,
)
from tablekit.operators.filters import filter_above_mean, filter_conjunction
from tablekit.operators.joins import join_checked
from tablekit.plans.readings_sql import DISTINCT_READINGS
from tablekit.sources.readings import (
    READINGS_COLUMNS,
    load_distinct_readings,
    load_readings,
)
from tablekit.sources.tables import SOURCES, read_table

_STATS_SQL = "avg({x}) AS mean, stddev_samp({x}) AS std, min({x}) AS min, max({x}) AS max"


def flagged_high_above_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged, high-level readings with value_b over 30 and value_a above the
    feed-wide mean of value_a (taken before filtering)."""
    r = load_distinct_readings(spark, folder)
    # The mean needs only (reading_id, value_a): a narrow de-duplication.
    m = load_distinct_readings(spark, folder, ["value_a"]).agg(mean("value_a"))
    return filter_above_mean(r, "value_a", mean=m).select(*READINGS_COLUMNS)


FILTER_ABOVE_MEAN_SQL = (
    DISTINCT_READINGS
    + """SELECT * FROM r
WHERE value_b > 30 AND category_b = 'high' AND is_flagged = 'True'
  AND value_a > (SELECT avg(value_a) FROM r)"""
)


def flagged_high_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged, high-level readings with value_b strictly above 30."""
    r = load_distinct_readings(spark, folder)
    return filter_conjunction(r).select(*READINGS_COLUMNS)


FILTER_CONJUNCTION_SQL = (
    DISTINCT_READINGS
    + "SELECT * FROM r WHERE value_b > 30 AND category_b = 'high' AND is_flagged = 'True'"
)


def stats_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, std, min, max of value_a by class label, value_b by level and value_c
    by region, from a single scan."""
    r = load_distinct_readings(
        spark, folder, ["category_a", "category_b", "category_c", "value_a", "value_b", "value_c"]
    )
    return keyed_stats(
        r, [("category_a", "value_a"), ("category_b", "value_b"), ("category_c", "value_c")]
    ).select("grouping", "key", "mean", "std", "min", "max")


GROUP_STATS_BY_KEY_SQL = (
    DISTINCT_READINGS
    + f"""SELECT 'category_a' AS grouping, category_a AS key, {_STATS_SQL.format(x="value_a")}
FROM r WHERE category_a IS NOT NULL GROUP BY category_a
UNION ALL
SELECT 'category_b', category_b, {_STATS_SQL.format(x="value_b")}
FROM r WHERE category_b IS NOT NULL GROUP BY category_b
UNION ALL
SELECT 'category_c', category_c,
  avg(value_c),
  CASE WHEN bool_or(isinf(value_c)) THEN NULL
       ELSE stddev_samp(value_c) FILTER (WHERE NOT isinf(value_c)) END,
  min(value_c), max(value_c)
FROM r WHERE category_c IS NOT NULL GROUP BY category_c"""
)


def value_a_count_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per status: how many readings carry a value_a."""
    r = load_distinct_readings(spark, folder, ["status", "value_a"])
    return count_non_null(r, "status", "value_a", "n_value_a")


GROUP_COUNT_SQL = (
    DISTINCT_READINGS
    + "SELECT status, count(value_a)::BIGINT AS n_value_a FROM r WHERE status IS NOT NULL GROUP BY status"
)


def status_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per status, most frequent first."""
    r = load_distinct_readings(spark, folder, ["status"])
    return value_counts(r, "status")


VALUE_COUNTS_SQL = (
    DISTINCT_READINGS
    + """SELECT status, count(*)::BIGINT AS count FROM r WHERE status IS NOT NULL
GROUP BY status ORDER BY count DESC, status"""
)


def value_a_range_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, sample std and max - min of value_a per class label."""
    r = load_distinct_readings(spark, folder, ["category_a", "value_a"])
    return (
        r.where(F.col("category_a").isNotNull())
        .groupBy("category_a")
        .agg(*stat_columns("value_a", ("mean", "std", "range")))
    )


GROUP_RANGE_SQL = (
    DISTINCT_READINGS
    + """SELECT category_a, avg(value_a) AS mean, stddev_samp(value_a) AS std,
  max(value_a) - min(value_a) AS range
FROM r WHERE category_a IS NOT NULL GROUP BY category_a"""
)


def value_a_mean(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the mean of value_a over the distinct readings."""
    r = load_distinct_readings(spark, folder, ["value_a"])
    return global_mean(r, "value_a", "mean_value_a")


GLOBAL_MEAN_SQL = DISTINCT_READINGS + "SELECT avg(value_a) AS mean_value_a FROM r"


def region_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per (region, status) pair that occurs."""
    r = load_distinct_readings(spark, folder, ["category_c", "status"])
    return (
        r.where(F.col("category_c").isNotNull() & F.col("status").isNotNull())
        .groupBy("category_c", "status")
        .agg(F.count(F.lit(1)).alias("count"))
    )


REGION_STATUS_COUNTS_SQL = (
    DISTINCT_READINGS
    + """SELECT category_c, status, count(*)::BIGINT AS count FROM r
WHERE category_c IS NOT NULL AND status IS NOT NULL GROUP BY category_c, status"""
)


def daily_label_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day and class label: readings and value_a statistics."""
    r = load_distinct_readings(spark, folder, ["date_str", "category_a", "value_a"])
    day = F.to_date(F.substring("date_str", 1, 10))
    return (
        r.where(F.col("category_a").isNotNull())
        .groupBy(day.alias("day"), "category_a")
        .agg(F.count(F.lit(1)).alias("n_readings"), *stat_columns("value_a"))
    )


DAILY_CATEGORY_STATS_SQL = (
    DISTINCT_READINGS
    + f"""SELECT CAST(substr(date_str, 1, 10) AS DATE) AS day, category_a,
  count(*)::BIGINT AS n_readings, {_STATS_SQL.format(x="value_a")}
FROM r WHERE category_a IS NOT NULL GROUP BY 1, 2"""
)


def readings_of_unknown_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct readings naming a source_id that the source list lacks."""
    r = load_distinct_readings(spark, folder, ["source_id"]).where(F.col("source_id").isNotNull())
    known = read_table(spark, folder, SOURCES).select("source_id").distinct()
    return join_checked(r, known, "source_id", "left_anti").select("reading_id", "source_id")


UNKNOWN_SOURCE_READINGS_SQL = """SELECT DISTINCT reading_id, source_id FROM readings
WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM sources WHERE source_id IS NOT NULL)"""


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """reading_ids stored more than once, with the number of stored copies."""
    r = load_readings(spark, folder).select("reading_id")
    return (
        r.groupBy("reading_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


DUPLICATE_DELIVERIES_SQL = """SELECT reading_id, count(*)::BIGINT AS copies FROM readings
GROUP BY reading_id HAVING count(*) > 1"""


def region_kind_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Readings joined to their source: counts and value_a statistics per source
    region and device kind (null kind is its own group)."""
    r = load_distinct_readings(spark, folder, ["source_id", "value_a"]).where(
        F.col("source_id").isNotNull()
    )
    src = read_table(spark, folder, SOURCES).select("source_id", "region", "kind")
    joined = join_checked(r, src, "source_id", "inner")
    return joined.groupBy("region", "kind").agg(
        F.countDistinct("source_id").alias("n_sources"),
        F.count(F.lit(1)).alias("n_readings"),
        *stat_columns("value_a"),
    )


SOURCE_GROUP_STATS_SQL = (
    DISTINCT_READINGS
    + f"""SELECT s.region, s.kind, count(DISTINCT r.source_id)::BIGINT AS n_sources,
  count(*)::BIGINT AS n_readings, {_STATS_SQL.format(x="r.value_a")}
FROM r JOIN sources s ON r.source_id = s.source_id
GROUP BY s.region, s.kind"""
)


def arrival_delay_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: readings, mean and max seconds from event time to arrival."""
    r = load_distinct_readings(spark, folder, ["category_c", "date_str", "received_at"])
    event = F.col("date_str").cast("timestamp_ntz")
    delay = F.timestamp_diff("MICROSECOND", event, F.col("received_at")) / F.lit(1e6)
    return (
        r.where(F.col("category_c").isNotNull())
        .withColumn("_delay", delay)
        .groupBy("category_c")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.avg("_delay").alias("mean_delay"),
            F.max("_delay").alias("max_delay"),
        )
    )


ARRIVAL_DELAY_STATS_SQL = (
    DISTINCT_READINGS
    + """SELECT category_c, count(*)::BIGINT AS n_readings,
  avg(epoch_us(received_at) - epoch_us(CAST(date_str AS TIMESTAMP))) / 1e6 AS mean_delay,
  max(epoch_us(received_at) - epoch_us(CAST(date_str AS TIMESTAMP))) / 1e6 AS max_delay
FROM r WHERE category_c IS NOT NULL GROUP BY category_c"""
)
