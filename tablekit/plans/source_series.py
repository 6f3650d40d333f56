"""Each source's readings as a series in time: a regular grid, the state of its feed, and how it
compares with the other sources of its region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.columns import finite_or_null
from tablekit.operators.joins import join_checked
from tablekit.operators.ordering import with_row_position
from tablekit.operators.rolling import DEFAULT_BLOCK_SIZE
from tablekit.plans.ordered import source_trailing_zscore
from tablekit.plans.quality import SILENT_STRETCHES_SQL, reading_gaps, silent_stretches
from tablekit.plans.readings_sql import DISTINCT_READINGS
from tablekit.sources.readings import FEED_ORDER, load_distinct_readings
from tablekit.sources.tables import SOURCES, read_table


def hourly_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every hour from a source's first reading to its last: how many readings it has, the mean of
    value_a, and that mean or the latest earlier one.

    Readings are reduced to one row per source and hour before sources are looked at as a whole,
    so a busy source is spread over all tasks; hours without readings are generated last.
    """
    r = load_distinct_readings(spark, folder, ["source_id", "date_str", "value_a"]).where("source_id is not null")
    hour = F.concat(F.substring("date_str", 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
    hours = r.groupBy("source_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"), F.avg("value_a").alias("mean_a"))
    in_time = Window.partitionBy("source_id").orderBy("hour")
    known = hours.select(
        "source_id",
        F.col("hour").alias("measured"),
        "n",
        "mean_a",
        F.last("mean_a", ignorenulls=True).over(in_time).alias("filled_a"),
        F.coalesce(F.lead("hour").over(in_time) - F.expr("interval 1 hour"), "hour").alias("until"),
    )
    grid = known.withColumn("hour", F.explode(F.expr("sequence(measured, until, interval 1 hour)")))
    own = F.col("hour") == F.col("measured")
    return grid.select(
        "source_id", "hour", F.when(own, F.col("n")).otherwise(0).alias("n_readings"), F.when(own, F.col("mean_a")).alias("mean_a"), "filled_a"
    )


HOURLY_GRID_SQL = (
    DISTINCT_READINGS
    + """, h AS (SELECT source_id, date_trunc('hour', date_str::TIMESTAMP) AS hour, count(*) AS n, avg(value_a) AS mean_a
  FROM r WHERE source_id IS NOT NULL GROUP BY ALL),
g AS (SELECT source_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h GROUP BY source_id)
SELECT source_id, hour, coalesce(n, 0)::BIGINT AS n_readings, mean_a,
  last_value(mean_a IGNORE NULLS) OVER (PARTITION BY source_id ORDER BY hour) AS filled_a
FROM g LEFT JOIN h USING (source_id, hour)"""
)


def source_health(spark: SparkSession, folder: str) -> DataFrame:
    """One line per listed source: readings, missing values, first and last time, longest silence,
    longest delay, and the largest z-score in either direction."""
    r = load_distinct_readings(spark, folder, ["source_id", "date_str", "received_at", "value_a"])
    event = F.col("date_str").cast("timestamp_ntz")
    delay = F.expr("timestampdiff(MICROSECOND, cast(date_str as timestamp_ntz), received_at)") / F.lit(1e6)
    volume = r.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("value_a").isNull()).alias("n_missing"),
        F.min(event).alias("first_time"),
        F.max(event).alias("last_time"),
        F.max(delay).alias("max_delay_seconds"),
    )
    gaps = reading_gaps(r).groupBy("source_id").agg(F.max("gap_seconds").alias("max_gap_seconds"))
    extremes = source_trailing_zscore(spark, folder).groupBy("source_id").agg(F.max(F.abs("z_score")).alias("max_abs_z"))
    listed = read_table(spark, folder, SOURCES).select("source_id", "region", "kind")
    all_ = listed.join(volume, "source_id", "left").join(gaps, "source_id", "left").join(extremes, "source_id", "left")
    # Readings that share one second leave no gap between seconds.
    gap = F.coalesce("max_gap_seconds", F.when(F.col("n_readings") > 1, 0)).cast("long")
    return all_.select(
        "source_id",
        "region",
        "kind",
        F.coalesce("n_readings", F.lit(0)).alias("n_readings"),
        F.coalesce("n_missing", F.lit(0)).alias("n_missing"),
        "first_time",
        "last_time",
        gap.alias("max_gap_seconds"),
        "max_delay_seconds",
        "max_abs_z",
    )


SOURCE_HEALTH_SQL = (
    DISTINCT_READINGS
    + """, t AS (SELECT *, date_str::TIMESTAMP AS t FROM r),
z AS (SELECT *, date_diff('second', lag(t) OVER s, t) AS gap, count(value_a) OVER f AS n, avg(value_a) OVER f AS mean,
    min(value_a) OVER f = max(value_a) OVER f AS same, stddev_samp(value_a) OVER f AS std
  FROM t WINDOW s AS (PARTITION BY source_id ORDER BY t, reading_id),
    f AS (PARTITION BY source_id ORDER BY t, reading_id ROWS BETWEEN 999 PRECEDING AND CURRENT ROW))
SELECT s.source_id, region, kind, count(reading_id) AS n_readings,
  count(reading_id) FILTER (value_a IS NULL) AS n_missing, min(t) AS first_time, max(t) AS last_time,
  max(gap) AS max_gap_seconds, max(epoch_us(received_at) - epoch_us(t)) / 1e6 AS max_delay_seconds,
  max(CASE WHEN n > 1 THEN CASE WHEN same THEN 0 ELSE abs(value_a - mean) / std END END) FILTER (value_a IS NOT NULL) AS max_abs_z
FROM sources s LEFT JOIN z USING (source_id) GROUP BY ALL"""
)

OUTAGE_BUCKET = 86_400
"""Outages meet by the days that they touch."""


def joint_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of sources of one region that were silent at the same time: how often, for how long in
    all and at most.

    Outages are compared only with others of the region that touch the same day. Two that share
    several days count on the first of them.
    """
    listed = read_table(spark, folder, SOURCES).select("source_id", "region")
    seconds = lambda name: F.expr(f"timestampdiff(SECOND, timestamp_ntz'1970-01-01', {name})")
    out = join_checked(silent_stretches(spark, folder), listed, "source_id", "inner")
    out = out.select("region", "source_id", seconds("gap_start").alias("low"), seconds("gap_end").alias("high"))
    days = F.sequence(F.floor(F.col("low") / OUTAGE_BUCKET), F.floor(F.col("high") / OUTAGE_BUCKET))
    out = out.withColumn("day", F.explode(days))
    a, b = (out.select("region", "day", *[F.col(c).alias(f"{c}_{side}") for c in ("source_id", "low", "high")]) for side in "ab")
    begin = F.greatest("low_a", "low_b")
    both = a.join(b, ["region", "day"]).withColumn("seconds", F.least("high_a", "high_b") - begin)
    both = both.where((F.col("source_id_a") < F.col("source_id_b")) & (F.col("seconds") > 0) & (F.floor(begin / OUTAGE_BUCKET) == F.col("day")))
    return both.groupBy("region", F.col("source_id_a").alias("source_a"), F.col("source_id_b").alias("source_b")).agg(
        F.count(F.lit(1)).alias("n_overlaps"), F.sum("seconds").alias("overlap_seconds"), F.max("seconds").alias("longest_seconds")
    )


# The outages are those of silent_stretches.
JOINT_OUTAGES_SQL = f"""WITH o AS (SELECT region, source_id, gap_start, gap_end
  FROM ({SILENT_STRETCHES_SQL}) g JOIN sources USING (source_id)),
b AS (SELECT a.region, a.source_id AS source_a, b.source_id AS source_b,
    date_diff('second', greatest(a.gap_start, b.gap_start), least(a.gap_end, b.gap_end)) AS seconds
  FROM o a JOIN o b ON a.region = b.region AND a.source_id < b.source_id AND a.gap_start < b.gap_end AND b.gap_start < a.gap_end)
SELECT region, source_a, source_b, count(*) AS n_overlaps, sum(seconds)::BIGINT AS overlap_seconds, max(seconds) AS longest_seconds
FROM b GROUP BY ALL"""


def _latest_two(df: DataFrame, groups: list[str], order: str, entry: Column) -> DataFrame:
    """Adds ``latest``, the last non-null ``entry`` (a struct with source_id) before each row, and
    ``other``, the last one before it from a source other than that of ``latest``."""
    before = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_entry", entry).withColumn("latest", F.last("_entry", ignorenulls=True).over(before))
    # Where the source changes, the entry before it is the last one of another source.
    changed = F.when(F.col("_entry.source_id") != F.col("latest.source_id"), F.col("latest"))
    return df.withColumn("_changed", changed).withColumn("other", F.last("_changed", ignorenulls=True).over(before))


def _after(df: DataFrame) -> list[Column]:
    """What ``latest`` and ``other`` become behind a row."""
    latest = F.coalesce("_entry", "latest")
    return [latest.alias("latest"), F.coalesce("_changed", "other").alias("other")]


def peer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading of a listed source beside the latest earlier one that has a value and comes from
    another source of the region: who and how long ago it was, and the difference in value_a.

    A region's readings are numbered and cut into blocks. The latest readings of two different
    sources are all that a block needs to know of those before it.
    """
    listed = read_table(spark, folder, SOURCES).select("source_id", "region")
    r = load_distinct_readings(spark, folder, ["source_id", "date_str", "value_a"])
    r = join_checked(r.withColumn("value_a", finite_or_null("value_a")), listed, "source_id", "inner")
    r = with_row_position(r, FEED_ORDER, "place", partition_by=["region"])
    r = r.withColumn("block", F.expr(f"place div {DEFAULT_BLOCK_SIZE}"))
    reading = F.when(F.col("value_a").isNotNull(), F.struct("source_id", "reading_id", "date_str", "value_a"))
    r = _latest_two(r, ["region", "block"], "place", reading)

    # What each block hands on, the older one first, and what has gathered before each block.
    ends = r.groupBy("region", "block").agg(F.max_by(F.struct(*_after(r)), "place").alias("end"))
    handed = ends.select("region", "block", F.posexplode(F.array("end.other", "end.latest")).alias("nth", "entry"))
    handed = _latest_two(handed.withColumn("turn", F.col("block") * 2 + F.col("nth")), ["region"], "turn", F.col("entry"))
    carried = handed.where("nth = 0").select("region", "block", F.col("latest").alias("carried"), F.col("other").alias("carried_other"))

    r = join_checked(r, carried, ["region", "block"], "inner")
    of_others = [F.when(F.col(f"{c}.source_id") != F.col("source_id"), F.col(c)) for c in ("latest", "other", "carried", "carried_other")]
    r = r.withColumn("peer", F.coalesce(*of_others))
    return r.select(
        "reading_id",
        "source_id",
        F.col("peer.reading_id").alias("peer_reading_id"),
        F.col("peer.source_id").alias("peer_source_id"),
        F.expr("timestampdiff(SECOND, cast(peer.date_str as timestamp_ntz), cast(date_str as timestamp_ntz))").alias("peer_seconds"),
        (F.col("value_a") - F.col("peer.value_a")).alias("diff_a"),
    )


PEER_COMPARISON_SQL = (
    DISTINCT_READINGS
    + """, k AS (SELECT reading_id, source_id, region, date_str, CASE WHEN isfinite(value_a) THEN value_a END AS v
  FROM r JOIN sources USING (source_id)),
o AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY date_str, reading_id) AS place FROM k),
m AS (SELECT x.reading_id, max(p.place) AS peer_place FROM o x JOIN o p
  ON p.region = x.region AND p.source_id <> x.source_id AND p.v IS NOT NULL AND p.place < x.place AND p.place >= x.place - 400
  GROUP BY x.reading_id)
SELECT x.reading_id, x.source_id, p.reading_id AS peer_reading_id, p.source_id AS peer_source_id,
  date_diff('second', p.date_str::TIMESTAMP, x.date_str::TIMESTAMP) AS peer_seconds, x.v - p.v AS diff_a
FROM o x LEFT JOIN m USING (reading_id) LEFT JOIN o p ON p.region = x.region AND p.place = m.peer_place"""
)
