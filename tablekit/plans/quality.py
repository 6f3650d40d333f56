"""Data-quality checks of the feed against its source list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.joins import join_checked
from tablekit.plans.readings_sql import DISTINCT_READINGS
from tablekit.sources.readings import load_distinct_readings, load_readings
from tablekit.sources.tables import GAP_LIMITS, SOURCES, read_table


def readings_outside_service(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct readings whose event time is before their source's installation
    or after its retirement, with the reason."""
    r = load_distinct_readings(spark, folder, ["source_id", "date_str"]).where(F.col("source_id").isNotNull())
    src = read_table(spark, folder, SOURCES).select("source_id", "installed_at", "retired_at")
    joined = join_checked(r, src, "source_id", "inner").withColumn(
        "event_time", F.col("date_str").cast("timestamp_ntz")
    )
    reason = F.when(F.col("event_time") < F.col("installed_at"), F.lit("before_install")).when(
        F.col("retired_at").isNotNull() & (F.col("event_time") > F.col("retired_at")), F.lit("after_retirement")
    )
    return joined.select(
        "reading_id", "source_id", "event_time", "installed_at", "retired_at", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


RETIRED_SOURCE_READINGS_SQL = (
    DISTINCT_READINGS
    + """SELECT reading_id, r.source_id, CAST(date_str AS TIMESTAMP) AS event_time, installed_at, retired_at,
  CASE WHEN CAST(date_str AS TIMESTAMP) < installed_at THEN 'before_install' ELSE 'after_retirement' END AS reason
FROM r JOIN sources s ON r.source_id = s.source_id
WHERE CAST(date_str AS TIMESTAMP) < installed_at
   OR (retired_at IS NOT NULL AND CAST(date_str AS TIMESTAMP) > retired_at)"""
)


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Neighbouring readings of a source in different seconds: source_id, previous_reading_id,
    next_reading_id, gap_start, gap_end, gap_seconds.

    Each source's second is first reduced to its smallest and largest reading_id, which also
    absorbs repeated deliveries. Neighbours are then found within each source and day, at most
    86,400 rows, and across days from each day's first and last second.
    """
    seconds = readings.where("source_id is not null").groupBy("source_id", "date_str")
    seconds = seconds.agg(F.min("reading_id").alias("first"), F.max("reading_id").alias("last"))
    seconds = seconds.select("source_id", F.substring("date_str", 1, 10).alias("day"), F.struct("date_str", "first", "last").alias("at"))
    pairs = seconds.select("source_id", F.lag("at").over(Window.partitionBy("source_id", "day").orderBy("at")).alias("before"), "at")
    days = seconds.groupBy("source_id", "day").agg(F.min("at").alias("at"), F.max("at").alias("end"))
    earlier = F.lag("end").over(Window.partitionBy("source_id").orderBy("day"))
    return pairs.union(days.select("source_id", earlier, "at")).where("before is not null").select(
        "source_id",
        F.col("before.last").alias("previous_reading_id"),
        F.col("at.first").alias("next_reading_id"),
        F.col("before.date_str").cast("timestamp_ntz").alias("gap_start"),
        F.col("at.date_str").cast("timestamp_ntz").alias("gap_end"),
    ).withColumn("gap_seconds", F.expr("timestampdiff(SECOND, gap_start, gap_end)"))


def silent_stretches(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring readings of a source further apart than its data owner tolerates.

    The tolerated silence is the source's sampling interval times the owner's multiple;
    sources without one are not checked.
    """
    limits = read_table(spark, folder, GAP_LIMITS).where("gap_multiple is not null").join(
        read_table(spark, folder, SOURCES), "source_id"
    )
    limits = limits.select("source_id", F.expr("cast(sampling_seconds as long) * gap_multiple").alias("limit_seconds"))
    gaps = reading_gaps(load_readings(spark, folder).select("reading_id", "source_id", "date_str"))
    return join_checked(gaps, limits, "source_id", "inner").where("gap_seconds > limit_seconds").select(
        "source_id", "previous_reading_id", "next_reading_id", "gap_start", "gap_end", "gap_seconds", "limit_seconds"
    )


SILENT_STRETCHES_SQL = (
    DISTINCT_READINGS
    + """, g AS (SELECT r.source_id, reading_id, CAST(date_str AS TIMESTAMP) AS t,
    sampling_seconds::BIGINT * gap_multiple AS limit_seconds
  FROM r JOIN sources USING (source_id) JOIN gap_limits USING (source_id) WHERE gap_multiple IS NOT NULL),
n AS (SELECT source_id, lag(reading_id) OVER w AS previous_reading_id, reading_id AS next_reading_id,
    lag(t) OVER w AS gap_start, t AS gap_end, limit_seconds
  FROM g WINDOW w AS (PARTITION BY source_id ORDER BY t, reading_id))
SELECT source_id, previous_reading_id, next_reading_id, gap_start, gap_end,
  date_diff('second', gap_start, gap_end) AS gap_seconds, limit_seconds
FROM n WHERE date_diff('second', gap_start, gap_end) > limit_seconds"""
)

_MEASURES = ("value_a", "value_b", "value_c", "value_d", "value_e")


def float_narrowing_loss(spark: SparkSession, folder: str) -> DataFrame:
    """How much precision each measure would lose as a 32-bit float, over all stored finite values."""
    r = load_readings(spark, folder)
    sums = []
    for name in _MEASURES:
        value = F.col(name)
        finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
        narrow = value.cast("float").cast("double")
        kept = finite & (F.abs(narrow) != float("inf"))
        error = F.abs(value - narrow)
        relative = F.when(value == 0, 0.0).otherwise(error / F.abs(F.nullif(value, F.lit(0.0))))
        sums.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(F.when(finite, 1)).alias("n_values"),
                F.count(F.when(finite & (narrow != value), 1)).alias("n_changed"),
                F.count(F.when(finite & ~kept, 1)).alias("n_overflow"),
                F.max(F.when(kept, error)).alias("max_abs_error"),
                F.max(F.when(kept, relative)).alias("max_rel_error"),
            )
        )
    return r.agg(F.array(*sums).alias("columns")).select(F.inline("columns"))


FLOAT_NARROWING_LOSS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_values, count(*) FILTER (f <> v) AS n_changed,
  count(*) FILTER (isinf(f)) AS n_overflow, max(abs(v - f)) FILTER (NOT isinf(f)) AS max_abs_error,
  max(CASE WHEN v = 0 THEN 0 ELSE abs(v - f) / abs(v) END) FILTER (NOT isinf(f)) AS max_rel_error
FROM (SELECT {name} AS v, {name}::FLOAT::DOUBLE AS f FROM readings WHERE isfinite({name}))"""
    for name in _MEASURES
)
