"""Frames measured in time: the hour before each reading, and whole days, weeks and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.columns import finite_or_null
from tablekit.operators.rolling import zscore
from tablekit.plans.readings_sql import DISTINCT_READINGS
from tablekit.sources.readings import load_distinct_readings
from tablekit.workspace import scratch_path

HOUR = 3600


def _trailing_seconds(seconds: DataFrame, span: int) -> DataFrame:
    """Per second: n_values, hour_mean and hour_std over the ``span`` seconds up to and with it.

    ``seconds`` has one row per second (second, n, mean, squares, low, high). Time is cut into
    stretches of ``span`` seconds. A frame is the end of one stretch, which a second of the next one
    asks for, and the start of its own, so stretches are worked on apart at constant cost per second.
    """
    asking = seconds.select((F.col("second") - span).alias("second"), F.lit(True).alias("asks"))
    rows = seconds.withColumn("asks", F.lit(False)).unionByName(asking, allowMissingColumns=True)
    rows = rows.withColumn("stretch", F.floor(F.col("second") / span))
    # Sums are taken around one of the stretch's own means, so large values cost no precision.
    centre = F.min_by("mean", F.abs("mean")).over(Window.partitionBy("stretch"))
    rows = rows.withColumn("centre", F.coalesce(centre, F.lit(0.0))).withColumn("off", F.col("mean") - F.col("centre"))

    def running(name: str, *order) -> dict:
        w = Window.partitionBy("stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {
            f"{name}_n": F.coalesce(F.sum("n").over(w), F.lit(0)),
            f"{name}_sum": F.coalesce(F.sum(F.col("n") * F.col("off")).over(w), F.lit(0.0)),
            f"{name}_squares": F.coalesce(F.sum(F.col("squares") + F.col("n") * F.col("off") * F.col("off")).over(w), F.lit(0.0)),
            f"{name}_low": F.min("low").over(w),
            f"{name}_high": F.max("high").over(w),
        }

    # An asking row comes before its own second, which no longer belongs to the frame.
    rows = rows.withColumns(running("old", F.desc("second"), F.desc("asks"))).withColumns(running("new", F.asc("second"), F.asc("asks")))

    def part(name: str):
        n, total = F.col(f"{name}_n"), F.col(f"{name}_sum")
        return F.struct(
            n.alias("n"),
            (F.col("centre") + F.try_divide(total, n)).alias("mean"),
            F.greatest(F.col(f"{name}_squares") - F.coalesce(F.try_divide(total * total, n), F.lit(0.0)), F.lit(0.0)).alias("squares"),
            F.col(f"{name}_low").alias("low"),
            F.col(f"{name}_high").alias("high"),
        )

    both = rows.groupBy(F.when(F.col("asks"), F.col("second") + span).otherwise(F.col("second")).alias("second")).agg(
        F.max(F.when(F.col("asks"), part("old"))).alias("old"), F.max(F.when(~F.col("asks"), part("new"))).alias("new")
    )
    n = F.col("old.n") + F.col("new.n")
    apart = F.coalesce(F.col("new.mean") - F.col("old.mean"), F.lit(0.0))
    mean = F.coalesce("old.mean", "new.mean") + apart * F.try_divide(F.col("new.n"), n)
    squares = F.col("old.squares") + F.col("new.squares") + apart * apart * F.try_divide(F.col("old.n") * F.col("new.n"), n)
    low = F.least("old.low", "new.low")
    constant = low == F.greatest("old.high", "new.high")
    return both.select(
        "second",
        n.alias("n_values"),
        F.when(constant, low).otherwise(mean).alias("hour_mean"),
        F.when(n > 1, F.when(constant, 0.0).otherwise(F.sqrt(F.try_divide(squares, n - 1)))).alias("hour_std"),
    )


def last_hour_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """How far each reading's value_a lies from the mean of the hour up to it, in standard deviations.

    Readings are first reduced to one row per second, so the work on frames does not grow with
    their number.
    """
    r = load_distinct_readings(spark, folder, ["date_str", "value_a"]).withColumn("value_a", finite_or_null("value_a"))
    r = r.withColumn("second", F.expr("timestampdiff(SECOND, timestamp_ntz'1970-01-01', cast(date_str as timestamp_ntz))"))
    seconds = r.groupBy("second").agg(
        F.count("value_a").alias("n"),
        F.avg("value_a").alias("mean"),
        (F.var_pop("value_a") * F.count("value_a")).alias("squares"),
        F.min("value_a").alias("low"),
        F.max("value_a").alias("high"),
    )
    path = scratch_path(spark, "last-hour")
    _trailing_seconds(seconds, HOUR).write.parquet(path)
    return r.join(spark.read.parquet(path), "second").select(
        "reading_id", "n_values", "hour_mean", "hour_std", zscore("value_a", "hour_mean", "hour_std").alias("z_score")
    )


LAST_HOUR_ZSCORE_SQL = (
    DISTINCT_READINGS
    + """, v AS (SELECT reading_id, date_str::TIMESTAMP AS t, CASE WHEN isfinite(value_a) THEN value_a END AS v FROM r),
f AS (SELECT reading_id, v, count(v) OVER w AS n_values, avg(v) OVER w AS hour_mean,
    CASE WHEN count(v) OVER w > 1 THEN CASE WHEN min(v) OVER w = max(v) OVER w THEN 0 ELSE stddev_samp(v) OVER w END END AS hour_std
  FROM v WINDOW w AS (ORDER BY t RANGE BETWEEN INTERVAL 3599 SECOND PRECEDING AND CURRENT ROW))
SELECT reading_id, n_values, hour_mean, hour_std,
  (v - hour_mean) / CASE WHEN hour_std = 0 THEN 1 ELSE hour_std END AS z_score
FROM f"""
)

QUANTILE_K = 800
"""Size of the quantile sketches; their error in rank is about 0.4 %."""
DISTINCT_K = 14
"""Sketches of distinct values have 2 to this power of places: below 1 % error, exact for small sets."""


def daily_summaries(readings: DataFrame) -> DataFrame:
    """Per event day: mergeable sketches of the sources that were active and of the values of value_b."""
    return readings.groupBy(F.substring("date_str", 1, 10).cast("date").alias("day")).agg(
        F.hll_sketch_agg("source_id", DISTINCT_K).alias("sources"),
        F.count("value_b").alias("n_b"),
        F.kll_sketch_agg_double("value_b", QUANTILE_K).alias("values_b"),
    )


def summarise_periods(days: DataFrame) -> DataFrame:
    """Active sources and quantiles of value_b for every day, week, month and all days together,
    from daily summaries alone."""
    first = days.agg(F.min("day").alias("first"))
    periods = F.expr(
        """array(struct('day' as period, day as first_day), struct('week' as period, trunc(day, 'WEEK') as first_day),
        struct('month' as period, trunc(day, 'MONTH') as first_day), struct('all' as period, first as first_day))"""
    )
    rows = days.crossJoin(F.broadcast(first)).select("sources", "n_b", "values_b", F.inline(periods))
    merged = rows.groupBy("period", "first_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sources")).alias("n_sources"),
        F.sum("n_b").alias("n_b"),
        F.kll_merge_agg_double(F.when(F.col("n_b") > 0, F.col("values_b")), QUANTILE_K).alias("values_b"),
    )
    quantile = lambda q: F.when(F.col("n_b") > 0, F.kll_sketch_get_quantile_double("values_b", F.lit(q)))
    return merged.select("period", "first_day", "n_sources", quantile(0.5).alias("median_b"), quantile(0.95).alias("p95_b"))


def period_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary of each day's readings and answer all periods from the stored ones."""
    path = scratch_path(spark, "daily-summaries")
    daily_summaries(load_distinct_readings(spark, folder, ["source_id", "date_str", "value_b"])).write.parquet(path)
    return summarise_periods(spark.read.parquet(path))
