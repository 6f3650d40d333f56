"""Checks and features for models that learn from the feed: label means that see only the past,
and how far each measure moved since the month before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.columns import finite_or_null
from tablekit.operators.running import totals_before
from tablekit.plans.readings_sql import DISTINCT_READINGS
from tablekit.sources.readings import load_distinct_readings, load_readings

MEASURES = ("value_a", "value_b", "value_c", "value_d", "value_e")
_AVERAGED = MEASURES[:3]


def past_label_means(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with its class label's means over the readings that arrived before it.

    A model trained on these features never sees a value that was not yet known when the reading
    came in. Readings that arrive later leave earlier rows as they are. Readings without a label
    have no past.
    """
    r = load_readings(spark, folder).select("reading_id", "category_a", "received_at", *[finite_or_null(m).alias(m) for m in _AVERAGED])
    known = {f"{m}_n": F.col(m).isNotNull().cast("long") for m in _AVERAGED}
    rows = r.where("category_a is not null").withColumns(known).fillna(0.0, list(_AVERAGED))
    rows = totals_before(rows, ["category_a"], ["received_at", "reading_id"], [*_AVERAGED, *known], drop_copies=True)
    means = [F.try_divide(f"{m}_before", f"{m}_n_before").alias(f"{m}_past_mean") for m in _AVERAGED]
    unlabelled = r.where("category_a is null").select("reading_id", "category_a").distinct()
    return rows.select("reading_id", "category_a", "n_before", *means).unionByName(unlabelled, allowMissingColumns=True)


PAST_LABEL_MEANS_SQL = (
    DISTINCT_READINGS
    + """, v AS (SELECT reading_id, category_a, received_at, CASE WHEN isfinite(value_a) THEN value_a END AS a,
    CASE WHEN isfinite(value_b) THEN value_b END AS b, CASE WHEN isfinite(value_c) THEN value_c END AS c FROM r)
SELECT reading_id, category_a, count(*) OVER w AS n_before,
  avg(a) OVER w AS value_a_past_mean, avg(b) OVER w AS value_b_past_mean, avg(c) OVER w AS value_c_past_mean
FROM v WHERE category_a IS NOT NULL
WINDOW w AS (PARTITION BY category_a ORDER BY received_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
UNION ALL SELECT reading_id, NULL, NULL, NULL, NULL, NULL FROM v WHERE category_a IS NULL"""
)


def monthly_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per measure and month: its values, and the largest difference between the share of them at
    or below any number and the same share of the month before (the two-sample Kolmogorov-Smirnov
    distance, exactly).

    Equal values of a month are counted first. Both months' counts are then added up in order of
    value, in blocks, so a month of any size is spread over all tasks.
    """
    month = F.trunc(F.substring("date_str", 1, 10).cast("date"), "month").alias("month")
    r = load_distinct_readings(spark, folder, ["date_str", *MEASURES]).select(month, *MEASURES)
    values = r.unpivot("month", list(MEASURES), "measure", "value").where("value is not null")
    counts = values.groupBy("measure", "month", "value").agg(F.count(F.lit(1)).alias("n"))
    # Each count is part of its own month and what the next month is compared with.
    uses = F.array(
        F.struct("month", F.col("n").alias("new"), F.lit(0).cast("long").alias("old")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(0).cast("long").alias("new"), F.col("n").alias("old")),
    )
    merged = counts.select("measure", "value", F.inline(uses)).groupBy("measure", "month", "value").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    running = totals_before(merged, ["measure", "month"], ["value"], ["new", "old"], position="place")
    sizes = running.groupBy("measure", "month").agg(F.sum("new").alias("n_values"), F.sum("old").alias("n_old")).where("n_values > 0")
    share = lambda name, total: F.try_divide(F.col(f"{name}_before") + F.col(name), F.col(total))
    apart = F.abs(share("new", "n_values") - share("old", "n_old"))
    return running.join(F.broadcast(sizes), ["measure", "month"]).groupBy("measure", "month", "n_values").agg(F.max(apart).alias("shift"))


MONTHLY_DRIFT_SQL = (
    DISTINCT_READINGS
    + """, v AS (SELECT measure, date_trunc('month', date_str::TIMESTAMP)::DATE AS month, value
  FROM (SELECT date_str, value_a, value_b, value_c, value_d, value_e FROM r)
    UNPIVOT (value FOR measure IN (value_a, value_b, value_c, value_d, value_e))),
u AS (SELECT measure, month, value, 1 AS new, 0 AS old FROM v
  UNION ALL SELECT measure, (month + INTERVAL 1 MONTH)::DATE, value, 0, 1 FROM v),
s AS (SELECT measure, month, new, sum(new) OVER g AS n_new, sum(old) OVER g AS n_old,
    sum(new) OVER o AS new_so_far, sum(old) OVER o AS old_so_far
  FROM u WINDOW g AS (PARTITION BY measure, month), o AS (PARTITION BY measure, month ORDER BY value))
SELECT measure, month, sum(new)::BIGINT AS n_values,
  max(abs(new_so_far / n_new - CASE WHEN n_old > 0 THEN old_so_far / n_old END)) AS shift
FROM s WHERE n_new > 0 GROUP BY ALL"""
)
