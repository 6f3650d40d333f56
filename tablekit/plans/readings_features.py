"""Per-reading scalar features of the distinct readings.

Each job is one narrow projection after the de-duplicating shuffle: the
expressions compile into generated code next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.columns import (
    clip_upper,
    equality_flag,
    fill_missing,
    piecewise_scale,
    quadratic,
    replace_value,
    timestamp_text,
    upper_case,
)
from tablekit.plans.readings_sql import DISTINCT_READINGS
from tablekit.sources.readings import load_distinct_readings


def _per_reading(spark: SparkSession, folder: str, column: str, expr, alias: str) -> DataFrame:
    r = load_distinct_readings(spark, folder, [column])
    return r.select("reading_id", expr(F.col(column)).alias(alias))


def quadratic_value_a(spark: SparkSession, folder: str) -> DataFrame:
    """value_a² + 2·value_a + 1 per reading."""
    return _per_reading(spark, folder, "value_a", quadratic, "computed_a")


QUADRATIC_FEATURE_SQL = (
    DISTINCT_READINGS + "SELECT reading_id, value_a * value_a + 2 * value_a + 1 AS computed_a FROM r"
)


def scaled_value_b(spark: SparkSession, folder: str) -> DataFrame:
    """value_b scaled by 1.5 above 50, else by 0.5."""
    return _per_reading(spark, folder, "value_b", piecewise_scale, "computed_b")


PIECEWISE_SCALE_SQL = (
    DISTINCT_READINGS
    + "SELECT reading_id, CASE WHEN value_b > 50 THEN value_b * 1.5 ELSE value_b * 0.5 END AS computed_b FROM r"
)


def capped_value_c(spark: SparkSession, folder: str) -> DataFrame:
    """value_c capped at 20."""
    return _per_reading(spark, folder, "value_c", clip_upper, "computed_c")


CLIP_UPPER_SQL = (
    DISTINCT_READINGS
    + "SELECT reading_id, CASE WHEN value_c > 20 THEN 20.0 ELSE value_c END AS computed_c FROM r"
)


def upper_case_label(spark: SparkSession, folder: str) -> DataFrame:
    """The class label in upper case."""
    return _per_reading(spark, folder, "category_a", upper_case, "category_upper")


CATEGORY_UPPER_SQL = DISTINCT_READINGS + "SELECT reading_id, upper(category_a) AS category_upper FROM r"


def active_status_flag(spark: SparkSession, folder: str) -> DataFrame:
    """1 when status is exactly 'active', else 0."""
    return _per_reading(spark, folder, "status", equality_flag, "status_flag")


STATUS_FLAG_SQL = (
    DISTINCT_READINGS
    + "SELECT reading_id, CAST(coalesce(status = 'active', false) AS TINYINT) AS status_flag FROM r"
)


def zero_guarded_value_a(spark: SparkSession, folder: str) -> DataFrame:
    """value_a with an exact zero replaced by one."""
    return _per_reading(spark, folder, "value_a", replace_value, "value_a_guarded")


REPLACE_ZERO_SQL = (
    DISTINCT_READINGS
    + "SELECT reading_id, CASE WHEN value_a = 0 THEN 1.0 ELSE value_a END AS value_a_guarded FROM r"
)


def filled_value_a(spark: SparkSession, folder: str) -> DataFrame:
    """value_a with missing values replaced by one."""
    return _per_reading(spark, folder, "value_a", fill_missing, "value_a_filled")


FILL_MISSING_SQL = DISTINCT_READINGS + "SELECT reading_id, coalesce(value_a, 1.0) AS value_a_filled FROM r"


def arrival_text(spark: SparkSession, folder: str) -> DataFrame:
    """received_at rendered as text, independent of the session time zone."""
    return _per_reading(spark, folder, "received_at", timestamp_text, "received_text")


TIMESTAMP_TO_TEXT_SQL = (
    DISTINCT_READINGS
    + """SELECT reading_id,
  CASE WHEN microsecond(received_at) % 1000000 = 0 THEN strftime(received_at, '%Y-%m-%d %H:%M:%S')
       ELSE rtrim(strftime(received_at, '%Y-%m-%d %H:%M:%S.%f'), '0') END AS received_text
FROM r"""
)
