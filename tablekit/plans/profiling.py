"""Column profiles of the stored readings (every stored row counts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.operators import profile as pf
from tablekit.sources.readings import READINGS_SCHEMA, load_readings

INT_COLUMNS = [f.name for f in READINGS_SCHEMA.fields if isinstance(f.dataType, T.LongType)]
TEXT_COLUMNS = [f.name for f in READINGS_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
DOUBLE_COLUMNS = [f.name for f in READINGS_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]
ENCODING_THRESHOLD = 100


def readings_column_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Min, max and null count of every integer column."""
    r = load_readings(spark, folder)
    return pf.column_bounds(r, pf.columns_of_type(r, pf.INTEGER_TYPES))


COLUMN_BOUNDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, min({c})::BIGINT AS min_value, max({c})::BIGINT AS max_value, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null FROM readings"
    for c in INT_COLUMNS
)


def readings_text_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values of every text column."""
    r = load_readings(spark, folder)
    return pf.exact_cardinality(r, pf.columns_of_type(r, (T.StringType,)))


COLUMN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c})::BIGINT AS n_distinct FROM readings"
    for c in TEXT_COLUMNS
)


def readings_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: stored type, rows, nulls, NaN, exact distinct values, text lengths."""
    r = load_readings(spark, folder)
    fields = r.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in fields:
        c = F.col(f.name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"{f.name}__null"))
        if isinstance(f.dataType, pf.FLOAT_TYPES):
            aggs.append(F.count(F.when(F.isnan(c), 1)).alias(f"{f.name}__nan"))
        if isinstance(f.dataType, T.StringType):
            aggs += [F.min(F.length(c)).alias(f"{f.name}__minlen"), F.max(F.length(c)).alias(f"{f.name}__maxlen")]
    one = r.agg(*aggs)

    def stat(name: str, suffix: str, typ: str):
        col = f"{name}__{suffix}"
        return F.col(col).cast(typ) if col in one.columns else F.lit(None).cast(typ)

    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("__rows").cast("long").alias("n_rows"),
                stat(f.name, "null", "long").alias("n_null"),
                F.coalesce(stat(f.name, "nan", "long"), F.lit(0).cast("long")).alias("n_nan"),
                stat(f.name, "minlen", "int").alias("min_length"),
                stat(f.name, "maxlen", "int").alias("max_length"),
            )
            for f in fields
        ]
    )
    counts = one.select(F.inline(rows))
    distinct = pf.exact_cardinality(r, [f.name for f in fields])
    return counts.join(F.broadcast(distinct), "column_name").select(
        "column_name", "data_type", "n_rows", "n_null", "n_nan", "n_distinct", "min_length", "max_length"
    )


def _profile_sql(name: str, spark_type: str) -> str:
    nan = f"count(*) FILTER (WHERE isnan({name}))" if spark_type == "double" else "0"
    if spark_type == "string":
        lengths = f"min(length({name}))::INTEGER AS min_length, max(length({name}))::INTEGER AS max_length"
    else:
        lengths = "NULL::INTEGER AS min_length, NULL::INTEGER AS max_length"
    return (
        f"SELECT '{name}' AS column_name, '{spark_type}' AS data_type, count(*)::BIGINT AS n_rows, "
        f"count(*) FILTER (WHERE {name} IS NULL)::BIGINT AS n_null, ({nan})::BIGINT AS n_nan, "
        f"count(DISTINCT {name})::BIGINT AS n_distinct, {lengths} FROM readings"
    )


READINGS_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(f.name, f.dataType.simpleString()) for f in READINGS_SCHEMA.fields
)


def readings_approx_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of every text column estimated with bounded error.

    A sketch estimates every column in one pass, with a standard error below 1%; columns
    with fewer than 100 distinct values are counted exactly by a second pass over them.
    """
    r = load_readings(spark, folder)
    counted = pf.capped_distinct(r, pf.columns_of_type(r, (T.StringType,)), ENCODING_THRESHOLD)
    estimate = F.greatest("estimate", F.lit(ENCODING_THRESHOLD))
    return counted.select("column_name", F.coalesce("n_distinct", estimate).cast("long").alias("n_distinct_est"))


def readings_encoding_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each text column has fewer than 100 distinct values, decided exactly.

    An estimate settles only columns with about ten times as many; the others
    are counted, so its error cannot flip an answer.
    """
    r = load_readings(spark, folder)
    cols = pf.columns_of_type(r, (T.StringType,))
    small = pf.capped_distinct(r, cols, ENCODING_THRESHOLD)
    return small.select("column_name", F.col("n_distinct").isNotNull().alias("encodable"))


APPROX_ENCODING_SCREEN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) < {ENCODING_THRESHOLD} AS encodable FROM readings"
    for c in TEXT_COLUMNS
)


def readings_as_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row and column, exactly as stored."""
    return load_readings(spark, folder)


READINGS_PARQUET_SCAN_SQL = "SELECT * FROM readings"


def readings_float32(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row with each 64-bit float column stored as 32-bit float."""
    r = load_readings(spark, folder)
    return r.select(
        *[
            F.col(f.name).cast("float").alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in r.schema.fields
        ]
    )


DOWNCAST_FLOATS_SQL = "SELECT " + ", ".join(
    f"CAST({f.name} AS FLOAT) AS {f.name}" if isinstance(f.dataType, T.DoubleType) else f.name
    for f in READINGS_SCHEMA.fields
) + " FROM readings"
