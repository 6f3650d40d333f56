"""Column profiles: bounds, null counts, lengths and distinct values.

Per-column statistics for many columns are taken in one pass: a single global
aggregate for counts, bounds and lengths (one partial row per task), and an
unpivot to ``(column, value)`` pairs for exact distinct counts, whose partial
aggregation collapses repeated values map-side.

:func:`capped_distinct` answers "fewer than N distinct values?" exactly: an
estimate rules out columns with far more values, and only the others have
their distinct values counted and listed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def columns_of_type(df: DataFrame, types) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]


def _unpivot(df: DataFrame, columns: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """One row per (input row, column) with ``column_name`` and the given value columns."""
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), *[v(c).alias(k) for k, v in values.items()])
            for c in columns
        ]
    )
    return df.select(F.inline(entries))


def column_bounds(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per integer column: min and max of non-null values and the null count."""
    cols = list(columns) if columns is not None else columns_of_type(df, INTEGER_TYPES)
    aggs = []
    for c in cols:
        aggs += [
            F.min(c).cast("long").alias(f"{c}__min"),
            F.max(c).cast("long").alias(f"{c}__max"),
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
                F.col(f"{c}__nulls").alias("n_null"),
            )
            for c in cols
        ]
    )
    return one.select(F.inline(rows))


def exact_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact number of distinct non-null values per column (``column_name``, ``n_distinct``).

    Values are unpivoted to (column, value) pairs; repeated pairs are combined
    before the shuffle, so frequent values cost nothing extra. Text of more than
    32 bytes travels as its SHA-256 digest, whose 64 characters no shorter text equals.
    """
    schema = {f.name: f.dataType for f in df.schema.fields}

    def key(c: str) -> Column:
        col = F.col(c)
        if isinstance(schema[c], FLOAT_TYPES):
            col = col + F.lit(0.0)  # -0.0 + 0.0 is 0.0
        text = col.cast("string")
        return F.when(F.octet_length(text) > 32, F.sha2(text.cast("binary"), 256)).otherwise(text)

    pairs = _unpivot(df, columns, {"value": key}).where(F.col("value").isNotNull())
    counted = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct")
    )


def approx_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimated distinct non-null values per column (standard error below 1%), in one pass.

    Empty text isn't counted.
    """
    one = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, 13)).alias(c) for c in columns])
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_distinct_est")) for c in columns]
    )
    return one.select(F.inline(rows))


def capped_distinct(df: DataFrame, columns: Sequence[str], cap: int) -> DataFrame:
    """Exact distinct values of text columns that have fewer than ``cap`` of them.

    Returns (``column_name``, ``n_distinct``, ``values``, ``estimate``): ``n_distinct`` is exact
    when below ``cap`` and null when the column has ``cap`` or more distinct
    values; ``values`` lists the distinct non-null values in ascending byte
    order (null for such columns); ``estimate`` is what :func:`approx_cardinality` gives.  Columns estimated at ten times ``cap`` or more
    are settled by the estimate, whose error is a few percent; long free text
    is then never shuffled.
    """
    spark = df.sparkSession
    estimates = {r["column_name"]: r["n_distinct_est"] for r in approx_cardinality(df, columns).collect()}
    few = [c for c in columns if estimates[c] < 10 * cap]
    names = spark.createDataFrame(
        [(c, c in few, estimates[c]) for c in columns], "column_name string, _few boolean, estimate long"
    )
    if not few:
        return names.selectExpr("column_name", "cast(null as long) n_distinct", "cast(null as array<string>) `values`", "estimate")
    pairs = _unpivot(df, few, {"value": lambda c: F.col(c).cast("string")}).where(F.col("value").isNotNull()).distinct()
    sizes = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("_n"))
    small = sizes.where(F.col("_n") < cap).select("column_name")
    listed = pairs.join(small, "column_name", "left_semi").groupBy("column_name")
    listed = listed.agg(F.array_sort(F.collect_list("value")).alias("_values"))
    found = names.join(sizes, "column_name", "left").join(listed, "column_name", "left")
    below = F.col("_few") & (F.coalesce("_n", F.lit(0)) < cap)
    return found.select(
        "column_name",
        F.when(below, F.coalesce("_n", F.lit(0)).cast("long")).alias("n_distinct"),
        F.when(below, F.coalesce("_values", F.array().cast("array<string>"))).alias("values"),
        "estimate",
    )
