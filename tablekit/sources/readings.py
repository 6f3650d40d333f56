"""The readings feed: schema, cleaning and de-duplication.

The feed delivers some readings twice as exact copies, stores missing measures
as ``NaN`` as well as null, and is stored roughly in arrival order.  Almost every
job therefore starts from :func:`distinct_readings`: NaN becomes null and each
``reading_id`` counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.sources.tables import READINGS, read_table

KEY = "reading_id"

# Stored schema of the readings table, in stored column order.
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("date_str", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("value_a", T.DoubleType()),
        T.StructField("value_b", T.DoubleType()),
        T.StructField("value_c", T.DoubleType()),
        T.StructField("value_d", T.DoubleType()),
        T.StructField("value_e", T.DoubleType()),
        T.StructField("category_a", T.StringType()),
        T.StructField("category_b", T.StringType()),
        T.StructField("category_c", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("priority", T.LongType()),
        T.StructField("is_flagged", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)
READINGS_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

# Feed order: event time text (fixed format, so text order is time order), then id.
FEED_ORDER = ("date_str", "reading_id")


def nan_as_null(c: Column) -> Column:
    """NaN becomes null; every other value, infinities included, is kept."""
    return F.nanvl(c, F.lit(None).cast("double"))


def with_nan_as_null(df: DataFrame) -> DataFrame:
    """Apply :func:`nan_as_null` to every floating-point column."""
    return df.select(
        *[
            nan_as_null(F.col(f.name)).cast(f.dataType).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def distinct_readings(
    df: DataFrame, columns: Sequence[str] | None = None, by_key: bool = False
) -> DataFrame:
    """One row per ``reading_id`` with NaN turned into null.

    Repeated deliveries are exact copies, so dropping rows equal in every
    selected column is exact; that runs as a hash aggregate on the rows
    themselves.  ``by_key`` instead keeps the first row of each ``reading_id``
    (rows are sorted once, after the shuffle, as few of them are copies) and
    leaves the result hash partitioned on ``reading_id``, for plans that join
    on it next.  Only the requested columns (plus the key) are
    read, so the de-duplicating shuffle carries no more bytes than needed.
    """
    cols = list(READINGS_COLUMNS if columns is None else columns)
    if KEY not in cols:
        cols = [KEY, *cols]
    clean = with_nan_as_null(df.select(*cols))
    if not by_key:
        return clean.distinct()
    copies = Window.partitionBy(KEY).orderBy(KEY)
    numbered = clean.repartition(KEY).withColumn("_tk_copy", F.row_number().over(copies))
    return numbered.where("_tk_copy = 1").drop("_tk_copy")


def load_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings table exactly as stored."""
    return read_table(spark, folder, READINGS)


def load_distinct_readings(
    spark: SparkSession, folder: str, columns: Sequence[str] | None = None
) -> DataFrame:
    return distinct_readings(load_readings(spark, folder), columns)
