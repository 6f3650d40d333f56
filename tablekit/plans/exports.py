"""Writing the readings to CSV and Parquet, reading them back, and sizing both formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.plans.readings_sql import DISTINCT_READINGS
from tablekit.sources.files import read_csv, stored_bytes, write_csv, write_parquet
from tablekit.sources.readings import (
    FEED_ORDER,
    READINGS_COLUMNS,
    READINGS_SCHEMA,
    load_distinct_readings,
    load_readings,
)
from tablekit.workspace import output_path

MB = 1_000_000
# Records per CSV file: keeps files splittable across tasks when read back.
CSV_RECORDS_PER_FILE = 250_000


def readings_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the distinct readings in feed order as a CSV folder and read it back.

    The sort is a range shuffle, so part files hold consecutive stretches of
    the feed and their names follow feed order.
    """
    path = output_path(spark, folder, "readings_csv_export", "csv")
    r = load_distinct_readings(spark, folder).orderBy(*FEED_ORDER)
    write_csv(r, path, CSV_RECORDS_PER_FILE)
    return read_csv(spark, path, READINGS_SCHEMA)


READINGS_CSV_EXPORT_SQL = (
    DISTINCT_READINGS
    + "SELECT * REPLACE (CASE WHEN note = '' THEN NULL ELSE note END AS note) FROM r"
)


def readings_parquet_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every stored reading to a Parquet folder (replacing it) and read it back."""
    path = output_path(spark, folder, "readings_parquet_export", "parquet")
    write_parquet(load_readings(spark, folder), path)
    return spark.read.parquet(path).select(*READINGS_COLUMNS)


READINGS_PARQUET_EXPORT_SQL = "SELECT * FROM readings"


def readings_format_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Store the readings as CSV and as Parquet; report both sizes in MB and CSV / Parquet."""
    base = output_path(spark, folder, "format_footprint")
    r = load_readings(spark, folder)
    write_csv(r, f"{base}/csv", CSV_RECORDS_PER_FILE)
    write_parquet(r, f"{base}/parquet")
    sizes = stored_bytes(spark, f"{base}/csv").select(F.lit("csv").alias("f"), "bytes").unionByName(
        stored_bytes(spark, f"{base}/parquet").select(F.lit("parquet").alias("f"), "bytes")
    )
    both = sizes.agg(
        F.sum(F.when(F.col("f") == "csv", F.col("bytes"))).alias("_csv"),
        F.sum(F.when(F.col("f") == "parquet", F.col("bytes"))).alias("_pq"),
    )
    return both.select(
        (F.col("_csv") / F.lit(float(MB))).alias("csv_size_mb"),
        (F.col("_pq") / F.lit(float(MB))).alias("parquet_size_mb"),
        F.when(F.col("_pq") > 0, F.col("_csv") / F.col("_pq")).alias("compression_ratio"),
    )
