"""Loading the input tables of a dataset folder.

A dataset folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "readings"
SOURCES = "sources"
GAP_LIMITS = "gap_limits"
UPLOADS = "uploads"
UPLOAD_HINTS = "upload_hints"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan one table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(folder, name))
