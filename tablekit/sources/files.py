"""CSV and Parquet sinks and scans, and stored sizes of written folders.

The CSV dialect matches common single-machine CSV tools: a header in every
file, comma separator, fields quoted only when they hold a comma, a quote or a
line break, inner quotes doubled, edge spaces kept, missing values as empty
fields, infinities as ``inf``/``-inf`` and zone-free timestamps written with
a space (``yyyy-MM-dd HH:mm:ss.SSSSSS``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}


def _double_text(c: str):
    x = F.col(f"`{c}`")
    return (
        F.when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .when(F.isnan(x), F.lit(None))
        .otherwise(x.cast("string"))
        .alias(c)
    )


def write_csv(
    df: DataFrame, path: str, max_records_per_file: int | None = None, partition_by: str | None = None
) -> None:
    """Overwrite ``path`` with a CSV folder, one header line per file, in a folder of its own for
    each value of ``partition_by`` if given.

    Row order is kept across files when ``df`` is sorted: Spark's range-sorted
    output partitions are written as part files whose names follow the order.
    """
    out = df.select(
        *[
            _double_text(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )
    writer = out.write.mode("overwrite").options(**_CSV_OPTIONS).option("emptyValue", "").option("nullValue", "")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a declared schema.

    ``multiLine`` lets quoted fields span lines; it reads each file whole
    instead of splitting it, so files should be written at a moderate size.
    """
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("positiveInf", "inf")
        .option("negativeInf", "-inf")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a Parquet folder; types are kept, no index column is added."""
    df.write.mode("overwrite").parquet(path)


def stored_bytes(spark: SparkSession, path: str) -> DataFrame:
    """One row: total bytes of the data files below ``path`` (hidden and marker files excluded)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "part-*")
        .load(path)
        .select("length")
    )
    return files.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes"))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder, through the cluster's file system client."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
