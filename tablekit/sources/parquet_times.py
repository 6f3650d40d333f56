"""Parquet files whose timestamps are stored in nanoseconds, alone or mixed with other files.

Spark holds microseconds and refuses nanosecond columns. Here each file's footer tells which of its
columns are in nanoseconds; those are read as whole numbers and turned into timestamps, and the
remaining files are read as usual.
"""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.files import is_directory

FOOTER_THREADS = 32

# A top-level column in the text form of a Parquet schema.
_NANOSECONDS = re.compile(r"^  (?:optional|required) int64 (.+) \(TIMESTAMP\(NANOS,(true|false)\)\)", re.MULTILINE)


def _as_timestamp(name: str, in_utc: bool) -> Column:
    """Nanoseconds since 1970 cut to the microsecond before or at them, also for negative ones."""
    micros = F.expr(f"`{name}` div 1000 - if(`{name}` % 1000 < 0, 1, 0)")
    if in_utc:
        return F.timestamp_micros(micros)
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz"))


def read_parquet_times(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a Parquet file or folder, with nanosecond timestamps cut to microseconds.

    Timestamps without a zone become ``timestamp_ntz``, whatever the session's time zone; those in
    UTC become ``timestamp``. Columns are matched by name, and one that some files lack is null
    there. Nanosecond timestamps inside nested columns stay whole numbers. Besides Spark's own
    listing of the files, only their footers pass through the driver.
    """
    # The setting that lets nanoseconds through belongs to a session of its own, so the caller's stays as it is.
    lenient = spark.newSession()
    lenient.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    jvm, hadoop = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def footer(uri: str) -> tuple[str, tuple[tuple[str, str], ...]]:
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(file, hadoop)
        )
        try:
            return file.toString(), tuple(_NANOSECONDS.findall(reader.getFileMetaData().getSchema().toString()))
        finally:
            reader.close()

    alike = defaultdict(list)
    with ThreadPoolExecutor(FOOTER_THREADS) as pool:
        for file, columns in pool.map(footer, lenient.read.parquet(path).inputFiles()):
            alike[columns].append(file)
    if set(alike) <= {()}:
        return spark.read.parquet(path)
    folder = {"basePath": path} if is_directory(spark, path) else {}
    result = None
    for columns, files in sorted(alike.items()):
        part = (lenient if columns else spark).read.options(**folder).parquet(*files)
        part = part.withColumns({name: _as_timestamp(name, zone == "true") for name, zone in columns})
        result = part if result is None else result.unionByName(part, allowMissingColumns=True)
    return result
