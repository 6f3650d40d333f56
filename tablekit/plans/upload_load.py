"""One typed table from uploaded CSV files with different columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.csv_text import csv_tables, null_if_marker
from tablekit.sources.tables import UPLOADS, read_table
from tablekit.workspace import output_path, scratch_path

COLUMNS = {
    "date": "timestamp_ntz",
    **dict.fromkeys(["value_a", "value_b", "value_c", "ratio"], "double"),
    **dict.fromkeys(["category_a", "category_b", "status", "code", "label", "comment"], "string"),
    **dict.fromkeys(["quantity", "score", "priority", "big_count", "batch"], "bigint"),
    "is_flagged": "boolean",
}
_FORMS = {
    "timestamp_ntz": "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$",
    "bigint": "^[+-]?[0-9]+$",
    "boolean": "^(?i)(true|false)$",
}


def _typed(text: Column, kind: str) -> Column:
    """The text as ``kind``, or null if it does not fit."""
    return text if kind == "string" else F.when(text.rlike(_FORMS[kind]), text.try_cast(kind))


def read_uploads(uploads: DataFrame, columns: dict[str, str]) -> DataFrame:
    """The data records of CSV files (upload_id, body) as rows of one table: upload_id, record_no,
    ``columns`` (name to type), and problem.

    A column takes the field under the header of exactly its name, the first if there are several,
    and is null where a file lacks it. problem says why a record does not fit, and is null for the
    others: a field is not of its column's type, or there are more fields than headers.
    """
    tables = csv_tables(uploads, "upload_id", "body")
    place = F.struct(*[F.array_position("names", F.lit(name)).cast("int").alias(name) for name in columns])
    records = tables.select("upload_id", F.size("names").alias("n_names"), place.alias("place"), F.posexplode("rows").alias("record_no", "fields"))
    texts = {name: null_if_marker(F.get("fields", F.col(f"place.{name}") - 1)) for name in columns}
    records = records.select("upload_id", "record_no", "n_names", F.size("fields").alias("n_fields"), F.struct(*[t.alias(c) for c, t in texts.items()]).alias("text"))
    typed = records.withColumns({name: _typed(F.col(f"text.{name}"), kind) for name, kind in columns.items()})
    problems = [F.when(F.col("n_fields") > F.col("n_names"), F.format_string("%d fields under %d headers", "n_fields", "n_names"))]
    for name, kind in columns.items():
        text = F.col(f"text.{name}")
        problems.append(F.when(text.isNotNull() & F.col(name).isNull(), F.concat(F.lit(f"{name} is no {kind}: "), text)))
    return typed.select("upload_id", F.col("record_no").cast("long"), *columns, F.coalesce(*problems).alias("problem"))


def load_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Load all uploaded files into one table; files with equal bodies count once, as the first upload.

    Below the dataset's ``load_uploads`` folder this writes the table, ``quarantine`` (upload_id,
    record_no, problem) with the records left out, and ``unknown_headers`` (upload_id, position,
    column_name) with the headers that no column of the table takes.
    """
    uploads = read_table(spark, folder, UPLOADS).select("upload_id", "body")
    first = uploads.groupBy(F.sha2("body", 256)).agg(F.min("upload_id").alias("upload_id"))
    uploads = uploads.join(first, "upload_id", "left_semi")
    path = scratch_path(spark, "uploaded-records")
    read_uploads(uploads, COLUMNS).write.parquet(path)
    records = spark.read.parquet(path)
    base = output_path(spark, folder, "load_uploads")
    records.where("problem is null").drop("problem").write.mode("overwrite").parquet(f"{base}/table")
    records.where("problem is not null").select("upload_id", "record_no", "problem").write.mode("overwrite").parquet(f"{base}/quarantine")
    headers = csv_tables(uploads, "upload_id", "body").select("upload_id", F.posexplode("names").alias("position", "column_name"))
    headers.where(~F.col("column_name").isin(*COLUMNS)).write.mode("overwrite").parquet(f"{base}/unknown_headers")
    return spark.read.parquet(f"{base}/table")
