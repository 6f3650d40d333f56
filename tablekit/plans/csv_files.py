"""CSV files on storage: read with inferred or declared types, narrow, write, add features.

Files of any size are read by many tasks (:mod:`tablekit.sources.csv_records`).  Missing-value
markers (empty, NA, N/A, null, NaN, None) become null before types are settled; a column is
boolean when every value is True/False (any case), else bigint when every value is a 64-bit
integer, else double when every value is a decimal number, inf or -inf, else string, and double
when it has no values.  Text with edge spaces is no number.  Declared types override inference per
column, so codes such as ``007`` declared as string keep their leading zeros.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.narrowing import narrowest_int_type
from tablekit.operators.profile import capped_distinct
from tablekit.operators.rolling import rolling_features, zscore
from tablekit.plans.uploads import CATEGORY_THRESHOLD, DECLARED_TYPES
from tablekit.sources.csv_records import field, read_csv_records
from tablekit.sources.csv_text import null_if_marker
from tablekit.sources.files import write_csv, write_parquet

_INTEGER = "^[+-]?[0-9]+$"
_NUMBER = r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|-?inf)$"


class CsvColumn(NamedTuple):
    """A header column, how much it holds, and the types chosen for it."""

    column_name: str
    position: int
    n_records: int
    n_missing: int
    read_type: str
    narrowed_type: str


def own_names(names: list[str]) -> list[str]:
    """Names that tables can tell apart: one that comes again, whatever its case, gets .1, .2 and so on."""
    given: list[str] = []
    for name in names:
        again, own = 0, name
        while own.lower() in {n.lower() for n in given}:
            again += 1
            own = f"{name}.{again}"
        given.append(own)
    return given


def read_csv_text(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """The header of a CSV file (or folder), and its columns as text under :func:`own_names`,
    missing markers as null.  Edge spaces, case and line breaks inside fields are kept."""
    names, records = read_csv_records(spark, path)
    return names, records.select(*[null_if_marker(field(n)).alias(name) for n, name in enumerate(own_names(names))])


def csv_type_plan(names: list[str], text: DataFrame, declared: dict[str, str] | None = None) -> list[CsvColumn]:
    """The types for every column of a text frame, from one aggregate and, for text, a count of
    distinct values that stops at the limit for categories.

    ``declared`` maps header names to declared types (``int8`` ... ``float64``, ``bool``,
    ``string``), which replace the inferred ones.
    """
    declared = declared or {}
    # One small aggregate over all fields runs faster than one with sums for every column.
    fields = text.select(F.posexplode(F.array(*[F.col(f"`{name}`") for name in text.columns])).alias("n", "v"))
    v, whole = F.col("v"), F.col("whole")
    fields = fields.withColumn("whole", F.when(v.rlike(_INTEGER), v.try_cast("bigint")))
    stats = fields.groupBy("n").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(v).alias("values"),
        F.count_if(F.lower(v).isin("true", "false")).alias("booleans"),
        F.count(whole).alias("integers"),
        F.count_if(whole.isNotNull() | v.rlike(_NUMBER)).alias("numbers"),
        F.min(whole).alias("low"),
        F.max(whole).alias("high"),
    )
    none = {"records": 0, "values": 0, "booleans": 0, "integers": 0, "numbers": 0, "low": None, "high": None}
    found = dict.fromkeys(range(len(names)), none) | {r["n"]: r.asDict() for r in stats.collect()}

    def read_type(n: int) -> str:
        held = found[n]
        for kind, count in (("double", 0), ("boolean", held["booleans"]), ("bigint", held["integers"]), ("double", held["numbers"])):
            if held["values"] == count:
                return kind
        return "string"

    read = [read_type(n) for n in range(len(names))]
    plain = text.toDF(*[f"c{n}" for n in range(len(names))])
    texts = [f"c{n}" for n, kind in enumerate(read) if kind == "string" and names[n] not in declared]
    few = {r["column_name"] for r in capped_distinct(plain, texts, CATEGORY_THRESHOLD).collect() if r["n_distinct"] is not None} if texts else set()
    plan = []
    for n, name in enumerate(names):
        kind = read[n]
        narrow = {"double": "float", "string": "category" if f"c{n}" in few else "string"}.get(kind, kind)
        if kind == "bigint":
            narrow = narrowest_int_type(found[n]["low"], found[n]["high"], kind)
        if name in declared:
            kind = narrow = DECLARED_TYPES[declared[name]]
        plan.append(CsvColumn(name, n, found[n]["records"], found[n]["records"] - found[n]["values"], kind, narrow))
    return plan


def _as_type(c: str, t: str) -> Column:
    """The column's texts as type ``t``; a text that does not fit it is an error."""
    v = F.col(f"`{c}`")
    if t in ("string", "category"):
        return v
    if t == "boolean":
        typed = F.when(F.lower(v) == "true", F.lit(True)).when(F.lower(v) == "false", F.lit(False))
    else:
        typed = v.try_cast(t)
    problem = F.concat(F.lit(f"column {c} is read as {t}, which does not hold: "), v)
    return F.coalesce(typed, F.when(v.isNotNull(), F.raise_error(problem).cast(t)))


def read_csv_file(spark: SparkSession, path: str, declared: dict[str, str] | None = None) -> DataFrame:
    """A CSV file with inferred (or declared) column types.  Reading a value that does not
    fit its declared type fails and names the column and the value."""
    names, text = read_csv_text(spark, path)
    plan = csv_type_plan(names, text, declared)
    return text.select(*[_as_type(own, c.read_type).alias(own) for own, c in zip(text.columns, plan)])


def default_output_path(input_path: str) -> str:
    stem, _ = os.path.splitext(input_path.rstrip("/"))
    return f"{stem}_optimized"


def optimize_csv_file(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    declared: dict[str, str] | None = None,
    output_format: str = "parquet",
) -> list[CsvColumn]:
    """Read a CSV file, narrow every column's type and write the narrowed table.

    Floats become 32-bit, integers the narrowest signed type holding them,
    low-cardinality text stays text (Parquet dictionary-encodes it).  The output
    (default ``<stem>_optimized``, replaced if it exists) is Parquet, which keeps
    the narrow types, or CSV.  Returns the type plan.
    """
    names, text = read_csv_text(spark, input_path)
    plan = csv_type_plan(names, text, declared)
    out = text.select(*[_as_type(own, c.narrowed_type).alias(own) for own, c in zip(text.columns, plan)])
    target = output_path or default_output_path(input_path)
    if output_format == "csv":
        write_csv(out, target)
    else:
        write_parquet(out, target)
    return plan


def csv_trailing_features(spark: SparkSession, path: str, value: str, keep: dict[str, str], window: int = 1000) -> DataFrame:
    """Trailing statistics and changes of one column of CSV files without a time column.

    The order is that of the files' names and of the records in them; frames and lags reach back
    into earlier files.  Returns file_name, record_no, row_id, the columns ``keep`` (name to type),
    ``value``, rolling_mean, rolling_std (0 stored as 1), z_score, lag_1 and diff_1.
    """
    names, records = read_csv_records(spark, path)
    typed = {**keep, value: "double"}
    columns = [null_if_marker(field(names.index(name))).cast(kind).alias(name) for name, kind in typed.items()]
    rows = records.select("file_name", "record_no", "row_id", *columns)
    rolled = rolling_features(rows, value, "row_id", window, lags=(1,))
    rolled = rolled.withColumn("rolling_std", F.when(F.col("rolling_std") == 0, 1.0).otherwise(F.col("rolling_std")))
    return rolled.select(
        *rows.columns,
        "rolling_mean",
        "rolling_std",
        zscore(value, "rolling_mean", "rolling_std").alias("z_score"),
        "lag_1",
        (F.col(value) - F.col("lag_1")).alias("diff_1"),
    )
