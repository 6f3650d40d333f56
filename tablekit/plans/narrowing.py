"""Type narrowing jobs over the readings: plans, encodings, footprints and typed ingest.

Each job profiles the data once (:func:`profile_columns`), decides the types
on the driver from per-column figures, writes the narrowed table below the
shared job folder and returns its plan or report as a small DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.operators.narrowing import (
    CATEGORY,
    INT_RANGES,
    MB,
    NarrowingSteps,
    apply_type_plan,
    fits,
    logical_bytes,
    narrowest_int_type,
    profile_columns,
    type_plan_rows,
)
from tablekit.operators.profile import capped_distinct, column_bounds
from tablekit.plans.profiling import DOUBLE_COLUMNS, INT_COLUMNS, TEXT_COLUMNS
from tablekit.plans.readings_sql import DISTINCT_READINGS
from tablekit.sources.readings import (
    READINGS_SCHEMA,
    distinct_readings,
    load_readings,
)
from tablekit.workspace import output_path, scratch_path

THRESHOLD = 100
TOP_COLUMNS = 20


def int_type_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Narrowest signed type for every integer column; writes the readings cast to it."""
    r = load_readings(spark, folder)
    ints = [f for f in r.schema.fields if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))]
    bounds = {row["column_name"]: row for row in column_bounds(r, [f.name for f in ints]).collect()}
    rows = []
    for f in ints:
        b = bounds[f.name]
        frm = f.dataType.simpleString()
        rows.append((f.name, frm, narrowest_int_type(b["min_value"], b["max_value"], frm)))
    plan = {name: to for name, _, to in rows}
    apply_type_plan(r, plan).write.mode("overwrite").parquet(output_path(spark, folder, "downcast_ints", "readings"))
    return spark.createDataFrame(rows, "column_name string, from_type string, to_type string")


def _int_case(c: str, result: dict[str, str], default: str) -> str:
    whens = " ".join(
        f"WHEN min({c}) >= {lo} AND max({c}) <= {hi} THEN {result[name]}" for name, lo, hi in INT_RANGES
    )
    return f"CASE WHEN min({c}) IS NULL THEN {default} {whens} ELSE {default} END"


DOWNCAST_INTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 'bigint' AS from_type, "
    f"{_int_case(c, {n: repr(n) for n, _, _ in INT_RANGES}, repr('bigint'))} AS to_type FROM readings"
    for c in INT_COLUMNS
)


def text_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Codes for the values of every text column with fewer than 100 distinct values;
    writes the readings with those columns replaced by their codes."""
    r = load_readings(spark, folder)
    text_cols = [f.name for f in r.schema.fields if isinstance(f.dataType, T.StringType)]
    small = capped_distinct(r, text_cols, THRESHOLD).where(F.col("n_distinct").isNotNull())
    dictionaries = {row["column_name"]: row["values"] for row in small.collect()}
    plan = {c: CATEGORY for c in dictionaries}
    apply_type_plan(r, plan, dictionaries).write.mode("overwrite").parquet(
        output_path(spark, folder, "dictionary_encode", "readings")
    )
    rows = [(c, value, code) for c, values in dictionaries.items() for code, value in enumerate(values)]
    return spark.createDataFrame(rows, "column_name string, value string, code int")


DICTIONARY_ENCODE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, v AS value, (row_number() OVER (ORDER BY v) - 1)::INTEGER AS code
FROM (SELECT DISTINCT {c} AS v FROM readings WHERE {c} IS NOT NULL)
WHERE (SELECT count(DISTINCT {c}) FROM readings) < {THRESHOLD}"""
    for c in TEXT_COLUMNS
)


def schema_optimization(
    spark: SparkSession, folder: str, steps: NarrowingSteps = NarrowingSteps()
) -> DataFrame:
    """Narrow floats, integers and low-cardinality text at once; writes the narrowed
    readings and reports each column's type and logical size before and after."""
    r = load_readings(spark, folder)
    profiles = profile_columns(r, steps.threshold)
    rows = type_plan_rows(profiles, steps)
    plan = {name: to for name, _, to, _, _ in rows}
    dictionaries = {p.name: p.dictionary for p in profiles if p.dictionary is not None}
    apply_type_plan(r, plan, dictionaries).write.mode("overwrite").parquet(
        output_path(spark, folder, "optimize_schema", "readings")
    )
    return spark.createDataFrame(
        rows, "column_name string, from_type string, to_type string, bytes_before long, bytes_after long"
    )


def _text_bytes_sql(c: str) -> str:
    return f"(coalesce(sum(strlen({c})), 0) + 4 * count(*))"


def _dict_bytes_sql(c: str) -> str:
    return (
        f"(SELECT coalesce(sum(strlen(v)), 0) + 4 * count(*) "
        f"FROM (SELECT DISTINCT {c} AS v FROM readings WHERE {c} IS NOT NULL))"
    )


def _distinct_sql(c: str) -> str:
    return f"(SELECT count(DISTINCT {c}) FROM readings)"


def _optimize_row_sql(name: str, typ: str) -> str:
    if typ == "bigint":
        to = _int_case(name, {n: repr(n) for n, _, _ in INT_RANGES}, "'bigint'")
        width = _int_case(name, {"tinyint": "1", "smallint": "2", "int": "4"}, "8")
        return f"SELECT '{name}', 'bigint', {to}, 8 * count(*), ({width}) * count(*) FROM readings"
    if typ == "double":
        return f"SELECT '{name}', 'double', 'float', 8 * count(*), 4 * count(*) FROM readings"
    if typ == "string":
        cat = f"{_distinct_sql(name)} < {THRESHOLD}"
        return (
            f"SELECT '{name}', 'string', CASE WHEN {cat} THEN 'category' ELSE 'string' END, "
            f"{_text_bytes_sql(name)}, CASE WHEN {cat} THEN count(*) + {_dict_bytes_sql(name)} "
            f"ELSE {_text_bytes_sql(name)} END FROM readings"
        )
    return f"SELECT '{name}', '{typ}', '{typ}', 8 * count(*), 8 * count(*) FROM readings"


_OPTIMIZE_ROWS_SQL = "\nUNION ALL\n".join(
    _optimize_row_sql(f.name, f.dataType.simpleString()) for f in READINGS_SCHEMA.fields
)

OPTIMIZE_SCHEMA_SQL = (
    "SELECT c0 AS column_name, c1 AS from_type, c2 AS to_type, c3::BIGINT AS bytes_before, "
    f"c4::BIGINT AS bytes_after FROM ({_OPTIMIZE_ROWS_SQL}) t(c0, c1, c2, c3, c4)"
)


def footprint_report(df: DataFrame, top: int = TOP_COLUMNS) -> DataFrame:
    """Logical size (MB), stored type and share of the total per column, largest
    ``top`` first; shares are taken over all columns before the cut."""
    spark = df.sparkSession
    profiles = profile_columns(df, threshold=None)
    sizes = [(p.name, logical_bytes(p, p.data_type), p.data_type) for p in profiles]
    frame = spark.createDataFrame(sizes, "column_name string, bytes long, data_type string")
    total = sum(b for _, b, _ in sizes)
    pct = F.bround(F.col("bytes") * F.lit(100.0) / F.lit(float(total)), 2) if total else F.lit(0.0)
    return (
        frame.select(
            "column_name",
            (F.col("bytes") / F.lit(float(MB))).alias("size_mb"),
            "data_type",
            pct.alias("pct_of_total"),
        )
        .orderBy(F.desc("size_mb"), F.asc("column_name"))
        .limit(top)
    )


def column_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Logical size, type and share of the total per column at stored types, largest 20 first."""
    return footprint_report(load_readings(spark, folder))


COLUMN_FOOTPRINT_SQL = f"""WITH s AS (SELECT column_name, from_type AS data_type, bytes_before AS b FROM ({OPTIMIZE_SCHEMA_SQL}))
SELECT column_name, b / 1e6 AS size_mb, data_type,
  round_even(100.0 * b / (SELECT sum(b) FROM s), 2)::DOUBLE AS pct_of_total
FROM s ORDER BY size_mb DESC, column_name LIMIT {TOP_COLUMNS}"""


def savings_report(df: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """One row: logical MB now, after narrowing, the saving and its percentage
    (0 for an empty table)."""
    rows = type_plan_rows(profile_columns(df, threshold), NarrowingSteps(threshold=threshold))
    before = sum(b for *_, b, _ in rows) / MB
    after = sum(a for *_, a in rows) / MB
    saved = before - after
    pct = 100.0 * saved / before if before else 0.0
    return df.sparkSession.createDataFrame(
        [(before, after, saved, pct)],
        "current_mb double, estimated_mb double, savings_mb double, savings_percent double",
    )


def savings_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Logical MB now, after narrowing (threshold 100), the saving and its percentage."""
    return savings_report(load_readings(spark, folder))


ESTIMATE_SAVINGS_SQL = f"""WITH t AS (SELECT sum(bytes_before) / 1e6 AS cur, sum(bytes_after) / 1e6 AS est FROM ({OPTIMIZE_SCHEMA_SQL}))
SELECT cur AS current_mb, est AS estimated_mb, cur - est AS savings_mb,
  CASE WHEN cur = 0 THEN 0.0 ELSE 100.0 * (cur - est) / cur END AS savings_percent FROM t"""


def _staged(df: DataFrame) -> DataFrame:
    """``df`` written to a scratch table, for jobs that read it more than once."""
    path = scratch_path(df.sparkSession, "distinct-readings")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


PLANNED_COLUMNS = ("quantity", "score", "priority")
PLAN_MONTH_PREFIX = "2024-01"


def january_type_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Derive integer types from January readings and apply them to every reading.

    Writes the plan, the readings that fit it (cast to the planned types) and a
    quarantine of readings whose values overflow it.  Returns the kept
    readings with their stored values.
    """
    r = _staged(distinct_readings(load_readings(spark, folder), ["date_str", *PLANNED_COLUMNS]))
    jan = r.where(F.col("date_str").startswith(PLAN_MONTH_PREFIX))
    bounds = {row["column_name"]: row for row in column_bounds(jan, list(PLANNED_COLUMNS)).collect()}
    plan = {
        c: narrowest_int_type(bounds[c]["min_value"], bounds[c]["max_value"], "bigint")
        for c in PLANNED_COLUMNS
    }
    base = output_path(spark, folder, "apply_type_plan")
    spark.createDataFrame(list(plan.items()), "column_name string, to_type string").write.mode(
        "overwrite"
    ).parquet(f"{base}/plan")
    ok = F.lit(True)
    for c in PLANNED_COLUMNS:
        ok = ok & fits(F.col(c), plan[c])
    marked = r.withColumn("_fits", ok)
    kept = marked.where(F.col("_fits")).select("reading_id", *PLANNED_COLUMNS)
    kept.select(
        "reading_id", *[F.col(c).cast(plan[c]).alias(c) for c in PLANNED_COLUMNS]
    ).write.mode("overwrite").parquet(f"{base}/readings")
    marked.where(~F.col("_fits")).drop("_fits").write.mode("overwrite").parquet(f"{base}/quarantine")
    return kept


def _fits_sql(c: str) -> str:
    limits = " ".join(
        f"WHEN plan_{c} = '{name}' THEN {c} BETWEEN {lo} AND {hi}" for name, lo, hi in INT_RANGES
    )
    return f"({c} IS NULL OR CASE {limits} ELSE true END)"


APPLY_TYPE_PLAN_SQL = (
    DISTINCT_READINGS
    + ", plan AS (SELECT "
    + ", ".join(
        f"{_int_case(c, {n: repr(n) for n, _, _ in INT_RANGES}, repr('bigint'))} AS plan_{c}"
        for c in PLANNED_COLUMNS
    )
    + f" FROM r WHERE date_str LIKE '{PLAN_MONTH_PREFIX}%')\n"
    + "SELECT reading_id, quantity, score, priority FROM r, plan WHERE "
    + " AND ".join(_fits_sql(c) for c in PLANNED_COLUMNS)
)


# Narrow types of the typed readings table.
INGEST_TYPES = {"quantity": "tinyint", "score": "smallint", "priority": "tinyint"}


def typed_readings(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into a typed, de-duplicated readings table and a quarantine."""
    return type_readings(_staged(distinct_readings(feed)))


def type_readings(r: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct readings (NaN already null) into typed rows and a quarantine.

    event_time is date_str read as a timestamp; measures become 32-bit floats;
    quantity and priority tinyint, score smallint; is_flagged a boolean from
    exactly 'True' or 'False'.  Readings whose integers do not fit their
    narrow type go to the quarantine with the reason.
    """
    ok = F.lit(True)
    reasons = []
    for c, t in INGEST_TYPES.items():
        f = fits(F.col(c), t)
        ok = ok & f
        reasons.append(F.when(~f, F.lit(f"{c} does not fit {t}")))
    typed = r.where(ok).select(
        "reading_id",
        "source_id",
        F.col("date_str").cast("timestamp_ntz").alias("event_time"),
        "received_at",
        *[F.col(c).cast("float").alias(c) for c in DOUBLE_COLUMNS],
        "category_a",
        "category_b",
        "category_c",
        "status",
        *[F.col(c).cast(t).alias(c) for c, t in INGEST_TYPES.items()],
        F.when(F.col("is_flagged") == "True", F.lit(True))
        .when(F.col("is_flagged") == "False", F.lit(False))
        .alias("is_flagged"),
        "note",
    )
    quarantine = r.where(~ok).withColumn("reason", F.concat_ws("; ", *reasons))
    return typed, quarantine


def readings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed readings table and its quarantine; return the typed table."""
    typed, quarantine = typed_readings(load_readings(spark, folder))
    base = output_path(spark, folder, "readings_ingest")
    typed.write.mode("overwrite").parquet(f"{base}/readings")
    quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/readings")


READINGS_INGEST_SQL = (
    DISTINCT_READINGS
    + """SELECT reading_id, source_id, CAST(date_str AS TIMESTAMP) AS event_time, received_at,
  CAST(value_a AS FLOAT) AS value_a, CAST(value_b AS FLOAT) AS value_b, CAST(value_c AS FLOAT) AS value_c,
  CAST(value_d AS FLOAT) AS value_d, CAST(value_e AS FLOAT) AS value_e,
  category_a, category_b, category_c, status,
  CAST(quantity AS TINYINT) AS quantity, CAST(score AS SMALLINT) AS score, CAST(priority AS TINYINT) AS priority,
  CASE is_flagged WHEN 'True' THEN true WHEN 'False' THEN false END AS is_flagged, note
FROM r
WHERE (quantity IS NULL OR quantity BETWEEN -128 AND 127)
  AND (priority IS NULL OR priority BETWEEN -128 AND 127)
  AND (score IS NULL OR score BETWEEN -32768 AND 32767)"""
)

