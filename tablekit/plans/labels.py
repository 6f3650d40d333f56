"""One spelling for labels that differ only in case or edge spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.joins import join_checked
from tablekit.plans.readings_sql import DISTINCT_READINGS
from tablekit.sources.files import write_parquet
from tablekit.sources.readings import distinct_readings, load_readings
from tablekit.workspace import output_path

LABELS = ("category_a", "category_b", "category_c", "status", "is_flagged")
EDGE_SPACES = " \t\r\n"


def label_replacements(df: DataFrame, columns: tuple[str, ...] = LABELS) -> DataFrame:
    """Every stored spelling that should give way: column_name, value, replacement, n_readings.

    Values belong together when they are equal in lower case and without edge spaces. The trimmed
    spelling of most rows wins, of equally frequent ones the first in byte order.
    """
    stored = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
    stored = stored.where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_readings"))
    stored = stored.withColumn("trimmed", F.btrim("value", F.lit(EDGE_SPACES))).withColumn("folded", F.lower("trimmed"))
    spelt = stored.groupBy("column_name", "folded", "trimmed").agg(F.sum("n_readings").alias("n"))
    best = spelt.groupBy("column_name", "folded").agg(F.min(F.struct(-F.col("n"), "trimmed"))["trimmed"].alias("replacement"))
    found = stored.join(best, ["column_name", "folded"]).where("value <> replacement")
    return found.select("column_name", "value", "replacement", "n_readings")


def clean_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The label columns of every distinct reading in one spelling each.

    Null stays null, and a label of edge spaces alone becomes empty text. What was replaced is
    written to ``clean_labels/replacements`` below the dataset's output folder.
    """
    readings = distinct_readings(load_readings(spark, folder), LABELS)
    path = output_path(spark, folder, "clean_labels", "replacements")
    write_parquet(label_replacements(readings), path)
    replaced = spark.read.parquet(path)
    for name in LABELS:
        new = replaced.where(F.col("column_name") == name).select(F.col("value").alias(name), "replacement")
        readings = join_checked(readings, new, name, "left")
        readings = readings.withColumn(name, F.coalesce("replacement", name)).drop("replacement")
    return readings.select("reading_id", *LABELS)


def _clean_sql(name: str) -> str:
    return f"""{name}_n AS (SELECT trim({name}, ' ' || chr(9) || chr(10) || chr(13)) AS t, count(*) AS n FROM r GROUP BY t),
{name}_best AS (SELECT lower(t) AS k, first(t ORDER BY n DESC, encode(t)) AS best FROM {name}_n WHERE t IS NOT NULL GROUP BY k)"""


CLEAN_LABELS_SQL = (
    DISTINCT_READINGS
    + ", "
    + ", ".join(_clean_sql(c) for c in LABELS)
    + " SELECT reading_id, "
    + ", ".join(f"{c}_best.best AS {c}" for c in LABELS)
    + " FROM r "
    + " ".join(f"LEFT JOIN {c}_best ON {c}_best.k = lower(trim(r.{c}, ' ' || chr(9) || chr(10) || chr(13)))" for c in LABELS)
)
