"""Seeded synthetic readings, generated in parallel and independent of partitioning.

Each value is drawn from a hash of (seed, column name, row id) rather than from
a sequential random generator, so any partition can produce any row range and
the table is the same for every partition count.  Distributions: value_a normal
(0, 1); value_b uniform [0, 100); value_c exponential with mean 5; value_d
normal (50, 15); value_e uniform [1000, 10000); labels uniform over their
lists; quantity 1..99, score 0..999, priority 1..9; a fair-coin flag; event time
2020-01-01 00:00:00 plus one second per row.
"""

from __future__ import annotations

import math
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

START = "2020-01-01 00:00:00"

# Label lists drawn from, in the order their codes are assigned.
CLASS_LABELS = ("A", "B", "C", "D", "E")
LEVELS = ("low", "medium", "high")
REGIONS = ("region_1", "region_2", "region_3", "region_4", "region_5")
STATUSES = ("active", "inactive", "pending")


def uniform(seed: int, column: str, row: Column) -> Column:
    """A uniform draw in [0, 1) from the top 53 bits of xxhash64(seed, column, row).

    The column enters as a fixed 32-bit code of its name, so each row hashes
    three integers.
    """
    h = F.xxhash64(F.lit(seed), F.lit(zlib.crc32(column.encode("utf-8"))), row)
    return F.shiftrightunsigned(h, 11).cast("double") * F.lit(2.0**-53)


def normal(seed: int, column: str, row: Column) -> Column:
    """A standard normal draw (Box-Muller over two hashed uniforms)."""
    u1 = F.lit(1.0) - uniform(seed, column + "#1", row)  # in (0, 1]
    u2 = uniform(seed, column + "#2", row)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def choice(seed: int, column: str, row: Column, labels) -> Column:
    idx = F.floor(uniform(seed, column, row) * F.lit(len(labels))).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in labels]), idx)


def integer(seed: int, column: str, row: Column, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi]."""
    return (F.lit(lo) + F.floor(uniform(seed, column, row) * F.lit(hi - lo + 1))).cast("long")


def synthetic_readings(
    spark: SparkSession, n_rows: int, seed: int = 42, partitions: int | None = None
) -> DataFrame:
    """``n_rows`` readings in the stored readings layout (raw text flag and time).

    reading_id is the row number and date_str advances one second per row, so
    feed order is row order.  received_at equals the event time; source_id and
    note are left empty.
    """
    parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    row = F.col("id")
    ts = F.timestamp_add("SECOND", row, F.lit(START).cast("timestamp_ntz"))
    return spark.range(0, n_rows, 1, parts).select(
        row.alias("reading_id"),
        F.lit(None).cast("long").alias("source_id"),
        ts.cast("string").alias("date_str"),
        ts.alias("received_at"),
        normal(seed, "value_a", row).alias("value_a"),
        (F.lit(100.0) * uniform(seed, "value_b", row)).alias("value_b"),
        (F.lit(-5.0) * F.log(F.lit(1.0) - uniform(seed, "value_c", row))).alias("value_c"),
        (F.lit(50.0) + F.lit(15.0) * normal(seed, "value_d", row)).alias("value_d"),
        (F.lit(1000.0) + F.lit(9000.0) * uniform(seed, "value_e", row)).alias("value_e"),
        choice(seed, "category_a", row, CLASS_LABELS).alias("category_a"),
        choice(seed, "category_b", row, LEVELS).alias("category_b"),
        choice(seed, "category_c", row, REGIONS).alias("category_c"),
        choice(seed, "status", row, STATUSES).alias("status"),
        integer(seed, "quantity", row, 1, 99).alias("quantity"),
        integer(seed, "score", row, 0, 999).alias("score"),
        integer(seed, "priority", row, 1, 9).alias("priority"),
        F.when(uniform(seed, "is_flagged", row) < 0.5, F.lit("True")).otherwise(F.lit("False")).alias("is_flagged"),
        F.lit(None).cast("string").alias("note"),
    )


def synthetic_typed_readings(
    spark: SparkSession, n_rows: int, seed: int = 42, partitions: int | None = None
) -> DataFrame:
    """The same draws in narrow types: 32-bit measures, tinyint/smallint integers,
    a boolean flag and a zone-free event timestamp."""
    from tablekit.plans.narrowing import type_readings

    typed, _ = type_readings(synthetic_readings(spark, n_rows, seed, partitions))
    return typed
