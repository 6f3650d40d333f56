"""Grouped and global statistics.

All statistics are algebraic (count, sum, sum of squares, min, max), so Spark
combines them map-side before the exchange: a hot group costs one partial
row per task, never a task holding the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.sources.readings import nan_as_null


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean(x: Column | str) -> Column:
    return nan_as_null(F.avg(_c(x).cast("double")))


def sample_std(x: Column | str) -> Column:
    """Sample standard deviation; null under two values and when infinities make it undefined."""
    return nan_as_null(F.stddev_samp(_c(x).cast("double")))


def stat_columns(
    x: Column | str, stats: Sequence[str] = ("mean", "std", "min", "max"), prefix: str = ""
) -> list[Column]:
    """Aggregate columns for ``x`` named ``<prefix><stat>``.

    Known stats: mean, std, min, max, range (max - min), count (non-null values).
    """
    x = _c(x).cast("double")
    makers = {
        "mean": lambda: mean(x),
        "std": lambda: sample_std(x),
        "min": lambda: F.min(x),
        "max": lambda: F.max(x),
        "range": lambda: nan_as_null(F.max(x) - F.min(x)),
        "count": lambda: F.count(x),
    }
    return [makers[s]().alias(f"{prefix}{s}") for s in stats]


def group_stats(
    df: DataFrame,
    key: str | Sequence[str],
    measures: Sequence[str],
    stats: Sequence[str] = ("mean", "std", "min", "max"),
    drop_null_keys: bool = True,
) -> DataFrame:
    """``key`` plus ``<measure>_<stat>`` for every measure, in one aggregation."""
    keys = [key] if isinstance(key, str) else list(key)
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    aggs = [c for m in measures for c in stat_columns(m, stats, prefix=f"{m}_")]
    return df.groupBy(*keys).agg(*aggs)


def keyed_stats(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    stats: Sequence[str] = ("mean", "std", "min", "max"),
) -> DataFrame:
    """Statistics of several (key column, measure) pairs in one scan.

    Each row is unpivoted into one ``(grouping, key, value)`` row per pair and
    the result is grouped once, so the table is read a single time whatever the
    number of pairs.  ``grouping`` names the key column.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(k).alias("grouping"),
                F.col(k).cast("string").alias("key"),
                F.col(m).cast("double").alias("value"),
            )
            for k, m in pairs
        ]
    )
    long = df.select(F.inline(entries)).where(F.col("key").isNotNull())
    return long.groupBy("grouping", "key").agg(*stat_columns("value", stats))


def global_mean(df: DataFrame, x: str, alias: str | None = None) -> DataFrame:
    """One row: the mean of the non-null values of ``x``."""
    return df.agg(mean(x).alias(alias or f"mean_{x}"))


def value_counts(df: DataFrame, column: str, count_col: str = "count") -> DataFrame:
    """Rows per non-null value, most frequent first, ties by value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_col))
        .orderBy(F.desc(count_col), F.asc(column))
    )


def count_non_null(df: DataFrame, key: str, x: str, alias: str) -> DataFrame:
    """Per non-null key: how many rows have a non-null ``x`` (0 kept)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(x).alias(alias))
