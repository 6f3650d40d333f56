"""Row filters, including filters against a table-wide statistic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.aggregates import mean as mean_of


def flagged_high_level(
    value_b: str = "value_b",
    level: str = "category_b",
    flag: str = "is_flagged",
    min_value_b: float = 30.0,
    level_value: str = "high",
    flag_text: str = "True",
) -> Column:
    """value_b strictly above ``min_value_b``, level exactly ``level_value`` and flag set.

    The flag may be stored as a boolean or as text; text must equal
    ``flag_text`` exactly.  Nulls fail every test.
    """
    return (
        (F.col(value_b) > F.lit(min_value_b))
        & (F.col(level) == F.lit(level_value))
        & _flag_is_set(flag, flag_text)
    )


def _flag_is_set(flag: str, flag_text: str) -> Column:
    return F.col(flag).cast("string") == F.lit(flag_text) if flag_text else F.col(flag)


def filter_conjunction(df: DataFrame, **predicate_args) -> DataFrame:
    """Keep rows passing :func:`flagged_high_level`."""
    return df.where(flagged_high_level(**predicate_args))


def filter_above_mean(
    df: DataFrame,
    measure: str = "value_a",
    base: DataFrame | None = None,
    mean: DataFrame | None = None,
    **predicate_args,
) -> DataFrame:
    """:func:`filter_conjunction` plus ``measure`` strictly above its mean.

    The mean is taken over ``base`` (default: ``df`` itself, before any
    filtering), or given directly as a one-row, one-column frame.  It enters
    the filter as a scalar subquery: computed once, then compared with every
    row as a constant, with no join.
    """
    if mean is None:
        base = df if base is None else base
        mean = base.agg(mean_of(measure))
    return df.where(flagged_high_level(**predicate_args) & (F.col(measure) > mean.scalar()))
