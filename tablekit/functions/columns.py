"""Scalar feature expressions.

Each function maps ``Column`` to ``Column`` with built-in Spark expressions, so
it compiles into whole-stage generated code and never leaves the JVM.  Missing
input gives missing output unless the function is about filling gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quadratic(x: Column | str) -> Column:
    """x² + 2x + 1, in double precision."""
    x = _col(x).cast("double")
    return x * x + F.lit(2.0) * x + F.lit(1.0)


def piecewise_scale(
    x: Column | str, threshold: float = 50.0, above: float = 1.5, below: float = 0.5
) -> Column:
    """``above * x`` when x is strictly over the threshold, else ``below * x``."""
    x = _col(x).cast("double")
    return F.when(x > threshold, x * above).otherwise(x * below)


def clip_upper(x: Column | str, cap: float = 20.0) -> Column:
    """Cap at ``cap`` with no lower bound; null stays null (unlike ``least``)."""
    x = _col(x).cast("double")
    return F.when(x > cap, F.lit(float(cap))).otherwise(x)


def upper_case(s: Column | str) -> Column:
    """Upper-case text by Unicode rules; other characters and spaces are kept."""
    return F.upper(_col(s))


def equality_flag(c: Column | str, value: str = "active") -> Column:
    """1 when the value equals ``value`` exactly, else 0 (null gives 0)."""
    return _col(c).eqNullSafe(F.lit(value)).cast("tinyint")


def replace_value(x: Column | str, old: float = 0.0, new: float = 1.0) -> Column:
    """Replace exactly ``old`` (for 0 also -0.0) with ``new``, e.g. as a divisor guard."""
    x = _col(x).cast("double")
    return F.when(x == old, F.lit(float(new))).otherwise(x)


def fill_missing(x: Column | str, value: float = 1.0) -> Column:
    """Replace null and NaN with ``value``."""
    x = _col(x).cast("double")
    return F.coalesce(F.nanvl(x, F.lit(None).cast("double")), F.lit(float(value)))


def timestamp_sequence(
    position: Column | str, start: str = "2020-01-01 00:00:00", step_seconds: int = 1
) -> Column:
    """``start`` plus ``step_seconds`` per position, as a zone-free timestamp."""
    pos = _col(position).cast("long")
    return F.timestamp_add("SECOND", pos * F.lit(step_seconds), F.lit(start).cast("timestamp_ntz"))


def timestamp_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus ``.fraction`` without trailing zeros.

    Casting a zone-free timestamp to text does exactly this and does not depend
    on the session time zone (``date_format`` would shift local times).
    """
    return _col(ts).cast("timestamp_ntz").cast("string")


def percent_change(x: Column | str, previous: Column | str) -> Column:
    """``x / previous - 1`` as a fraction.

    A zero divisor gives +/-infinity signed like ``x``, or null when ``x`` is 0
    too; null when either side is null.
    """
    x = _col(x).cast("double")
    p = _col(previous).cast("double")
    return (
        F.when(x.isNull() | p.isNull(), F.lit(None).cast("double"))
        .when(p == 0, F.when(x > 0, F.lit(_INF)).when(x < 0, F.lit(-_INF)))
        .otherwise(F.try_divide(x, p) - F.lit(1.0))
    )


def finite_or_null(x: Column | str) -> Column:
    """Keep finite values; NaN and infinities become null."""
    x = _col(x).cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(_INF)), F.lit(None).cast("double")).otherwise(x)
