"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Above this many rows the small side is shuffled like any other join input.
DEFAULT_BROADCAST_ROWS = 1_000_000


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join, broadcasting ``small`` only when it holds at most ``max_rows`` rows.

    ``small`` is persisted and counted first, so the decision rests on its real
    size and the count does not recompute it for the join.  Beyond the bound
    the join is left to the planner (shuffle hash or sort-merge).
    """
    small = small.persist()
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
