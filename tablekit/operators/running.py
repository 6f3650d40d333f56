"""Running totals inside groups of any size.

A window over a whole group sends the group to one task. Here each group's rows are numbered in
order and cut into blocks of a fixed length; totals run inside the blocks, and each block starts
from the sum of the full blocks before it. Blocks depend only on a row's place, so rows that are
added at the end of a group never change the totals of earlier rows, not even in the last digit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.operators.joins import join_checked
from tablekit.operators.ordering import with_row_position

BLOCK_ROWS = 65_536


def totals_before(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    totals: Sequence[str],
    position: str = "n_before",
    drop_copies: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add to each row the number of earlier rows of its group (``position``) and, for each column
    x of ``totals``, ``x_before``: the sum of x over them, 0 for the first row.

    The columns of ``totals`` must not be null, nor the group keys; ``order_by`` must be unique
    within a group. ``drop_copies`` first drops rows that are equal in every column.
    """
    rows = with_row_position(df, order_by, position, partition_by=group_by, drop_copies=drop_copies)
    before = Window.partitionBy(*group_by, "_block").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_block", F.floor(F.col(position) / block_rows))
    rows = rows.withColumns({f"_{c}": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in totals})
    ends = rows.where(F.col(position) % block_rows == block_rows - 1)
    earlier = Window.partitionBy(*group_by).orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = ends.select(
        *group_by,
        (F.col("_block") + 1).alias("_block"),
        *[F.sum(F.col(f"_{c}") + F.col(c)).over(earlier).alias(f"_{c}_carried") for c in totals],
    )
    rows = join_checked(rows, carried, [*group_by, "_block"], "left")
    both = {f"{c}_before": F.coalesce(f"_{c}_carried", F.lit(0)) + F.col(f"_{c}") for c in totals}
    return rows.withColumns(both).select(*df.columns, position, *both)
