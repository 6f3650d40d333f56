"""Trailing-window statistics and lags over a dense row position.

A trailing frame over the whole table (``Window.orderBy(pos)``) runs in a
single task, and Spark re-aggregates a sliding frame for every row.  Both costs
are avoided here:

* Rows are cut into blocks of ``block_size`` consecutive positions.  The last
  ``window - 1`` rows of each block are copied into the next block, so every
  frame lies inside one block and blocks are independent window partitions.
  The copies cost ``(window - 1) / block_size`` extra rows (1.5% for full-size
  blocks of 65,536 rows; smaller tables get smaller blocks so that every core
  has work, see :func:`block_size_for`).
* Positions are also cut into stretches of exactly ``window`` rows.  A trailing
  frame is the end of one stretch and the start of the next, so running
  statistics taken forwards and backwards inside each stretch give every frame
  by merging two of them.  Cost per row is constant, whatever the window length.
* Only values of the frame itself enter its statistics and nothing is
  subtracted, so an extreme value elsewhere costs no precision.  The frame's
  bounds tell constant frames: their standard deviation is exactly 0 and their
  mean exactly the value.

With ``group_by`` the frames never cross groups; the position must then count
from 0 inside each group, and a hot group is still split into many blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.columns import finite_or_null

DEFAULT_BLOCK_SIZE = 65_536

_BLK = "_tk_blk"
_OWN = "_tk_own"
_STRETCH = "_tk_stretch"


def block_size_for(n_rows: int, parallelism: int, overlap: int, largest: int = DEFAULT_BLOCK_SIZE) -> int:
    """Rows per block: full-size blocks for large tables, about two blocks per
    core for small ones, and never so small that copies exceed a quarter of a block."""
    per_core = -(-n_rows // max(1, 2 * parallelism))
    return max(4 * max(overlap, 1), min(largest, per_core))


def auto_block_size(df: DataFrame, position: str, overlap: int, group_by: Sequence[str] = ()) -> int:
    """:func:`block_size_for` for ``df``.

    The row count is read from the position column's metadata when
    :func:`tablekit.operators.ordering.with_row_position` recorded it, else
    from one small aggregate.  Positions restarting per group use full-size
    blocks.
    """
    if group_by:
        return DEFAULT_BLOCK_SIZE
    rows = df.schema[position].metadata.get("tablekit.rows")
    if rows is None:
        top = df.agg(F.max(position)).collect()[0][0]
        rows = 0 if top is None else top + 1
    return block_size_for(rows, df.sparkSession.sparkContext.defaultParallelism, overlap)


def block_rows(
    df: DataFrame,
    position: str,
    overlap: int,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Assign each row to its block and copy the last ``overlap`` rows of each block
    into the next one.  ``_tk_own`` marks the original (non-copied) rows."""
    if overlap > block_size:
        raise ValueError(f"block_size {block_size} must be at least the overlap {overlap}")
    pos = F.col(position)
    blk = F.floor(pos / F.lit(block_size)).cast("long")
    tail = (pos % F.lit(block_size)) >= F.lit(block_size - overlap)
    targets = F.when(tail & F.lit(overlap > 0), F.array(blk, blk + 1)).otherwise(F.array(blk))
    return df.withColumn(_BLK, F.explode(targets)).withColumn(_OWN, F.col(_BLK) == blk)


def rolling_features(
    df: DataFrame,
    value: str,
    position: str = "row_id",
    window: int = 1000,
    min_periods: int = 1,
    lags: Sequence[int] = (),
    group_by: Sequence[str] = (),
    block_size: int | None = None,
    mean_col: str | None = "rolling_mean",
    std_col: str | None = "rolling_std",
    lag_prefix: str = "lag_",
) -> DataFrame:
    """Add the trailing ``window``-row mean and sample std of ``value`` and its lags.

    The frame is the current row and the ``window - 1`` rows before it in
    ``position`` order.  Null (and non-finite) values are skipped; the mean
    needs ``min_periods`` values, the std at least two.  ``lag_<k>`` is the
    value ``k`` rows earlier, null at the start.  ``block_size`` defaults to
    :func:`auto_block_size`.
    """
    lags = list(lags)
    with_stats = bool(mean_col or std_col)
    overlap = max([window - 1, *lags]) if with_stats else max(lags, default=0)
    if block_size is None:
        block_size = auto_block_size(df, position, overlap, group_by)
    blocked = block_rows(df, position, overlap, block_size)
    block = [*group_by, _BLK]
    if not with_stats:
        w = Window.partitionBy(*block).orderBy(position)
        lagged = blocked.withColumns({f"{lag_prefix}{k}": F.lag(value, k).over(w) for k in lags})
        return lagged.where(F.col(_OWN)).drop(_BLK, _OWN)

    # One shuffle by block serves all windows below; the last two share a sort.
    stretch = F.floor(F.col(position) / F.lit(window)).cast("long")
    rows = blocked.repartition(*block).withColumns({_STRETCH: stretch, "_tk_x": finite_or_null(F.col(value))})
    stats = {"n": F.count, "mean": F.avg, "var": F.var_pop, "lo": F.min, "hi": F.max}

    def running(order: Column, name: str) -> dict[str, Column]:
        w = Window.partitionBy(*block, _STRETCH).orderBy(order)
        w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {f"_tk_{name}_{k}": f("_tk_x").over(w) for k, f in stats.items()}

    rows = rows.withColumns(running(F.desc(position), "rest")).withColumns(running(F.asc(position), "new"))
    # The frame's first row knows the rest of its stretch, unless the frame is one whole stretch.
    w = Window.partitionBy(*block).orderBy(_STRETCH, position)
    two_parts = F.col(position) % F.lit(window) != F.lit(window - 1)
    rows = rows.withColumns(
        {
            **{f"{lag_prefix}{k}": F.lag(value, k).over(w) for k in lags},
            **{f"_tk_old_{k}": F.when(two_parts, F.lag(f"_tk_rest_{k}", window - 1).over(w)) for k in stats},
        }
    ).where(F.col(_OWN))

    old, new = ({k: F.col(f"_tk_{part}_{k}") for k in stats} for part in ("old", "new"))
    n_old = F.coalesce(old["n"], F.lit(0))
    n = n_old + new["n"]
    apart = F.coalesce(new["mean"] - old["mean"], F.lit(0.0))
    mean = F.coalesce(old["mean"], new["mean"]) + apart * F.try_divide(new["n"], n)
    squares = (
        F.coalesce(old["var"] * n_old, F.lit(0.0))
        + F.coalesce(new["var"] * new["n"], F.lit(0.0))
        + apart * apart * F.try_divide(n_old * new["n"], n)
    )
    lowest = F.least(old["lo"], new["lo"])
    constant = lowest == F.greatest(old["hi"], new["hi"])
    results = {}
    if mean_col:
        results[mean_col] = F.when(n >= F.lit(max(1, min_periods)), F.when(constant, lowest).otherwise(mean))
    if std_col:
        std = F.when(constant, F.lit(0.0)).otherwise(F.sqrt(F.try_divide(squares, n - F.lit(1))))
        results[std_col] = F.when(n >= F.lit(max(2, min_periods)), std)
    added = [f"{lag_prefix}{k}" for k in lags]
    return rows.withColumns(results).select(*dict.fromkeys([*df.columns, *added, *results]))


def zscore(value: str, mean_col: str, std_col: str, zero_std_divisor: float | None = 1.0):
    """(value - mean) / std; a std of exactly 0 divides by ``zero_std_divisor``
    (or gives null when it is None); null when value or std is null."""
    x, m, s = F.col(value), F.col(mean_col), F.col(std_col)
    if zero_std_divisor is None:
        d = F.when(s != 0, s)
    else:
        d = F.when(s == 0, F.lit(float(zero_std_divisor))).otherwise(s)
    return F.when(x.isNotNull() & s.isNotNull(), F.try_divide(x - m, d))


def equal_value_runs(
    df: DataFrame,
    value: str,
    id_col: str,
    position: str = "row_id",
    min_length: int = 1000,
    block_size: int | None = None,
) -> DataFrame:
    """Maximal stretches of consecutive rows whose ``value`` is non-null and equal,
    at least ``min_length`` rows long.

    Returns ``first_<id>``, ``last_<id>``, ``n_rows`` and ``value`` per run.

    A row *starts* a run when its value differs from the previous row's (or the
    previous one is null).  A row is *deep* when no run starts among itself and
    the ``min_length - 1`` rows before it: exactly the rows that close at least
    ``min_length`` equal values.  Deep rows are found with running counts inside
    blocks, so no task sees more than one block.  Each deep row learns its run's
    start from the latest start in its block or, for runs longer than a block,
    from a per-block carry table (one row per block).  Deep rows are then
    grouped by run start; the grouping is algebraic, so even a run holding a
    large share of the table is combined map-side.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    if block_size is None:
        block_size = auto_block_size(df, position, min_length - 1)
    blocked = block_rows(df, position, min_length - 1, block_size)
    w = Window.partitionBy(_BLK).orderBy(position)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.col(value)
    prev = F.lag(x, 1).over(w)
    has_prev = F.lag(F.lit(1), 1).over(w).isNotNull()
    start_at = F.struct(F.col(position).alias("pos"), F.col(id_col).alias("id"))
    # The first row of a block partition is either the table's first row (a start
    # when non-null) or a copy whose predecessor lies outside the partition; a
    # copy's flag is never needed, so it is not marked.
    differs = F.when(has_prev, prev.isNull() | (prev != x)).otherwise(F.col(_OWN))
    marked = blocked.withColumn("_tk_start", x.isNotNull() & differs)
    marked = marked.withColumn(
        "_tk_cs", F.sum(F.col("_tk_start").cast("int")).over(run)
    ).withColumn(
        "_tk_ls", F.last(F.when(F.col("_tk_start"), start_at), ignorenulls=True).over(run)
    )
    marked = marked.withColumn(
        "_tk_recent", F.col("_tk_cs") - F.lag("_tk_cs", min_length - 1, 0).over(w)
    )
    own = marked.where(F.col(_OWN))

    # Latest run start of every block, carried forward to the blocks after it.
    per_block = own.groupBy(_BLK).agg(
        F.max(F.when(F.col("_tk_start"), start_at)).alias("_tk_blk_last")
    )
    before = Window.orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(
        _BLK, F.last("_tk_blk_last", ignorenulls=True).over(before).alias("_tk_carry")
    )

    deep = own.where(x.isNotNull() & (F.col("_tk_recent") == 0))
    deep = deep.join(carry, _BLK, "left").withColumn(
        "_tk_run", F.coalesce(F.col("_tk_ls"), F.col("_tk_carry"))
    )
    runs = deep.groupBy(
        F.col("_tk_run.pos").alias("_tk_first_pos"), F.col("_tk_run.id").alias(f"first_{id_col}")
    ).agg(
        F.max(position).alias("_tk_last_pos"),
        F.max_by(F.col(id_col), F.col(position)).alias(f"last_{id_col}"),
        F.max(x).alias(value),
    )
    return runs.select(
        f"first_{id_col}",
        f"last_{id_col}",
        (F.col("_tk_last_pos") - F.col("_tk_first_pos") + 1).alias("n_rows"),
        value,
    )
